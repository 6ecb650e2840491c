import random
from datetime import datetime, timedelta

from feedlines.operators.files import stale_directories
from feedlines.operators.latency import peak_waiting_requests

START = datetime(2024, 6, 1)
HOUR = timedelta(hours=1)


def peaks(waits):
    """Each hour's peak, counted at every arrival and at the start of every hour."""
    found = {}
    hour = START
    while hour < max(end for _, end in waits):
        moments = sorted({hour} | {start for start, _ in waits if hour <= start < hour + HOUR})
        counts = [sum(start <= at < end for start, end in waits) for at in moments]
        if max(counts):
            found[hour] = (max(counts), moments[counts.index(max(counts))])
        hour += HOUR
    return found


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(8)
    waits = []
    for _ in range(300):
        # Coarse times, so that many come and go at the same moment, also on the hour.
        start = START + timedelta(minutes=10 * rng.randrange(200), microseconds=rng.choice([0, 0, 5]))
        waits.append((start, start + timedelta(minutes=rng.choice([0, 0, 10, 20, 60, 600]))))
    waits.append((START + 60 * HOUR, START + 64 * HOUR))  # hours without arrivals
    requests = [(i, start, "get_file", f"c{i}") for i, (start, _) in enumerate(waits)]
    requests += requests[:20] + [(900, None, "get_file", "c900"), (901, START, "get_file", "unanswered")]
    replies = [(end, f"c{i}") for i, (_, end) in enumerate(waits)] + [(START, "c900"), (None, "c1")]
    got = peak_waiting_requests(
        spark.createDataFrame(requests, "request_id long, received_at timestamp, method string, correlation_id string"),
        spark.createDataFrame(replies, "replied_at timestamp, correlation_id string"))
    assert {r.hour: (r.peak_waiting, r.peak_at) for r in got.collect()} == peaks(waits)


def test_topmost_stale_directories(spark):
    now, old, edge = START, START - timedelta(days=900), START - timedelta(days=730)
    tree = {"/r/new.txt": now, "/r/a/x": old, "/r/a/b/y": old - HOUR, "/r/edge/x": edge, "/r/past/x": edge - HOUR,
            "/r/mixed/x": now, "/r/mixed/old/x": old, "/r/unknown/x": None, "/r/unknown/old/x": old,
            "/s/x": old, "/s/deep/x": old, "/s2/x": now}
    rows = {}
    for path, at in tree.items():
        root, *below = path[1:].split("/")
        for depth in range(1, len(below) + 1):
            kind = "file" if depth == len(below) else "dir"
            place = "/".join(["", root, *below[:depth]])
            # A directory's own time doesn't count.
            rows[place] = (f"/{root}", place, kind, depth, 7 if kind == "file" else None, at if kind == "file" else now)
    rows["/r/empty"] = ("/r", "/r/empty", "dir", 1, None, old)
    entries = spark.createDataFrame(
        list(rows.values()), "root string, path string, kind string, depth int, size_bytes long, modified_at timestamp")
    assert sorted(map(tuple, stale_directories(entries).collect())) == [
        ("/r", "/r/a", 2, 14, old), ("/r", "/r/mixed/old", 1, 7, old), ("/r", "/r/past", 1, 7, edge - HOUR),
        ("/r", "/r/unknown/old", 1, 7, old), ("/s", "/s", 2, 14, old)]
    assert stale_directories(entries.where("kind = 'dir'")).collect() == []
