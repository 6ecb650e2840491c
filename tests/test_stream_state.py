"""User-written state over streams, and summaries that stay small over many batches."""

import random
from datetime import datetime, timedelta

import pytest

from feedlines.operators import stocks
from feedlines.sources import records as rec
from feedlines.streaming import feeds, requests, tables


def land(spark, folder, rows, schema, files):
    size = -(-len(rows) // files)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files, per_batch, legs", [(1, None, 1), (5, 1, 2), (4, 2, 1)])
def test_bursts_do_not_depend_on_batches(spark, scratch, files, per_batch, legs):
    rng, start = random.Random(1), datetime(2024, 6, 1)
    rows, at = [], 0
    for i in range(200):
        at += rng.choice([1, 5, 20, 200])
        late = rng.choice([0, 0, 0, 300])
        rows.append((i, None if i % 40 == 7 else start + timedelta(seconds=at - late), "get_file", f"/r{i % 3}", None, "c"))
    rows.append((200, start + timedelta(days=2), "get_file", "/end", None, "c"))
    want, open_bursts = [], {}
    for _, time, _, root, _, _ in rows:
        if time is None:
            continue
        burst = open_bursts.get(root)
        if burst and time - burst[1] > timedelta(minutes=1):
            want.append((root, *burst))
            burst = None
        first, last, n = burst or (time, time, 0)
        open_bursts[root] = min(first, time), max(last, time), n + 1
    want += [(root, *burst) for root, burst in open_bursts.items() if root != "/end"]
    part = len(rows) // legs + 1
    for leg in range(legs):
        land(spark, f"{scratch}/in", rows[leg * part:(leg + 1) * part], requests.REQUEST_SCHEMA, files)
        got = requests.request_bursts_stream(spark, f"{scratch}/in", f"{scratch}/work", per_batch)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 30


def test_trend_summaries_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    rng = random.Random(2)
    rows = [(i, "s", f"{'ABC'[i % 3]},{i // 3 + (i % 3 == 1) * rng.randint(0, 3) - 9 * (i == 68)},2020-01-01") for i in range(96)]
    land(spark, f"{scratch}/in", rows, tables.LINE_SCHEMA, 12)
    got = feeds.streaming_stable_stocks(spark, f"{scratch}/in", f"{scratch}/work", 1)
    lines = spark.createDataFrame(rows, tables.LINE_SCHEMA)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, stocks.stable_stocks(rec.quote_records(lines)).collect())) != []
    assert tables.read_batches(spark, f"{scratch}/work/table").count() == 36
    assert tables.current_versions(spark, f"{scratch}/work/table").count() <= 12
