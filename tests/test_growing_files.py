"""Lines under lasting addresses, loaded again as files are added and grow."""

import os
import random

import pytest

from feedlines.plans import jobs
from feedlines.sources import growing
from feedlines.sources.growing import load_growing_files, read_addressed_lines, stored_lines
from feedlines.sources.records import load_feed_records


def write(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def addresses(feed, source, content):
    found, offset = [], 0
    for line in content.split(b"\n")[:-1]:
        found.append((feed, source, offset, line.decode()))
        offset += len(line) + 1
    return found


def made_up(rng, lines):
    words = ["", " ", "a,b", "é\r", "日本", "x" * 50, "\t", "a,b"]
    return "".join(f"{rng.choice(words)}\n" for _ in range(lines)).encode()


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 1 << 20])
def test_each_line_is_stored_once_as_files_grow(spark, scratch, range_bytes):
    rng, whole = random.Random(range_bytes), {}
    lines = 4 if range_bytes == 1 else 60
    for name in ("a b%20.txt", "sub/b#1.txt", "c+.txt"):
        whole[name] = made_up(rng, lines)
    one, other = os.path.join(scratch, "one"), os.path.join(scratch, "other")
    write(one, "a b%20.txt", whole["a b%20.txt"][:15])  # may end inside a line
    write(other, "a b%20.txt", b"")
    load_growing_files(spark, {"x": one, "y": other}, f"{scratch}/out", range_bytes)
    for name, content in whole.items():
        write(one, name, content)
    write(other, "a b%20.txt", b"same name\n")
    want = sorted([row for name, content in whole.items() for row in addresses("x", name, content)]
                  + [("y", "a b%20.txt", 0, "same name")])
    for size in (range_bytes, 50):
        got = load_growing_files(spark, {"x": one, "y": other}, f"{scratch}/out", size)
        assert sorted(map(tuple, got.collect())) == want


def test_a_stopped_run_leaves_no_trace(spark, scratch, monkeypatch):
    write(f"{scratch}/in", "a.txt", b"1\n2\n")
    monkeypatch.setattr(growing, "join_path", lambda base, *parts: (
        "nowhere://x" if parts == ("loads",) else "/".join([base, *parts])))
    with pytest.raises(Exception):
        load_growing_files(spark, {"x": f"{scratch}/in"}, f"{scratch}/out")
    monkeypatch.undo()
    assert stored_lines(spark, f"{scratch}/out").count() == 0
    assert load_growing_files(spark, {"x": f"{scratch}/in"}, f"{scratch}/out").count() == 2


def test_records_of_text_feeds_are_stored_once(spark, scratch):
    def run():
        jobs.FOLDER_JOBS["load_feed_records"](spark, [f"salary={scratch}/pay", f"rating={scratch}/ratings"], f"{scratch}/out")
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/out/balance").collect()))

    write(f"{scratch}/pay", "m.csv", b"1,2,3,2000\n" * 1000)
    write(f"{scratch}/ratings", "r.csv", b"1,2,3,drama,2020-01-01\nbad")
    want = [("rating", "r.csv", 2, 1, 1), ("salary", "m.csv", 1000, 1000, 0)]
    assert run() == want and run() == want
    write(f"{scratch}/pay", "a.csv", b"1,2,3,2000\n" * 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        assert run() == sorted([*want, ("salary", "a.csv", 1000, 1000, 0)])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = {"salary": read_addressed_lines(spark, f"{scratch}/pay", 100)}
    assert sorted(map(tuple, load_feed_records(lines, f"{scratch}/out").where("feed = 'salary'").collect())) == [
        ("salary", "a.csv", 1000, 1000, 0), ("salary", "m.csv", 1000, 1000, 0)]
    assert spark.read.parquet(f"{scratch}/out/salary_records").count() == 2000


def test_many_small_files_share_tasks(spark, scratch):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for number in range(2 * tasks + 1):
        write(scratch, f"{number}.txt", b"one\ntwo\n")
    lines = read_addressed_lines(spark, scratch)
    assert lines.count() == 2 * (2 * tasks + 1)
    assert lines.rdd.getNumPartitions() <= tasks
