"""Running jobs by name over raw text files, with key/value output."""

import datetime
import json
import os

from feedlines.plans import jobs
from feedlines.sources.catalog import CATALOG_SCHEMA
from feedlines.streaming import requests


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write("\n".join(lines))


def read_pairs(spark, folder):
    pairs = []
    for row in spark.read.text(folder).collect():
        key, value = row.value.split("\t")
        pairs.append((json.loads(key), json.loads(value)))
    return sorted(pairs, key=repr)


def test_text_jobs_write_key_value_pairs(spark, scratch):
    feed = os.path.join(scratch, "ratings")
    write_lines(feed, "a.txt", ["u1,9,4,drama,2020-02-01", "u2,10,4,drama,2020-02-01",
                                "u1,20,3,comedy,2020-02-02", "u3,20,3,comedy,2020-02-02"])
    write_lines(os.path.join(feed, "later"), "b.txt",
                ["u2,30,4,comedy,2020-02-03", "u3,40,3,noir,2020-02-04", "bad line"])
    out = os.path.join(scratch, "genre")
    jobs.run_text_job(spark, "genre_extremes", [feed], out)
    assert read_pairs(spark, out) == sorted([
        ("comedy", [[4, "30"], [6, "20"]]), ("drama", [[4, "10"], [4, "9"]]),
        ("noir", [[3, "40"], [3, "40"]])], key=repr)
    out = os.path.join(scratch, "busiest")
    jobs.run_text_job(spark, "busiest_day", [feed], out)
    assert read_pairs(spark, out) == [(2, "2020-02-02")]


def test_every_text_job_runs(spark, scratch):
    salaries = os.path.join(scratch, "salaries")
    write_lines(salaries, "s.txt", ["e1,s1,100,2020", "e1,s2,300,2021", "e2,s1,x"])
    quotes = os.path.join(scratch, "quotes")
    write_lines(quotes, "q.txt", ["A,1,2020-01-01", "A,2,2020-01-02", "B,3,2020-01-01"])
    ratings = os.path.join(scratch, "ratings")
    write_lines(ratings, "r.txt", ["u1,9,4,drama,2020-02-01"])
    feeds = {"avg_salary_by_sector": salaries, "avg_salary_by_employee": salaries,
             "sector_count_by_employee": salaries, "word_count": salaries}
    for name in jobs.TEXT_JOBS:
        source = feeds.get(name, quotes if name in (
            "price_extreme_dates", "stable_stocks", "black_day") else ratings)
        out = os.path.join(scratch, "out", name)
        jobs.run_text_job(spark, name, [source], out)
        assert read_pairs(spark, out), name
    assert read_pairs(spark, os.path.join(scratch, "out", "black_day")) == [(2.0, "2020-01-02")]


def test_load_copy_and_walk(spark, scratch):
    feed, records, copy, catalog = (os.path.join(scratch, n) for n in ("feed", "records", "copy", "catalog"))
    write_lines(feed, "a b%20.txt", ["u1,9,4,drama,2020-02-01", "bad line"])
    write_lines(os.path.join(feed, "sub"), "c.txt", ["u2,9,5,drama,2020-02-02"])
    jobs.FOLDER_JOBS["load_rating_lines"](spark, [feed], records)
    assert sorted(r.user_id for r in spark.read.parquet(f"{records}/records").collect()) == ["u1", "u2"]
    assert [(r.line, r.reason) for r in spark.read.parquet(f"{records}/rejected_lines").collect()] == [
        ("bad line", "too_few_fields")]
    jobs.FOLDER_JOBS["copy_dataset"](spark, [feed], copy)
    assert spark.read.text(copy).count() == 3
    jobs.FOLDER_JOBS["walk_directories"](spark, [feed], catalog)
    found = jobs.table_jobs()["list_files_recursive"](spark, catalog).collect()
    assert {(r.name, r.depth) for r in found} == {("a b%20.txt", 1), ("c.txt", 2)}


def test_streams_by_name(spark, scratch):
    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    lines = "seq long, source string, line string"
    at = datetime.datetime(2024, 1, 1, 12, 0)
    calls = land("calls", [(1, at, "list_files", "/r", None, "c1")], requests.REQUEST_SCHEMA)
    replies = land("replies", [(1, at, "c2")], requests.REPLY_SCHEMA)
    land("file_entries.parquet", [("/r", "/r", "a", "/r/a", "file", 1, 1, at)], CATALOG_SCHEMA)
    inputs = {
        "streaming_word_count": [land("text", [(1, "s", "a b a")], lines)],
        "streaming_daily_rating_counts": [land("ratings", [(1, "s", "u,m,4,g,2020-01-01")], lines)],
        "streaming_price_extremes": [land("quotes", [(1, "s", "A,4,2020-01-01")], lines)],
        "streaming_stable_stocks": [f"{scratch}/quotes"], "ingest_rating_files": [f"{scratch}/ratings"],
        "request_counts_per_minute": [calls], "unanswered_requests": [calls, replies],
        "answer_file_requests": [calls, scratch]}
    for name, folders in inputs.items():
        jobs.FOLDER_JOBS[name](spark, folders, f"{scratch}/out/{name}")
        result = "records" if name == "ingest_rating_files" else "result"
        assert spark.read.parquet(f"{scratch}/out/{name}/{result}").count() > 0, name
    land("text", [(2, "s", "b")], lines)
    jobs.FOLDER_JOBS["streaming_word_count"](spark, [f"{scratch}/text"], f"{scratch}/out/streaming_word_count")
    counts = spark.read.parquet(f"{scratch}/out/streaming_word_count/result").collect()
    assert {r.word: r.n for r in counts} == {"a": 2, "b": 2}
