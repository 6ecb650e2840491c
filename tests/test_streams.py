"""Streaming jobs over hand-made landing files: two legs with a resume in between, compared
with the batch jobs over the same lines, and a redelivered request answered once."""

import datetime
import os

import pytest

from feedlines.operators import files, stocks, text
from feedlines.sources import records as rec
from feedlines.streaming import feeds, ingest, requests

LINES = "seq long, source string, line string"

# Made-up quote lines: a steady riser, one that falls only in the second leg, equal prices,
# a bad price, a too-short line and a company quoted once at a negative price.
QUOTES_FIRST = ["up,1,2020-01-01", "later,5,2020-01-01", "flat,2,2020-01-01", "up,1,2020-01-02",
                "bad,x,2020-01-03", "later,6,2020-01-02", "short,1"]
QUOTES_SECOND = ["up,3,2020-01-03", "later,4,2020-01-03", "flat,2,2020-01-02",
                 "neg,-1,2020-01-04", "up,3,2020-01-04"]


def land(spark, landing, texts, first_seq, name):
    rows = [(first_seq + i, name, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)


def two_legs(spark, scratch, first, second, job):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land(spark, landing, first, 1, "a.txt")
    job(spark, landing, work)
    land(spark, landing, second, len(first) + 1, "b.txt")
    got = job(spark, landing, work)
    everything = spark.createDataFrame(
        [(i + 1, "all.txt", t) for i, t in enumerate(first + second)], LINES)
    return got, everything, work


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stable_stocks_stream_matches_batch_after_resume(spark, scratch):
    got, everything, work = two_legs(spark, scratch, QUOTES_FIRST, QUOTES_SECOND,
                                     feeds.streaming_stable_stocks)
    assert rows(got) == rows(stocks.stable_stocks(rec.quote_records(everything)))
    assert {r.company for r in got.collect()} == {"up", "flat"}
    rejected = spark.read.parquet(os.path.join(work, "rejects"))
    assert sorted(r.line for r in rejected.collect()) == ["bad,x,2020-01-03", "short,1"]


def test_price_extremes_stream_matches_batch_after_resume(spark, scratch):
    got, everything, _ = two_legs(spark, scratch, QUOTES_FIRST, QUOTES_SECOND,
                                  feeds.streaming_price_extremes)
    assert rows(got) == rows(stocks.price_extreme_dates(rec.quote_records(everything)))


def test_word_count_stream_matches_batch_after_resume(spark, scratch):
    got, everything, _ = two_legs(spark, scratch, ["a b  a", "", "B\tb"], ["a é", "é, é"],
                                  feeds.streaming_word_count)
    assert rows(got) == rows(text.word_count(everything))


def test_rating_ingest_loads_each_file_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    first = ["u1,m1,4,drama,2020-01-01", "u1,m1,x,drama,2020-01-01"]
    land(spark, landing, first, 1, "a.txt")
    ingest.ingest_rating_files(spark, landing, work)
    # A second run with nothing new landed must not load anything again.
    assert ingest.ingest_rating_files(spark, landing, work).count() == 1
    land(spark, landing, ["u2,m1,5,drama,2020-01-02"], 3, "b.txt")
    got = ingest.ingest_rating_files(spark, landing, work)
    assert sorted(r.seq for r in got.collect()) == [1, 3]
    rejects = spark.read.parquet(os.path.join(work, "rejects")).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(2, "bad_number")]


@pytest.fixture()
def catalog(spark):
    entries = [("/r", "/r", "a.txt", "/r/a.txt", "file", 1, 10),
               ("/r", "/r", "d", "/r/d", "dir", 1, None),
               ("/r", "/r/d", "b.txt", "/r/d/b.txt", "file", 2, 20)]
    return spark.createDataFrame(
        entries, "root string, parent string, name string, path string, kind string, "
                 "depth int, size_bytes bigint")


def test_request_stream_answers_redeliveries_once(spark, scratch, catalog):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    at = datetime.datetime(2024, 1, 1, 12, 0)

    def land_requests(batch):
        spark.createDataFrame(batch, requests.REQUEST_SCHEMA).coalesce(1).write.mode(
            "append").parquet(landing)

    land_requests([(1, at, "get_file", "/r", "b.txt", "c1"),
                   (2, at, "list_files", "/r", None, "c2"),
                   (3, at, "GET_FILE", "/r", "a.txt", "c3")])
    requests.answer_file_requests_stream(spark, landing, catalog, work)
    # Request 1 is redelivered in the second leg, next to a new request for a missing file.
    land_requests([(1, at, "get_file", "/r", "b.txt", "c1"),
                   (4, None, "get_file", "/r", "zz", "c4")])
    got = requests.answer_file_requests_stream(spark, landing, catalog, work)
    answers = {r.request_id: (r.correlation_id, r.method, r.status, r.files)
               for r in got.collect()}
    assert answers == {1: ("c1", "get_file", files.FOUND, None),
                       2: ("c2", "list_files", None, ["a.txt"]),
                       4: ("c4", "get_file", files.NOT_FOUND, None)}
    batches = os.listdir(os.path.join(work, "answers"))
    answered = spark.read.parquet(os.path.join(work, "answers"))
    assert answered.filter("request_id = 1").count() == 1, batches


def test_requests_wait_until_a_reply_lands(spark, scratch):
    asked, replied, work = (os.path.join(scratch, name) for name in ("asked", "replied", "work"))
    at = datetime.datetime(2024, 1, 1, 12, 0)

    def land_rows(rows_given, schema, landing):
        spark.createDataFrame(rows_given, schema).write.mode("append").parquet(landing)

    def waiting():
        got = requests.unanswered_requests_stream(spark, asked, replied, work)
        return sorted((r.request_id, r.correlation_id, r.received_at) for r in got.collect())

    # The reply to c3 comes before its request, the one to c9 has none, request 1 is repeated.
    land_rows([(1, at, "get_file", "/r", "a", "c1"), (2, None, "odd", "/r", "a", "c2"),
               (1, at, "get_file", "/r", "a", "c1")], requests.REQUEST_SCHEMA, asked)
    land_rows([(1, at, "c3"), (2, None, "c9")], requests.REPLY_SCHEMA, replied)
    assert waiting() == [(1, "c1", at), (2, "c2", None)]
    land_rows([(3, at, "get_file", "/r", "b", "c3"), (1, at, "get_file", "/r", "a", "c1")],
              requests.REQUEST_SCHEMA, asked)
    land_rows([(3, at, "c2")], requests.REPLY_SCHEMA, replied)
    assert waiting() == [(1, "c1", at)]
    assert [r.correlation_id for r in requests.replies_without_request(spark, work).collect()] == ["c9"]
