"""Reports over payroll, quote, text and request feeds against hand-made or brute-force results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from feedlines.operators import latency, payroll, stocks, text
from feedlines.operators.stocks import STABLE_STATUS
from feedlines.plans import jobs, queries
from feedlines.sources.records import load_feed_records
from tests.conftest import data_dir


def test_market_index_skips_unusable_closes(spark):
    rows = [(1, "A", 10.0, "d1"), (2, "A", 20.0, "d2"), (3, "B", 5.0, "d1"), (4, "B", 0.0, "d2"), (5, "B", 8.0, "d3"),
            (6, "A", 10.0, "d3"), (7, "B", 4.0, "d4"), (8, "A", float("inf"), "d4"), (9, "A", 3.0, "d5")]
    got = stocks.market_index(spark.createDataFrame(rows, "seq long, company string, price double, date string"))
    assert [tuple(r) for r in got.orderBy("date").collect()] == [
        ("d2", 1, pytest.approx(2.0), pytest.approx(200.0)), ("d3", 1, pytest.approx(0.5), pytest.approx(100.0)),
        ("d4", 1, pytest.approx(0.5), pytest.approx(50.0))]


SALARY = "seq long, employee_id string, sector string, salary long, year string"


def test_implausible_salaries(spark):
    rng = random.Random(3)
    rows = [(i, str(rng.randrange(12)), "s", rng.choice([-5, 0, 9, 10, 99, 100, 101, 1000, 1001, 5000]), None)
            for i in range(200)]
    pay = defaultdict(list)
    for r in rows:
        pay[r[1]].append(r[3])
    want = []
    for r in rows:
        mid = median(pay[r[1]])
        if r[3] <= 0 or mid > 0 and (r[3] > 10 * mid or 10 * r[3] < mid):
            want.append((*r, float(mid)))
    assert sorted(map(tuple, payroll.implausible_salaries(spark.createDataFrame(rows, SALARY)).collect())) == want


def test_sector_moves(spark):
    rows = [(1, "e", "a", 10, "2000"), (3, "e", "b", 30, "2000"), (2, "e", "a", 20, "2000"), (4, "e", "c", 50, "2003"),
            (5, "e", "c", 70, "2004"), (6, "e", "x", 1, "n/a"), (7, "f", "b", 40, "1999"), (8, "f", "c", 60, "2001"),
            (9, "g", "a", 1, "2001"), (10, "g", "a", 1, None)]
    got = payroll.employee_sector_moves(spark.createDataFrame(rows, SALARY)).collect()
    assert sorted(map(tuple, got)) == [("b", "c", 2, 2, 30.0, 55.0), ("c", "c", 1, 1, 50.0, 70.0)]


def test_keywords_ignore_case_and_break_ties_by_word(spark):
    lines = [(1, "a", "Café café the b"), (2, "b", "the, the a ..."), (3, "c", " "), (4, "a", "THE")]
    got = text.document_keywords(spark.createDataFrame(lines, "seq long, source string, line string"), 2).collect()
    assert sorted(map(tuple, got)) == [
        ("a", 1, "café", 2, round(2 * math.log(2), 9)), ("a", 2, "b", 1, round(math.log(2), 9)),
        ("b", 1, "a", 1, round(math.log(2), 9)), ("b", 2, "the", 2, 0.0)]


def test_latency_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(latency, "COARSE", 700)
    rng, start = random.Random(4), datetime(2024, 6, 1)
    asked = [(i, start + timedelta(microseconds=rng.randrange(10**4)) if i % 9 else None,
              ("get_file", "list_files", "")[i % 3], str(i)) for i in range(300)]
    replied = [(start + timedelta(microseconds=rng.randrange(10**4)) if n % 50 else None, str(rng.randrange(200)))
               for n in range(600)]
    waits, counts = defaultdict(list), defaultdict(int)
    for _, at, method, key in asked:
        counts[method] += 1
        later = [(r - at) // timedelta(microseconds=1) for r, k in replied if k == key and r and at and r >= at]
        waits[method] += [min(later)] if later else []
    requests = spark.createDataFrame(
        asked + asked[:20], "request_id long, received_at timestamp, method string, correlation_id string")
    replies = spark.createDataFrame(replied, "replied_at timestamp, correlation_id string")
    got = {r.method: tuple(r)[1:] for r in latency.request_latency_by_method(requests, replies).collect()}
    for method, found in waits.items():
        found.sort()
        at = [found[math.ceil(len(found) * share / 100) - 1] / 1e6 for share in (50, 95)]
        assert got[method] == pytest.approx(
            (counts[method], len(found), sum(found) / len(found) / 1e6, *at, found[-1] / 1e6))


def test_loading_twice_stores_lines_once(spark, scratch):
    def feed(*lines):
        return spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "seq long, source string, line string")

    feeds = {"salary": feed("1,2,3,2000", "1,2,3,2000", ""), "quote": feed("A,x,2020-01-01"),
             "rating": feed("1,2,3,drama,2020-01-01")}
    want = [("quote", "f", 1, 0, 1), ("rating", "f", 1, 1, 0), ("salary", "f", 3, 2, 1)]
    for _ in range(2):
        assert sorted(map(tuple, load_feed_records(feeds, f"{scratch}/out").collect())) == want
    feeds["salary"] = feed("1,2,3,2000", "1,2,3,2000", "", "4,5,6,2001")
    assert ("salary", "f", 4, 3, 1) in map(tuple, load_feed_records(feeds, f"{scratch}/out").collect())


def test_all_jobs_in_one_run(spark, scratch):
    lines = {"salary": ["e1,s1,100,2020", "e1,s2,300,2021", "e2,s1,200", "e2,s1,x"],
             "quote": ["A,1.5,2020-01-01", "A,2,2020-01-02", "B,3,2020-01-01", "B,2,2020-01-03", "B"],
             "rating": ["u1,9,4,drama,2020-02-01", "u2,9,1,drama,2020-02-02", "u1,8,5,drama,2020-02-01", ""]}
    for feed, texts in lines.items():
        spark.createDataFrame([(t,) for t in texts], "line string").coalesce(1).write.text(f"{scratch}/{feed}")
    jobs.FOLDER_JOBS["run_all_jobs"](spark, [f"{feed}={scratch}/{feed}" for feed in lines], f"{scratch}/out")
    want = {
        "avg_salary_by_sector": [("s1", 150.0), ("s2", 300.0)],
        "avg_salary_by_employee": [("e1", 200.0), ("e2", 200.0)],
        "sector_count_by_employee": [("e1", 2), ("e2", 2)],
        "price_extreme_dates": [("A", "2020-01-01", "2020-01-02"), ("B", "2020-01-03", "2020-01-01")],
        "stable_stocks": [("A", STABLE_STATUS)],
        "black_day": [("2020-01-02", 2.0)],
        "user_rating_stats": [("u1", 2, 4.5), ("u2", 1, 1.0)],
        "busiest_day": [("2020-02-01", 2)],
        "quietest_day": [("2020-02-02", 1)],
        "movie_rating_stats": [("8", 1, 5.0), ("9", 2, 2.5)],
        "worst_rated_day": [("2020-02-02", 1.0)],
        "best_rated_day": [("2020-02-01", 4.5)],
        "genre_extremes": [("drama", 5, "8", 5, "9")],
    }
    stored = {name: sorted(map(tuple, spark.read.parquet(f"{scratch}/out/{name}").collect())) for name in want}
    assert stored == want
    d = data_dir("sf0.001")
    found = {(r.job, r.result) for r in queries.run_all_jobs(spark, d).collect()}
    for name in want:
        rows = getattr(queries, name)(spark, d).toJSON().collect()
        assert {r for job, r in found if job == name} == set(rows) != set()
