"""The fast record path and the reason-tagged parser keep exactly the same records."""

import pytest

from feedlines.sources import records as rec
from feedlines.sources.lines import read_line_table

from tests.conftest import data_dir

FEEDS = [
    ("salary_lines", rec.salary_records, rec.parse_salary_lines, rec.SALARY_COLUMNS),
    ("quote_lines", rec.quote_records, rec.parse_quote_lines, rec.QUOTE_COLUMNS),
    ("rating_lines", rec.rating_records, rec.parse_rating_lines, rec.RATING_COLUMNS),
]

# Made-up lines for the test: field counts around each limit, blanks, broken numbers and dates.
EDGE_LINES = [
    "", ",", ",,", ",,,", ",,,,", "a,b", "a,b,", "a,b,1", "a,b,1,", "a,b,1,g,2020-01-01",
    "a,b, 7 ,g,2020-02-29", "a,b,+7,g,2021-02-29", "a,b,7.0,g,2020-01-01", "a,1.5,2020-01-01",
    "a,.5,2020-13-01", "a,5e3,2020-01-01", "a,inf,2020-01-01", "a,NaN,2020-01-01",
    "u,m,3,title,with,commas,Drama,2020-01-01", "u,m,3,Drama,2020-01-01 ", "é,ü,4,ß,2020-01-01",
    "e,s,100", "e,s,100,2020", "e,s,100,2020,extra", "e,s,99999999999999999999,2020",
]


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("table,fast,tagged,columns", FEEDS)
def test_record_paths_agree_on_odd_tables(spark, table, fast, tagged, columns):
    lines = read_line_table(spark, data_dir("odd"), table)
    slow = tagged(lines).filter("reason IS NULL")
    assert _rows(fast(lines), columns) == _rows(slow, columns)


@pytest.mark.parametrize("table,fast,tagged,columns", FEEDS)
def test_record_paths_agree_on_edge_lines(spark, table, fast, tagged, columns):
    lines = spark.createDataFrame(
        [(i + 1, "edge.txt", t) for i, t in enumerate(EDGE_LINES)],
        "seq long, source string, line string")
    slow = tagged(lines).filter("reason IS NULL")
    assert _rows(fast(lines), columns) == _rows(slow, columns)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_has_fields_matches_field_count(spark, n):
    from pyspark.sql import functions as F
    lines = spark.createDataFrame([(t,) for t in EDGE_LINES], "line string")
    got = lines.select(
        rec.has_fields(F.col("line"), n).alias("a"),
        (F.size(F.split("line", ",", -1)) >= n).alias("b")).collect()
    assert all(r.a == r.b for r in got)


@pytest.mark.parametrize("feed", ["salary", "quote", "rating"])
def test_null_line_is_set_aside_as_blank(spark, feed):
    lines = spark.createDataFrame(
        [(1, "edge.txt", None), (2, "edge.txt", ""), (3, "edge.txt", "a,b")],
        "seq long, source string, line string")
    fast = {"salary": rec.salary_records, "quote": rec.quote_records,
            "rating": rec.rating_records}[feed]
    assert fast(lines).filter("seq <= 2").count() == 0
    reasons = {r.seq: r.reason for r in rec.rejected_lines(feed, lines).collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "too_few_fields"}
    tagged = {r.seq: r.reason for r in rec.PARSERS[feed](lines).collect()}
    assert tagged == reasons
