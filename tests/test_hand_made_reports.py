"""Reports over a few made-up lines, with results worked out by hand."""

import pytest

from feedlines.operators import files, payroll, quality, ratings, stocks, text
from feedlines.sources import records as rec
from feedlines.sources.lines import delimited_lines

SALARIES = ["e1,s1,100,2020", "e1,s1,400,2020", "e2,s1,200,n/a", "e3,s1,-100", "e1,s2,7,2021",
            "e4,s1,200,2020", "e1,s1,100,2020", "", "x,y", "e1,s1,abc,2020"]
QUOTES = ["a,10,2020-01-02", "a,20,2020-01-01", "a,30,2020-01-02", "b,0,2020-01-01",
          "b,15,2020-01-05", "a,15,2020-01-03", "a,x,2020-01-03", "a,1,2020-02-30", "a,x,nope",
          "a,10,2020-01-02"]
RATINGS = ["u1,9,4,drama,2020-01-31", "u1,10,4,drama,2020-02-01", "u2,9,0,Drama,2020-02-01",
           "u2,11,6,drama,2020-02-01", "u1,9,4,drama,2020-01-31", "u3,9,2,title,Drama,2020-02-01"]

PAYROLL_REPORTS = {
    payroll.salary_summary_by_sector: [("s1", 6, 4, -100, 400, 900, 150.0), ("s2", 1, 1, 7, 7, 7, 7.0)],
    payroll.avg_salary_by_sector_year: [
        ("s1", "2020", 4, 2, 200.0), ("s1", "n/a", 1, 1, 200.0), ("s1", None, 1, 1, -100.0),
        ("s2", "2021", 1, 1, 7.0)],
    payroll.employee_salary_by_year: [
        ("e1", "2020", 3, 600, 200.0, 1), ("e1", "2021", 1, 7, 7.0, 1), ("e2", "n/a", 1, 200, 200.0, 1),
        ("e3", None, 1, -100, -100.0, 1), ("e4", "2020", 1, 200, 200.0, 1)],
    payroll.top_paid_employees_by_sector: [
        ("s1", 1, "e1", 200.0), ("s1", 2, "e2", 200.0), ("s1", 3, "e4", 200.0), ("s2", 1, "e1", 7.0)],
}
STOCK_REPORTS = {
    stocks.lowest_total_days: [(1, "2020-01-03", 15.0, 1), (2, "2020-01-05", 15.0, 1),
                               (3, "2020-01-01", 20.0, 2), (4, "2020-01-02", 50.0, 3)],
    stocks.price_range_by_company: [("a", 5, 10.0, 30.0, 10.0, 10.0, "2020-01-01", "2020-01-03"),
                                    ("b", 2, 0.0, 15.0, 0.0, 15.0, "2020-01-01", "2020-01-05")],
    stocks.daily_close_change: [
        ("a", "2020-01-01", 20.0, None, None, None), ("a", "2020-01-02", 10.0, 20.0, -10.0, -0.5),
        ("a", "2020-01-03", 15.0, 10.0, 5.0, 0.5), ("b", "2020-01-01", 0.0, None, None, None),
        ("b", "2020-01-05", 15.0, 0.0, 15.0, None)],
    stocks.moving_average_price: [
        ("a", "2020-01-01", 20.0, 20.0, 1), ("a", "2020-01-02", 10.0, 15.0, 2),
        ("a", "2020-01-03", 15.0, 15.0, 3), ("b", "2020-01-01", 0.0, 0.0, 1),
        ("b", "2020-01-05", 15.0, 7.5, 2)],
}
RATING_REPORTS = {
    ratings.movie_rating_stats: [("10", 1, 4.0), ("11", 1, 6.0), ("9", 4, 2.5)],
    ratings.daily_rating_stats: [("2020-01-31", 2, 1, 4.0), ("2020-02-01", 4, 3, 3.0)],
    ratings.rating_value_histogram: [(0, 1, 1 / 6), (2, 1, 1 / 6), (4, 3, 0.5), (6, 1, 1 / 6)],
    ratings.genre_rating_stats: [("Drama", 2, 1, 2, 1.0), ("drama", 4, 3, 2, 4.5)],
    ratings.top_movies_per_genre: [("Drama", 1, "9", 2, 2), ("drama", 1, "9", 8, 2),
                                   ("drama", 2, "11", 6, 1), ("drama", 3, "10", 4, 1)],
    ratings.user_genre_counts: [("u1", "drama", 3, 4.0), ("u2", "Drama", 1, 0.0),
                                ("u2", "drama", 1, 6.0), ("u3", "Drama", 1, 2.0)],
    ratings.movie_genre_conflicts: [("9", 2, "Drama", 4)],
    ratings.user_activity_span: [("u1", "2020-01-31", "2020-02-01", 2, 3),
                                 ("u2", "2020-02-01", "2020-02-01", 1, 2),
                                 ("u3", "2020-02-01", "2020-02-01", 1, 1)],
    ratings.monthly_genre_trend: [("Drama", "2020-02", 2, 1.0), ("drama", "2020-01", 2, 4.0),
                                  ("drama", "2020-02", 2, 5.0)],
    # All three users rated 9, one of them 10 and another 11.
    ratings.movies_rated_together: [("10", "9", 1, 1, 3, 1.0), ("11", "9", 1, 1, 3, 1.0)],
}


def lines(spark, texts, source="test.txt"):
    return spark.createDataFrame([(i, source, t) for i, t in enumerate(texts, 1)],
                                 "seq long, source string, line string")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("parse, texts, reports", [
    (rec.salary_records, SALARIES, PAYROLL_REPORTS), (rec.quote_records, QUOTES, STOCK_REPORTS),
    (rec.rating_records, RATINGS, RATING_REPORTS)], ids=["payroll", "stocks", "ratings"])
def test_record_reports(spark, parse, texts, reports):
    records = parse(lines(spark, texts))
    for report, want in reports.items():
        assert rows(report(records)) == sorted(want, key=repr), report.__name__


def test_moving_average_covers_five_dates(spark):
    quotes = rec.quote_records(lines(spark, [f"c,{i},2020-01-0{i}" for i in range(1, 7)]))
    assert rows(stocks.moving_average_price(quotes))[-1] == ("c", "2020-01-06", 6.0, 4.0, 5)


def test_line_reports(spark):
    feeds = {"salary": lines(spark, SALARIES), "quote": lines(spark, QUOTES)}
    assert rows(quality.rejected_line_report(feeds)) == [
        ("quote", "bad_date", 1, 8), ("quote", "bad_number", 2, 7), ("salary", "bad_number", 1, 10),
        ("salary", "blank", 1, 8), ("salary", "too_few_fields", 1, 9)]
    assert rows(quality.repeated_line_report(feeds)) == [
        ("quote", "a,10,2020-01-02", 2, 1, 10), ("salary", "e1,s1,100,2020", 2, 1, 7)]
    assert rows(delimited_lines({"salary": lines(spark, ["a,, b,", ""])})) == [
        ("salary", 1, "test.txt", 4, ["a", "", " b", ""]), ("salary", 2, "test.txt", 1, [""])]


def test_word_reports(spark):
    prose = lines(spark, ["b a  b"], "x").union(lines(spark, ["a\tc"], "y"))
    assert rows(text.top_words(prose)) == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert rows(text.word_count_by_source(prose)) == [
        ("x", "a", 1), ("x", "b", 2), ("y", "a", 1), ("y", "c", 1)]


def test_file_reports(spark):
    entries = spark.createDataFrame(
        [("/r", "/r", "a.txt", "file", 1, 1), ("/r", "/r", "d", "dir", 1, None),
         ("/r", "/r/d", "a.txt", "file", 2, 2), ("/r", "/r/d", "A.txt", "file", 2, 3),
         ("/s", "/s", "a.txt", "file", 1, 4)],
        "root string, parent string, name string, kind string, depth int, size_bytes long").selectExpr(
        "*", "concat(parent, '/', name) AS path", "timestamp'2024-01-01 00:00:00' AS modified_at")
    assert [r[:5] for r in rows(files.list_files_recursive(entries))] == [
        ("/r", "/r/a.txt", "a.txt", 1, 1), ("/r", "/r/d/A.txt", "A.txt", 2, 3),
        ("/r", "/r/d/a.txt", "a.txt", 2, 2), ("/s", "/s/a.txt", "a.txt", 1, 4)]
    assert rows(files.duplicate_file_names(entries)) == [("/r", "a.txt", 2, 3)]
    asked = [(1, "get_file", "/r", "zz"), (1, "get_file", "/r", "zz"), (2, "get_file", "/s", "zz"),
             (3, "get_file", "/r", "aa"), (4, "get_file", "/r", "a.txt"), (5, "get_file", "/r", None),
             (6, "GET_FILE", "/r", "aa"), (7, "get_file", "/s", "A.txt")]
    requests = spark.createDataFrame(asked, "request_id long, method string, root string, name string")
    assert rows(files.most_requested_missing_names(requests, entries)) == [
        (1, "zz", 2), (2, "A.txt", 1), (3, "aa", 1)]
