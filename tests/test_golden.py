"""Hand-made lines covering the tie, sentinel, ordering and malformed-line rules."""

import pytest
from pyspark.sql import functions as F

from feedlines.operators import payroll, ratings, stocks, text
from feedlines.sources import records as rec


def lines(spark, texts):
    return spark.createDataFrame(
        [(i + 1, "test.txt", t) for i, t in enumerate(texts)],
        "seq long, source string, line string")


def as_dict(df, key, *values):
    out = {}
    for row in df.collect():
        k = row[key]
        out[k] = row[values[0]] if len(values) == 1 else tuple(row[v] for v in values)
    return out


EMPLOYEES = ["e1,s1,100,2020", "e1,s1,200,2021", "e1,s2,301,2021", "07,s2,50,2020",
             "7,s3,80,n/a", "7,s3,80,n/a"]


def test_payroll_means_and_counts(spark):
    recs = rec.salary_records(lines(spark, EMPLOYEES))
    assert as_dict(payroll.avg_salary_by_sector(recs), "sector", "avg_salary") == {
        "s1": 150.0, "s2": 175.5, "s3": 80.0}
    by_emp = as_dict(payroll.avg_salary_by_employee(recs), "employee_id", "avg_salary")
    assert by_emp == pytest.approx({"e1": 601 / 3, "07": 50.0, "7": 80.0})
    assert as_dict(payroll.sector_count_by_employee(lines(spark, EMPLOYEES)), "employee_id",
                   "n_sectors") == {"e1": 3, "07": 1, "7": 2}
    assert as_dict(payroll.distinct_sectors_by_employee(recs), "employee_id", "n_sectors") == {
        "e1": 2, "07": 1, "7": 1}


def test_malformed_salary_lines(spark):
    # Made-up lines with broken salaries, a blank line and blanks around fields.
    raw = lines(spark, ["e1,s1,x", "e1,s1,3.0", "", "e1, s1, 12", "e2,s9,45,000", "e3,s9, -5 "])
    parsed = {r.seq: r for r in rec.parse_salary_lines(raw).collect()}
    assert [parsed[i].reason for i in range(1, 7)] == [
        "bad_number", "bad_number", "blank", None, None, None]
    assert (parsed[4].sector, parsed[4].salary) == (" s1", 12)
    assert (parsed[5].salary, parsed[5].year) == (45, "000")
    assert parsed[6].salary == -5
    counts = as_dict(payroll.sector_count_by_employee(raw), "employee_id", "n_sectors")
    assert counts == {"e1": 3, "": 1, "e2": 1, "e3": 1}


STOCKS = ["up,10,2020-01-01", "up,10,2020-01-02", "up,12.5,2020-01-03",
          "late,9,2020-01-02", "late,8,2020-01-01",
          "tie,5,2020-01-03", "tie,5,2020-01-01",
          "big,100000,2020-01-01", "big,150000,2020-01-02",
          "zero,0,2020-01-03",
          "neg,-2,2020-01-04", "neg,-1,2020-01-05",
          "back,1,2020-01-05", "back,2,2020-01-04"]


def _day(d):
    return f"2020-01-{d}" if d else ""


def test_price_extremes(spark):
    recs = rec.quote_records(lines(spark, STOCKS))
    bounded = as_dict(stocks.price_extreme_dates(recs), "company", "min_date", "max_date")
    expect = {"up": ("01", "03"), "late": ("01", "02"), "tie": ("03", "03"), "big": ("", "02"),
              "zero": ("03", ""), "neg": ("04", ""), "back": ("05", "04")}
    assert bounded == {c: (_day(a), _day(b)) for c, (a, b) in expect.items()}
    free = as_dict(stocks.price_extreme_dates(recs, bounded=False), "company", "min_date",
                   "max_date")
    expect_free = {"up": ("01", "03"), "late": ("01", "02"), "tie": ("03", "03"),
                   "big": ("01", "02"), "zero": ("03", "03"), "neg": ("04", "05"),
                   "back": ("05", "04")}
    assert free == {c: (_day(a), _day(b)) for c, (a, b) in expect_free.items()}


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1 << 20])
def test_stable_stocks_in_both_orders(spark, block_rows):
    recs = rec.quote_records(lines(spark, STOCKS)).repartition(3)
    arrival = {r.company for r in stocks.stable_stocks(recs, block_rows=block_rows).collect()}
    assert arrival == {"up", "tie", "big", "zero", "back"}
    by_date = {r.company for r in
               stocks.stable_stocks(recs, chronological=True, block_rows=block_rows).collect()}
    assert by_date == {"up", "late", "tie", "big", "zero"}
    statuses = {r.status for r in stocks.stable_stocks(recs, block_rows=block_rows).collect()}
    assert statuses == {"Estable o en crecimiento"}


def test_black_day_and_late_quotes(spark):
    recs = rec.quote_records(lines(spark, STOCKS))
    assert [tuple(r) for r in stocks.black_day(recs).collect()] == [("2020-01-04", 0.0)]
    for block_rows in (1, 2, 1 << 20):
        late = {r.seq: r.latest_seen_date
                for r in stocks.late_quotes(recs, block_rows=block_rows).collect()}
        assert late == {5: "2020-01-02", 7: "2020-01-03", 14: "2020-01-05"}


def test_black_day_sums_exactly(spark):
    # 0.1 + 0.2 is not 0.3 in doubles; the exact decimal total is.
    recs = rec.quote_records(lines(spark, ["a,0.1,2020-01-01", "b,0.2,2020-01-01",
                                           "c,0.3,2020-01-02"]))
    rows = stocks.daily_price_totals(recs).collect()
    totals = {r.date: r.total_price for r in rows}
    assert totals == {"2020-01-01": 0.3, "2020-01-02": 0.3}
    assert [r.date for r in stocks.black_day(recs).collect()] == ["2020-01-01"]


RATINGS = ["u1,9,4,drama,2020-02-01", "u2,10,4,drama,2020-02-01",
           "u1,20,3,comedy,2020-02-02", "u3,20,3,comedy,2020-02-02",
           "u2,30,4,comedy,2020-02-03", "u3,40,3,noir,2020-02-04"]


def test_rating_day_ties(spark):
    recs = rec.rating_records(lines(spark, RATINGS))
    assert [tuple(r) for r in ratings.busiest_day(recs).collect()] == [("2020-02-02", 2)]
    assert [tuple(r) for r in ratings.quietest_day(recs).collect()] == [("2020-02-03", 1)]
    assert [tuple(r) for r in ratings.worst_rated_day(recs).collect()] == [("2020-02-02", 3.0)]
    assert [tuple(r) for r in ratings.best_rated_day(recs).collect()] == [("2020-02-03", 4.0)]


def test_genre_extremes_by_sum_and_mean(spark):
    recs = rec.rating_records(lines(spark, RATINGS))
    by_sum = {r.genre: tuple(r)[1:] for r in ratings.genre_extremes(recs).collect()}
    assert by_sum == {"comedy": (4, "30", 6, "20"), "drama": (4, "10", 4, "9"),
                      "noir": (3, "40", 3, "40")}
    by_mean = {r.genre: tuple(r)[1:] for r in ratings.genre_extremes_by_mean(recs).collect()}
    assert by_mean == {"comedy": (3.0, "20", 4.0, "30"), "drama": (4.0, "10", 4.0, "9"),
                       "noir": (3.0, "40", 3.0, "40")}


def test_rating_line_shapes(spark):
    raw = lines(spark, ["u1,9,24,extra,drama,2020-02-01", "u1,9,4.5,drama,2020-02-01",
                        "u1,9,4,drama,2020/02/01", "u1,9,4", "", "u1,9, 5,drama,2020-02-30"])
    parsed = {r.seq: r for r in rec.parse_rating_lines(raw).collect()}
    assert (parsed[1].rating, parsed[1].genre, parsed[1].date, parsed[1].reason) == (
        24, "drama", "2020-02-01", None)
    assert [parsed[i].reason for i in range(2, 7)] == [
        "bad_number", "bad_date", "too_few_fields", "blank", "bad_date"]


def test_exact_mean_ordering(spark):
    # 1/3 and 333333333333333333/999999999999999999 are equal; 1/3 + tiny is larger, though
    # both round to the same double.
    from feedlines.functions.ordering import ratio_key
    df = spark.createDataFrame(
        [("a", 1, 3), ("b", 333333333333333333, 999999999999999999),
         ("c", 333333333333333334, 1000000000000000001)], "k string, s long, n long")
    keys = {r.k: r.key for r in df.select("k", ratio_key(F.col("s"), F.col("n")).alias("key"))
            .collect()}
    assert keys["a"] == keys["b"]
    assert keys["c"] > keys["a"]


def test_word_count_rules(spark):
    raw = lines(spark, ["a b  a", "", " A\tb, a", "x y é é"])
    counts = as_dict(text.word_count(raw), "word", "n")
    assert counts == {"a": 3, "A": 1, "b": 1, "b,": 1, "x y": 1, "é": 1,
                      "é": 1}
    folded = as_dict(text.word_count_normalized(raw), "word", "n")
    assert folded == {"a": 4, "b": 2, "x y": 1, "é": 2}


def test_empty_input_gives_no_rows(spark):
    empty = lines(spark, []).limit(0)
    recs = rec.rating_records(empty)
    for job in (ratings.busiest_day, ratings.quietest_day, ratings.worst_rated_day,
                ratings.best_rated_day, ratings.genre_extremes):
        assert job(recs).count() == 0
    assert stocks.black_day(rec.quote_records(empty)).count() == 0
    assert payroll.avg_salary_by_sector(rec.salary_records(empty)).count() == 0
