import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from feedlines.functions.aggregates import exact_price_total, exact_sum, mean
from feedlines.operators import payroll, stocks
from feedlines.streaming import feeds

QUOTES = "seq long, company string, price double, date string"


def test_sums_of_large_integers(spark):
    top, low = 2**63 - 1, -2**63
    numbers = [top, top, top - 5, low, -1, 7, 1 << 22, -(1 << 44) - 3]
    frame = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n long")
    total, average = frame.agg(exact_sum("n"), mean("n")).first()
    assert int(total) == sum(numbers) and average == pytest.approx(sum(numbers) / len(numbers), rel=1e-15)
    assert frame.where("n IS NULL").agg(exact_sum("n"), mean("n")).first()[:] == (None, None)
    salaries = spark.createDataFrame([("s", top), ("s", top)], "sector string, salary long")
    assert payroll.avg_salary_by_sector(salaries).first().avg_salary == float(top)


def test_price_totals_keep_every_decimal(spark):
    many = spark.range(40_000).selectExpr("id AS seq", "'A' AS company", "0.3000000000004D AS price",
                                          "'2020-01-01' AS date")
    assert stocks.black_day(many).first().total_price == 12000.00000002


def test_price_totals_against_decimals(spark):
    rng = random.Random(3)
    prices = [(g, rng.choice([-1, 1]) * round(10 ** rng.uniform(-7, 7 + g), rng.randint(0, 2 + 2 * g)))
              for g in range(5) for _ in range(400)]
    prices += [(5, 1e7), (5, 9999999.99999999), (5, -0.0), (5, 1e-8), (6, 1e-9), (6, 4e-9)]
    got = spark.createDataFrame(prices, "g int, price double").groupBy("g").agg(exact_price_total("price").alias("t"))
    want = {g: sum(Decimal(repr(p)) for h, p in prices if h == g) for g in range(7)}
    assert {r.g: r.t.exact for r in got.collect()} == {
        g: total.quantize(Decimal("1e-8"), ROUND_HALF_UP) for g, total in want.items()}


def test_price_totals_out_of_decimal_range(spark):
    rows = [(1, "A", 1e30, "2020-01-01"), (2, "A", float("inf"), "2020-01-02"), (3, "A", -2.5, "2020-01-03"),
            (4, "A", 99999999999999999.5, "2020-01-04"), (5, "A", 1.0, "2020-01-01")]
    frame = spark.createDataFrame(rows, QUOTES)
    got = {r.date: r.total_price for r in stocks.daily_price_totals(frame).collect()}
    assert got == {"2020-01-01": 1e30, "2020-01-02": float("inf"), "2020-01-03": -2.5, "2020-01-04": 1e17}
    assert stocks.black_day(frame).first().date == "2020-01-03"
    assert frame.where("seq = 0").agg(exact_price_total("price").alias("t")).first().t.value is None


def test_means_of_very_large_numbers(spark, scratch):
    large = 9 * 10**18
    salaries = spark.createDataFrame([("e", "s", large), ("e", "s", large), ("f", "s", large - 2**12)],
                                     "employee_id string, sector string, salary long")
    assert [tuple(r) for r in payroll.top_paid_employees_by_sector(salaries).orderBy("rank").collect()] == [
        ("s", 1, "e", 9e18), ("s", 2, "f", 9e18 - 2**12)]
    lines = [(i, "f", f"u,m,{large},drama,2020-01-01") for i in range(3)]
    spark.createDataFrame(lines, "seq long, source string, line string").write.parquet(f"{scratch}/in")
    got = feeds.streaming_daily_rating_counts(spark, f"{scratch}/in", f"{scratch}/work")
    assert [tuple(r) for r in got.collect()] == [("2020-01-01", 3, 9e18)]
