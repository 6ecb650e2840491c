"""Hand-made lines for the trend and gap reports: unusable years, repeated days, shares."""

import pytest

from feedlines.operators import payroll, ratings, stocks
from feedlines.sources import records as rec
from tests.test_golden import lines


def test_sector_salary_trend_skips_unusable_years(spark):
    # Made-up payroll lines: a blank-padded year, a text year, a missing year and a gap year.
    raw = lines(spark, ["e1,s1,100,2019", "e2,s1,300, 2019 ", "e1,s1,150,2021", "e1,s1,999,n/a",
                        "e3,s1,50", "e1,s2,0,2020", "e2,s2,10,2021"])
    got = {(r.sector, r.year): r for r in
           payroll.sector_salary_trend(rec.salary_records(raw)).collect()}
    assert sorted(got) == [("s1", 2019), ("s1", 2021), ("s2", 2020), ("s2", 2021)]
    first, later = got[("s1", 2019)], got[("s1", 2021)]
    assert (first.n_records, first.avg_salary, first.prev_year, first.change) == (
        2, 200.0, None, None)
    assert (later.prev_year, later.prev_avg_salary, later.change) == (2019, 200.0, -50.0)
    assert later.pct_change == pytest.approx(-0.25)
    assert got[("s2", 2021)].change == 10.0
    assert got[("s2", 2021)].pct_change is None


def test_quote_gaps_between_quoted_days(spark):
    raw = lines(spark, ["a,1,2020-01-01", "a,2,2020-01-01", "a,3,2020-01-02", "a,4,2020-01-06",
                        "a,5,2020-01-03", "b,1,2020-02-28", "b,1,2020-03-01", "c,1,2020-05-05"])
    got = sorted(tuple(r) for r in stocks.quote_gaps(rec.quote_records(raw)).collect())
    assert got == [("a", "2020-01-04", "2020-01-05", 2, "2020-01-03", "2020-01-06"),
                   ("b", "2020-02-29", "2020-02-29", 1, "2020-02-28", "2020-03-01")]
    longer = stocks.quote_gaps(rec.quote_records(raw), min_days=2).collect()
    assert [(r.company, r.n_days) for r in longer] == [("a", 2)]


def test_genre_share_by_month_adds_up(spark):
    raw = lines(spark, ["u,m,4,drama,2020-01-05", "u,m,5,drama,2020-01-09",
                        "v,n,3,comedy,2020-01-20", "v,n,3,comedy,2020-02-01"])
    got = {(r.month, r.genre): (r.n_ratings, r.month_ratings, r.share)
           for r in ratings.genre_share_by_month(rec.rating_records(raw)).collect()}
    assert got[("2020-01", "drama")] == (2, 3, pytest.approx(2 / 3))
    assert got[("2020-01", "comedy")] == (1, 3, pytest.approx(1 / 3))
    assert got[("2020-02", "comedy")] == (1, 1, 1.0)


def test_price_volatility_skips_zero_closes(spark):
    raw = lines(spark, ["a,10,2020-01-01", "a,11,2020-01-02", "a,9.9,2020-01-03",
                        "z,0,2020-01-01", "z,5,2020-01-02", "z,10,2020-01-03",
                        "one,3,2020-01-01"])
    got = {r.company: r for r in stocks.price_volatility_by_company(
        rec.quote_records(raw)).collect()}
    assert sorted(got) == ["a", "z"]
    a = got["a"]
    assert a.n_changes == 2
    assert a.avg_pct_change == pytest.approx((0.1 - 0.1) / 2, abs=1e-12)
    assert a.stddev_pct_change == pytest.approx(0.1 * 2 ** 0.5)
    assert (a.largest_fall, a.largest_rise) == (pytest.approx(-0.1), pytest.approx(0.1))
    # The change from a close of 0 has no relative size; one change leaves no deviation.
    assert (got["z"].n_changes, got["z"].stddev_pct_change) == (1, None)


def test_rating_cohorts_follow_first_month(spark):
    raw = lines(spark, ["u1,m,4,g,2019-12-31", "u1,m,3,g,2020-01-01", "u1,m,3,g,2020-01-05",
                        "u2,m,5,g,2020-01-02", "u2,m,5,g,2021-01-02", "u3,m,1,g,2020-01-09"])
    got = {(r.cohort_month, r.month): (r.months_since, r.n_users, r.n_ratings)
           for r in ratings.rating_cohort_activity(rec.rating_records(raw)).collect()}
    assert got == {("2019-12", "2019-12"): (0, 1, 1), ("2019-12", "2020-01"): (1, 1, 2),
                   ("2020-01", "2020-01"): (0, 2, 2), ("2020-01", "2021-01"): (12, 1, 1)}
