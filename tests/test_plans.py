"""Physical plans of the core jobs: JVM-only expressions, no single-task exchange, pruned scans.

Also checks that results do not depend on how the input is partitioned and that group counts
add up to the input.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlines.operators import ratings, stocks, text
from feedlines.plans import queries as q
from feedlines.sources.lines import read_line_table
from tests.conftest import data_dir

CORE_JOBS = [
    "avg_salary_by_sector", "avg_salary_by_employee", "sector_count_by_employee",
    "distinct_sectors_by_employee", "price_extreme_dates", "price_extreme_dates_unbounded",
    "stable_stocks", "stable_stocks_by_date", "black_day", "user_rating_stats", "busiest_day",
    "quietest_day", "movie_rating_stats", "worst_rated_day", "best_rated_day", "genre_extremes",
    "genre_extremes_by_mean", "word_count",
    # Trend and gap reports, whose windows are partitioned by their group key.
    "sector_salary_trend", "genre_share_by_month", "rating_cohort_activity", "quote_gaps",
    "price_volatility_by_company",
]

# Operators that would mean Python evaluation, whole groups in one row, or one task for all.
FORBIDDEN = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "collect_list", "collect_set", "Exchange SinglePartition", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_job_plans_stay_on_the_jvm(spark, capsys, name):
    plan = plan_of(getattr(q, name)(spark, data_dir("sf0.001")), capsys)
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plan contains {marker}"


def test_plan_check_sees_python_steps_and_global_windows(spark, capsys):
    # The normalised word count sends part of the vocabulary through Python on purpose.
    plan = plan_of(q.word_count_normalized(spark, data_dir("sf0.001")), capsys)
    assert "ArrowEvalPython" in plan
    # A running total over all dates, written without a partition key, for contrast.
    unkeyed = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = ratings.daily_rating_stats(q.ratings_of(spark, data_dir("sf0.001")))
    plan = plan_of(days.withColumn("running", F.sum("n_ratings").over(unkeyed)), capsys)
    assert "Exchange SinglePartition" in plan


@pytest.mark.parametrize("name", ["avg_salary_by_sector", "user_rating_stats", "black_day",
                                  "genre_extremes", "word_count"])
def test_scans_read_only_the_line_column(spark, capsys, name):
    plan = plan_of(getattr(q, name)(spark, data_dir("sf0.001")), capsys, mode="formatted")
    schemas = [line.strip() for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<line:string>" for s in schemas)


def test_keywords_read_and_fold_the_text_once(spark, capsys):
    plan = plan_of(q.document_keywords(spark, data_dir("sf0.001")), capsys, mode="formatted")
    assert "text_lines" not in plan and "ArrowEvalPython" not in plan


ORDER_FREE = [
    ("stable_stocks", lambda r: stocks.stable_stocks(r, block_rows=64)),
    ("stable_stocks_by_date", lambda r: stocks.stable_stocks(r, chronological=True,
                                                              block_rows=64)),
    ("price_extreme_dates", stocks.price_extreme_dates),
    ("late_quotes", lambda r: stocks.late_quotes(r, block_rows=64)),
    ("black_day", stocks.black_day),
    ("max_drawdown", stocks.max_drawdown),
]


@pytest.mark.parametrize("name,job", ORDER_FREE, ids=[n for n, _ in ORDER_FREE])
def test_arrival_order_jobs_ignore_partitioning(spark, name, job):
    records = q.quotes(spark, data_dir("sf0.01"))
    scattered = records.repartition(7).sortWithinPartitions(F.rand(3))
    assert sorted(map(tuple, job(records).collect())) == sorted(
        map(tuple, job(scattered).collect()))


def test_group_counts_add_up(spark):
    folder = data_dir("sf0.01")
    recs = q.ratings_of(spark, folder)
    n = recs.count()
    for per_group in (ratings.user_rating_stats(recs), ratings.movie_rating_stats(recs),
                      ratings.daily_rating_stats(recs), ratings.genre_rating_stats(recs)):
        assert per_group.agg(F.sum("n_ratings")).first()[0] == n
    quotes = q.quotes(spark, folder)
    assert stocks.daily_price_totals(quotes).agg(F.sum("n_quotes")).first()[0] == quotes.count()
    lines = read_line_table(spark, folder, "text_lines")
    assert text.word_count(lines).agg(F.sum("n")).first()[0] == text.words(lines).count()
