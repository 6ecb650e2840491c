"""The results of the classic record jobs, kept up to date as deliveries of feed lines arrive.

For every job, a summary holds what later lines can change: counts and exact sums by id or date, each
company's extremes and trend. A delivery is summarised by itself, its summaries are merged with the
stored ones, and all results follow from those. Earlier lines are never read again, so an update costs
the new lines and the number of ids, not the length of the feeds.

An update writes everything into a new folder, and then one entry for each name that it covers into
the table ``applied``. Without those entries it doesn't count, so a run that was cut short can simply be
repeated, and a delivery whose name is there is not applied again. One update runs at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from feedlines.functions.aggregates import exact_sum, price_sums, price_total
from feedlines.functions.ordering import ratio_key
from feedlines.functions.sequences import block_trends, merge_trends, seq_blocks
from feedlines.operators import payroll, stocks
from feedlines.session import join_path
from feedlines.sources import records as rec
from feedlines.sources.lines import read_text_lines
from feedlines.streaming.tables import read_batches

APPLIED = "number bigint, name string, folder string"
#: What the rows of each job's result are about; None where the result is a single row.
RESULT_KEYS = {
    "avg_salary_by_sector": "sector", "avg_salary_by_employee": "employee_id",
    "sector_count_by_employee": "employee_id", "price_extreme_dates": "company", "stable_stocks": "company",
    "black_day": None, "user_rating_stats": "user_id", "busiest_day": None, "quietest_day": None,
    "movie_rating_stats": "movie_id", "worst_rated_day": None, "best_rated_day": None, "genre_extremes": "genre",
}


def summarise(feeds: dict[str, DataFrame],
              stored: Callable[[DataFrame, str, str], DataFrame]) -> dict[str, DataFrame]:
    """The summaries of line tables by feed (salary, quote and rating).

    Several summaries read the same records, so these are written with ``stored`` and parsed only once.
    """
    salaries, quotes, ratings = (stored(parse(feeds[feed]), "records", feed) for feed, parse in (
        ("salary", rec.salary_records), ("quote", rec.quote_records), ("rating", rec.rating_records)))

    def sums(records: DataFrame, value: str, *keys: str) -> DataFrame:
        return records.groupBy(*keys).agg(F.count("*").alias("n"), exact_sum(value).alias("total"))

    price = F.col("price")
    blocks = seq_blocks(quotes)
    trends = block_trends(quotes, ["company"], ["seq"], "price", blocks)
    return {
        "sectors": sums(salaries, "salary", "sector"),
        "employees": sums(salaries, "salary", "employee_id"),
        "payroll_lines": payroll.sector_count_by_employee(feeds["salary"]),
        "extremes": quotes.groupBy("company").agg(
            F.min(F.when(price < stocks.LOW_BOUND, F.struct("price", "seq", "date"))).alias("low"),
            F.min(F.when(price > stocks.HIGH_BOUND, F.struct((-price).alias("price"), "seq", "date"))).alias("high"),
        ).select("company", *(F.col(f"{end}.{part}").alias(f"{end}_{part}")
                              for end in ("low", "high") for part in ("price", "date"))),
        "trends": merge_trends(trends, ["company"], [f"_block{i}" for i in range(len(blocks))]),
        "price_days": quotes.groupBy("date").agg(*(c.alias(name) for name, c in price_sums("price").items())),
        "users": sums(ratings, "rating", "user_id"),
        "days": sums(ratings, "rating", "date"),
        "genre_movies": sums(ratings, "rating", "genre", "movie_id"),
    }


def merge(name: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """The summary ``name`` of earlier lines and of new ones, which arrived after them, as one."""
    both = stored.withColumn("_turn", F.lit(0)).unionByName(new.withColumn("_turn", F.lit(1)))
    if name == "trends":
        return merge_trends(both, ["company"], ["_turn"])
    if name == "extremes":
        # Of equal prices, the one that arrived first counts.
        ends = [F.min(F.when(F.col(f"{end}_price").isNotNull(), F.struct(f"{end}_price", "_turn", f"{end}_date")))
                .alias(end) for end in ("low", "high")]
        return both.groupBy("company").agg(*ends).select("company", "low.low_price", "low.low_date",
                                                         "high.high_price", "high.high_date")
    keys = [f.name for f in new.schema if isinstance(f.dataType, StringType)]
    return both.groupBy(*keys).agg(*(
        F.sum(f.name).cast(f.dataType).alias(f.name) for f in new.schema if f.name not in keys))


def results(sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every job's result, by name, from the summaries of all lines."""
    n, total = F.col("n"), F.col("total")
    mean = total.cast("double") / n

    def one_day(days: DataFrame, choose: Callable[[Column], Column], order: str, shown: str) -> DataFrame:
        best = choose(F.struct(F.col(order).alias("order"), "date", F.col(shown).alias(shown)))
        return days.agg(best.alias("day")).where("day IS NOT NULL").select("day.date", f"day.{shown}")

    def rated(summary: DataFrame, key: str) -> DataFrame:
        return summary.select(key, n.alias("n_ratings"), mean.alias("avg_rating"))

    days = sums["days"].select("date", n.alias("n_ratings"), mean.alias("avg_rating"), ratio_key(total, n).alias("ratio"))
    prices = sums["price_days"]
    prices = prices.select("date", price_total({c: F.col(c) for c in prices.columns if c != "date"}).alias("exact"))
    prices = prices.withColumn("total_price", F.col("exact.value"))
    scored = F.struct(total.cast("long").alias("score"), "movie_id")
    movies = sums["genre_movies"]
    return {
        "avg_salary_by_sector": sums["sectors"].select("sector", mean.alias("avg_salary")),
        "avg_salary_by_employee": sums["employees"].select("employee_id", mean.alias("avg_salary")),
        "sector_count_by_employee": sums["payroll_lines"],
        "price_extreme_dates": sums["extremes"].select(
            "company", F.coalesce("low_date", F.lit("")).alias("min_date"),
            F.coalesce("high_date", F.lit("")).alias("max_date")),
        "stable_stocks": sums["trends"].where("inner_ok AND first_value >= 0").select(
            "company", F.lit(stocks.STABLE_STATUS).alias("status")),
        "black_day": one_day(prices, F.min, "exact", "total_price"),
        "user_rating_stats": rated(sums["users"], "user_id"),
        "busiest_day": one_day(days, F.max, "n_ratings", "n_ratings"),
        "quietest_day": one_day(days, F.min, "n_ratings", "n_ratings"),
        "movie_rating_stats": rated(movies.groupBy("movie_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")), "movie_id"),
        "worst_rated_day": one_day(days, F.min, "ratio", "avg_rating"),
        "best_rated_day": one_day(days, F.max, "ratio", "avg_rating"),
        "genre_extremes": movies.groupBy("genre").agg(F.min(scored).alias("worst"), F.max(scored).alias("best")).select(
            "genre", F.col("worst.score").alias("worst_score"), F.col("worst.movie_id").alias("worst_movie"),
            F.col("best.score").alias("best_score"), F.col("best.movie_id").alias("best_movie")),
    }


def changed_values(job: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per value of a job's result that differs: job, item, field, old and new number or text.

    Doubles that differ by a relative 1e-9 at most count as equal.
    """
    key = RESULT_KEYS[job]
    item = (F.col(key) if key else F.lit("")).alias("item")
    fields = [f for f in after.schema if f.name != key]
    names = [f.name for f in fields]
    both = before.select(item, F.struct(*names).alias("old")).join(
        after.select(item, F.struct(*names).alias("new")), "item", "full")
    values = []
    for field in fields:
        old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        same = old.eqNullSafe(new)
        if isinstance(field.dataType, DoubleType):
            near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
            same = same | F.coalesce(near, F.lit(False))
        text = isinstance(field.dataType, StringType)
        none = F.lit(None)
        values.append(F.struct(
            F.lit(field.name).alias("field"), same.alias("same"),
            *((none if text else side).cast("double").alias(f"{name}_number") for name, side in (("old", old), ("new", new))),
            *((side if text else none).cast("string").alias(f"{name}_text") for name, side in (("old", old), ("new", new)))))
    return both.select(F.lit(job).alias("job"), "item", F.inline(F.array(*values))).where("NOT same").drop("same")


def apply_delivery(feeds: dict[str, DataFrame], output: str, names: Sequence[str]) -> DataFrame:
    """Bring the results under ``output`` up to date with new line tables by feed, and return what changed.

    ``names`` identify the delivery, by one name or by those of its files. If all were applied before,
    nothing is done, and the changes of that time are returned. The newest results lie in
    ``<folder>/results/<job>`` of the last entry of ``<output>/applied``.
    """
    spark = feeds["salary"].sparkSession
    applied = read_batches(spark, join_path(output, "applied"), APPLIED)
    done = applied.where(F.col("name").isin(*names)).orderBy(F.desc("number")).collect()
    if {entry.name for entry in done} == set(names):
        return spark.read.parquet(join_path(output, done[0].folder, "changes"))
    if done:
        raise ValueError(f"applied before, with another delivery: {', '.join(sorted(e.name for e in done))}")
    last = applied.orderBy(F.desc("number")).first()
    folder = uuid.uuid4().hex

    def stored(table: DataFrame, *place: str) -> DataFrame:
        path = join_path(output, folder, *place)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    def earlier(table: DataFrame, *place: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(join_path(output, last.folder, *place)) if last else table.limit(0)

    summaries = {name: stored(merge(name, earlier(new, "summaries", name), new) if last else new, "summaries", name)
                 for name, new in summarise(feeds, stored).items()}
    changes = []
    for job, result in results(summaries).items():
        after = stored(result, "results", job)
        changes.append(changed_values(job, earlier(after, "results", job), after))
    changed = stored(reduce(DataFrame.unionByName, changes), "changes")
    number = last.number + 1 if last else 0
    spark.createDataFrame([(number, name, folder) for name in names], APPLIED).coalesce(1).write.mode(
        "append").parquet(join_path(output, "applied"))
    return changed


def apply_new_files(spark: SparkSession, inputs: dict[str, str], output: str) -> DataFrame | None:
    """:func:`apply_delivery` with the text files of folders by feed that no earlier run applied.

    None if there is no new file. A file must be whole when it is applied: lines added later are not seen.
    """
    applied = {e.name for e in read_batches(spark, join_path(output, "applied"), APPLIED).select("name").collect()}
    feeds, names = {}, []
    for feed, path in inputs.items():
        # Spark lists local files as file:///a but calls them file:/a in their rows.
        found = {re.sub("^file:/+", "file:/", name) for name in read_text_lines(spark, path).inputFiles()}
        new = sorted(found - applied)
        feeds[feed] = read_text_lines(spark, path, files=new)
        names += new
    return apply_delivery(feeds, output, names) if names else None
