"""Streaming word counts, daily rating counts, stable stocks, price extremes and price falls.

Each job consumes a landing folder of line-table files (see :mod:`feedlines.streaming.tables`),
keeps its running result in Spark's checkpointed state or in a summary of each micro-batch, and
writes what each micro-batch changed into an output table. Results do not depend on batch sizes, and a job
stopped at any point resumes from its checkpoint without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.functions.sequences import block_trends, join_trends, merge_trends, seq_blocks
from feedlines.operators import stocks
from feedlines.operators.custom import reduce_groups
from feedlines.operators.text import words
from feedlines.session import join_path
from feedlines.sources import records as rec
from feedlines.streaming import tables
from feedlines.streaming.tables import (
    current_versions,
    line_stream,
    read_batches,
    read_upserts,
    run_until_caught_up,
    upsert_batch,
)


def _paths(work: str) -> tuple[str, str, str]:
    return (join_path(work, "checkpoint"), join_path(work, "table"),
            join_path(work, "rejects"))


def streaming_word_count(spark: SparkSession, landing: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Word counts over every text line that has landed: word, n."""
    checkpoint, table, _ = _paths(work)
    counts = words(line_stream(spark, landing, files_per_batch)).groupBy("word").agg(
        F.count("*").alias("n"))
    run_until_caught_up(counts, checkpoint, lambda b, i: upsert_batch(b, i, table, ["word"]))
    return read_upserts(spark, table, ["word"], "word string, n bigint")


def streaming_daily_rating_counts(spark: SparkSession, landing: str, work: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Running count and mean rating per date: date, n_ratings, avg_rating.

    Late lines (old dates) update their date's row whenever they arrive.
    """
    checkpoint, table, _ = _paths(work)
    records = rec.rating_records(line_stream(spark, landing, files_per_batch))
    totals = records.groupBy("date").agg(F.count("*").alias("n_ratings"),
                                         F.sum(F.col("rating").cast("decimal(20,0)")).alias("rating_sum"))
    run_until_caught_up(totals, checkpoint, lambda b, i: upsert_batch(b, i, table, ["date"]))
    current = read_upserts(spark, table, ["date"],
                           "date string, n_ratings bigint, rating_sum decimal(30,0)")
    return current.select("date", "n_ratings",
                          (F.col("rating_sum").cast("double") / F.col("n_ratings"))
                          .alias("avg_rating"))


def streaming_price_extremes(spark: SparkSession, landing: str, work: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per company, the dates of the lowest price below 100000 and the highest above 0.

    The running minimum of (price, seq, date) lives in aggregation state, so a later equal
    price never replaces an earlier one.
    """
    checkpoint, table, _ = _paths(work)
    records = rec.quote_records(line_stream(spark, landing, files_per_batch))
    price = F.col("price")
    extremes = records.groupBy("company").agg(
        F.min(F.when(price < stocks.LOW_BOUND, F.struct(price.alias("p"), "seq", "date")))
        .alias("low"),
        F.min(F.when(price > stocks.HIGH_BOUND, F.struct((-price).alias("p"), "seq", "date")))
        .alias("high"),
    ).select("company", F.coalesce(F.col("low.date"), F.lit("")).alias("min_date"),
             F.coalesce(F.col("high.date"), F.lit("")).alias("max_date"))
    run_until_caught_up(extremes, checkpoint, lambda b, i: upsert_batch(b, i, table, ["company"]))
    return read_upserts(spark, table, ["company"],
                        "company string, min_date string, max_date string")


_TRENDS = ("company string, _block0 bigint, inner_ok boolean, first_value double, "
           "last_value double, batch bigint")


def streaming_stable_stocks(spark: SparkSession, landing: str, work: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Companies whose quotes, in arrival order, never fall (the first compared with 0).

    Each micro-batch writes one summary per company and block of seq: the first and last price,
    and whether a price fell in between. From time to time all summaries of a company become one.
    Reading puts the last ones together in order, so no task holds a company's quotes and no state
    is kept. Quotes must land in seq order. Rejected
    lines are set aside in ``<work>/rejects`` once each.
    """
    checkpoint, table, rejects_dir = _paths(work)
    lines = line_stream(spark, landing, files_per_batch)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        trends = block_trends(batch, ["company"], ["seq"], "price", seq_blocks(batch))
        upsert_batch(trends, batch_id, table)
        if (batch_id + 1) % tables.MERGE_EVERY == 0:
            merged = merge_trends(current_versions(spark, table), ["company"], ["batch", "_block0"])
            merged.withColumn("_block0", F.lit(0).cast("long")).write.mode("overwrite").parquet(
                join_path(f"{table}_merged", f"batch={batch_id}"))

    run_until_caught_up(rec.quote_records(lines), checkpoint, summarise, output_mode="append")
    rejected = rec.rejected_lines("quote", line_stream(spark, landing, files_per_batch))
    run_until_caught_up(rejected, join_path(work, "rejects-checkpoint"),
                        output_mode="append", sink=rejects_dir)
    trends = current_versions(spark, table, _TRENDS)
    verdict = join_trends(trends, ["company"], ["batch", "_block0"])
    return verdict.filter("ok").select("company",
                                       F.lit(stocks.STABLE_STATUS).alias("status"))


_ALERTS = "seq bigint, company string, date string, price double, high double"


def price_fall_alerts_stream(spark: SparkSession, landing: str, work: str, files_per_batch: int | None = None,
                             share: float = 0.75) -> DataFrame:
    """Quotes at which a company has fallen to ``share`` of its high or below: seq, company, date, price, high.

    The high is the highest price since the company's last alert, whose own price is the first to
    count. Only a high above 0 can raise an alert. Quotes must land in seq order.

    Whether a quote raises an alert depends on the alerts before it, so a company's quotes of one
    micro-batch pass through one task, in order and without being held in memory.
    ``files_per_batch`` bounds their number. Highs are carried from batch to batch in ``<work>/highs``.
    """
    checkpoint, table, _ = _paths(work)
    highs = join_path(work, "highs")

    def watch(key: tuple, quotes: Iterator[dict]) -> Iterator[tuple]:
        high = None
        for quote in quotes:
            price = quote["price"]
            if high is not None and high > 0 and price <= share * high:
                yield quote["seq"], *key, quote["date"], price, high
                high = price
            else:
                high = price if high is None else max(high, price)
        yield None, *key, None, None, high

    def alert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        quotes = batch.select("company", "seq", "date", "price")
        # A company's high so far comes first, as a quote without seq.
        known = read_upserts(session, highs, ["company"], "company string, high double", before=batch_id).join(
            quotes.select("company").distinct(), "company", "left_semi").select(
            "company", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("date"),
            F.col("high").alias("price"))
        upsert_batch(reduce_groups(known.unionByName(quotes), ["company"], watch, _ALERTS, order_by=["seq"]),
                     batch_id, table)
        written = session.read.schema(_ALERTS).parquet(join_path(table, f"batch={batch_id}"))
        upsert_batch(written.where("seq IS NULL").select("company", "high"), batch_id, highs, ["company"])

    run_until_caught_up(rec.quote_records(line_stream(spark, landing, files_per_batch)), checkpoint, alert,
                        output_mode="append")
    return read_batches(spark, table, _ALERTS).where("seq IS NOT NULL").drop("batch")
