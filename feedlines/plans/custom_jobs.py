"""Jobs written with the mapper/reducer API of :mod:`feedlines.operators.custom`.

They restate built-in jobs in user code, as a template for new jobs and as a check of the
API: the word mapper yields what ``word_count`` counts, the trend reducer finds the same
companies as ``stable_stocks``, and the three-step day job finds ``busiest_day``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.operators.custom import chain, flat_map_rows, map_step, reduce_step
from feedlines.operators.stocks import STABLE_STATUS
from feedlines.plans.queries import quotes, ratings_of
from feedlines.sources.lines import read_line_table

ASCII_BLANKS = " \t\n\r\x0b\x0c"  # the characters that separate words


def word_mapper(row: dict) -> Iterator[tuple]:
    """Mapper: one (word, 1) pair per word of the line."""
    word = []
    for ch in row["line"] + " ":
        if ch in ASCII_BLANKS:
            if word:
                yield "".join(word), 1
                word = []
        else:
            word.append(ch)


def custom_row_mapper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of text_lines as a (key, value) row from a Python mapper."""
    lines = read_line_table(spark, tables_dir, "text_lines")
    return flat_map_rows(lines, word_mapper, "key string, value bigint")


def block_reducer(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Step 1: whether a company's prices fall inside one block of arrival, and the first and last."""
    first = before = next(rows)["price"]
    steady = True
    for row in rows:
        steady = steady and row["price"] >= before
        before = row["price"]
    yield *key, steady, first, before


def trend_reducer(key: tuple, blocks: Iterator[dict]) -> Iterator[tuple]:
    """Step 2: the company when its prices fall neither inside its blocks nor between them."""
    before = 0.0
    for block in blocks:
        if not block["steady"] or block["first"] < before:
            return
        before = block["last"]
    yield key[0], STABLE_STATUS


def custom_group_reducer(spark: SparkSession, tables_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Stable companies found by Python reducers over each company's quotes in seq order.

    The quotes of a busy company are dealt to many tasks, by blocks of ``block_rows`` lines of the feed.
    """
    block = F.floor(F.col("seq") / block_rows).cast("long").alias("block")
    return chain(
        quotes(spark, tables_dir).select("company", block, "seq", "price"),
        reduce_step(["company", "block"], block_reducer,
                    "company string, block bigint, steady boolean, first double, last double", order_by=["seq"]),
        reduce_step(["company"], trend_reducer, "company string, status string", order_by=["block"]),
    )


def day_mapper(row: dict) -> Iterator[tuple]:
    """Step 1: a rating record's date with a count of one."""
    yield row["date"], 1


def day_reducer(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Step 2: the number of ratings of one date."""
    yield key[0], sum(r["n"] for r in rows)


def day_combiner(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Step 2, map side: one partial count per date and task."""
    yield key[0], sum(r["n"] for r in rows)


def busiest_combiner(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Step 3, map side: each task's busiest date (the later date on equal counts)."""
    best = max(rows, key=lambda r: (r["n_ratings"], r["date"]))
    yield best["date"], best["n_ratings"], key[0]


def busiest_reducer(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """Step 3: the first row of the single group, ordered by count and date descending."""
    for row in rows:
        yield row["date"], row["n_ratings"]
        return


def chained_job_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest rating day as three chained steps: map, count per date, pick the top.

    Both reducers have combiners, so the last step's single group receives at most one
    candidate per task.
    """
    return chain(
        ratings_of(spark, tables_dir).select("date"),
        map_step(day_mapper, "date string, n bigint"),
        reduce_step(["date"], day_reducer, "date string, n_ratings bigint",
                    combiner=day_combiner),
        lambda df: df.withColumn("_all", F.lit(0)),
        reduce_step(["_all"], busiest_reducer, "date string, n_ratings bigint",
                    order_by=[F.col("n_ratings").desc(), F.col("date").desc()],
                    combiner=busiest_combiner),
    )
