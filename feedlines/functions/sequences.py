"""Ordered scans over groups that may be too large for one task.

A group's rows are cut into blocks that are contiguous in the scan order (for example
``seq div 2**20``). Each block is scanned by a window of its own, so one task never holds
more than a block, and a second, tiny window over one summary row per block stitches the
blocks together. A key holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BLOCK_ROWS = 1 << 20


def seq_blocks(df: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> list[Column]:
    """Blocks of rows by arrival position ``seq``: ranges of numbers, or the splits of text files."""
    if isinstance(df.schema["seq"].dataType, StructType):
        return [F.col("seq.source"), F.col("seq.block_start")]
    return [F.floor(F.col("seq") / F.lit(block_rows)).cast("long")]


def block_trends(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 blocks: Sequence[Column]) -> DataFrame:
    """One row per key group and block: whether ``value`` never decreases inside the block along
    ``order``, and its first and last value there.

    ``blocks`` are columns whose values cut each group into ranges that are contiguous in
    ``order`` and sort in the same direction. They come out as _block0, _block1, ...
    """
    block_names = [f"_block{i}" for i in range(len(blocks))]
    staged = df.select(*keys, *order, value,
                       *[b.alias(n) for b, n in zip(blocks, block_names)])
    in_block = Window.partitionBy(*keys, *block_names).orderBy(*order)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag(value).over(in_block)
    scanned = staged.select(
        *keys, *block_names,
        (prev.isNull() | (F.col(value) >= prev)).alias("step_ok"),
        F.first(value).over(whole_block).alias("first_value"),
        F.last(value).over(whole_block).alias("last_value"),
    )
    return scanned.groupBy(*keys, *block_names).agg(
        F.bool_and("step_ok").alias("inner_ok"),
        F.first("first_value").alias("first_value"),
        F.first("last_value").alias("last_value"),
    )


def join_trends(trends: DataFrame, keys: Sequence[str], block_names: Sequence[str],
                start: float = 0.0) -> DataFrame:
    """Per key group, whether the value never decreases within and between its blocks.

    ``trends`` are rows of :func:`block_trends`; the first value is compared with ``start``.
    Returns ``keys`` and ``ok``.
    """
    across = Window.partitionBy(*keys).orderBy(*block_names)
    before = F.coalesce(F.lag("last_value").over(across), F.lit(start))
    return (
        trends.select(*keys, (F.col("inner_ok") & (F.col("first_value") >= before)).alias("ok"))
        .groupBy(*keys)
        .agg(F.bool_and("ok").alias("ok"))
    )


def merge_trends(trends: DataFrame, keys: Sequence[str], block_names: Sequence[str]) -> DataFrame:
    """One trend for each key group in place of many that follow each other by ``block_names``.

    The result can be merged again with trends of later blocks: it says whether the value never
    decreases within and between the merged ones, and the first and last value of all.
    """
    place = F.struct(*block_names)
    before = F.lag("last_value").over(Window.partitionBy(*keys).orderBy(*block_names))
    return trends.withColumn("_ok", F.col("inner_ok") & (before.isNull() | (F.col("first_value") >= before))).groupBy(
        *keys).agg(F.bool_and("_ok").alias("inner_ok"), F.min_by("first_value", place).alias("first_value"),
                   F.max_by("last_value", place).alias("last_value"))


def never_falls(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                blocks: Sequence[Column], start: float = 0.0) -> DataFrame:
    """Per key group, whether ``value`` never decreases along ``order``: ``keys`` and ``ok``.

    The first value is compared with ``start``; blocks as in :func:`block_trends`.
    """
    trends = block_trends(df, keys, order, value, blocks)
    return join_trends(trends, keys, [f"_block{i}" for i in range(len(blocks))], start)


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       blocks: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same key group in ``order``.

    NULL for the first row of a group. Blocks as in :func:`block_trends`; the block summaries
    (one row per block) are joined back on the block key, which the big side is already
    partitioned by.
    """
    block_names = [f"_block{i}" for i in range(len(blocks))]
    staged = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    earlier = (Window.partitionBy(*keys, *block_names).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    scanned = staged.withColumn("_in_block", F.max(value).over(earlier))
    summary = scanned.groupBy(*keys, *block_names).agg(F.max(value).alias("_block_max"))
    prior_blocks = (Window.partitionBy(*keys).orderBy(*block_names)
                    .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, *block_names,
                             F.max("_block_max").over(prior_blocks).alias("_before_block"))
    return (
        scanned.join(summary, [*keys, *block_names])
        .withColumn(out, F.greatest("_in_block", "_before_block"))
        .drop("_in_block", "_before_block", *block_names)
    )
