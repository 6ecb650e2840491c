"""Shuffling a corpus into shards in two passes, as for data that fits no machine's memory.

The first pass scatters documents into buckets by seeded hashes. A bucket is small
enough for one task's memory. The second pass shuffles each bucket (Fisher-Yates) and lays the
buckets of a shard end to end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Text held by one bucket on average, so a task needs a few times this much memory.
BUCKET_BYTES = 32 << 20


def shard_of(id_column: str | Column, shards: int, seed: int = 0) -> Column:
    """The shard of an id: the one whose seeded hash with the id is largest.

    Only the id, the seed and the number of shards decide. With one more shard, rows move into
    the new one and nowhere else.
    """
    ident = F.col(id_column) if isinstance(id_column, str) else id_column
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(
        F.xxhash64(ident, i, F.lit(seed)).alias("drawn"), i.alias("shard")))
    return F.array_max(drawn)["shard"]


def _shuffle(bucket: pa.Table, seed: int) -> pa.Table:
    """The rows of one bucket in random order, numbered from the bucket's first slot."""
    bucket = bucket.take(pc.sort_indices(bucket["order"]))
    place = [bucket[name][0].as_py() for name in ("shard", "bucket")]
    order = np.arange(bucket.num_rows)
    np.random.default_rng([abs(seed), *place]).shuffle(order)  # Fisher-Yates
    slots = pa.array(bucket["slot"][0].as_py() + np.arange(bucket.num_rows))
    return bucket.select(["doc", "shard"]).take(order).append_column("slot", slots)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id",
                        text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` and ``slot`` (0, 1, ... in the shard).

    Columns of these two names are replaced. Rows that repeat an id share its shard, and its
    bucket if their texts are equal too. Rows with a null id count as one such id. The same rows, seed and sizes give the same slots,
    except that rows equal in both id and text may trade places.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 8)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    kept = docs.drop("shard", "slot")
    placed = kept.select(F.struct(*kept.columns).alias("doc"), shard_of(id_column, shards, seed).alias("shard"),
                         F.xxhash64(id_column, text_column).alias("order")).withColumn(
        "bucket", F.pmod(F.xxhash64("order", F.lit(seed)), F.lit(buckets)).cast("int"))
    sizes = placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    first = sizes.select("shard", "bucket",
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slot"))
    rows = placed.join(first, ["shard", "bucket"])
    return rows.groupBy("shard", "bucket").applyInArrow(
        lambda b: _shuffle(b, seed), rows.select("doc", "shard", "slot").schema).select("doc.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet, a folder for each shard, every file in order of its slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
