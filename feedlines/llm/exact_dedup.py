"""Exact duplicates: equal texts found by combining in three steps, so that no copy is hot.

Every task first combines its own equal texts. The survivors meet by digest, text and a salt, and
the few winners of each salt meet once more. Each step compares whole texts, not only digests.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

#: Groups that one text's copies are dealt to before the last step.
SALTS = 16


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """A-Z in lower case; every other character stays."""
    return pc.ascii_lower(text)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The row that stays for each row, where texts equal up to the case of A-Z are copies.

    Null counts as the empty text. The largest id of a group stays; rows that repeat it stay
    together, as one document. Returns one row per input row: the id, keep_id, group_size,
    kept and text_sha256 (of the lower-cased text).
    """
    content = ascii_lower(F.coalesce(text_column, F.lit("")))
    texts = docs.select(F.col(id_column).alias("_id"), content.alias("_content")).withColumn(
        "text_sha256", F.sha2("_content", 256))
    salted = texts.groupBy(
        "text_sha256", "_content", F.pmod(F.xxhash64("_id"), F.lit(SALTS)).alias("_salt")).agg(
        F.max("_id").alias("_id"), F.count("*").alias("_rows"))
    winners = salted.groupBy("text_sha256", "_content").agg(
        F.max("_id").alias("keep_id"), F.sum("_rows").alias("group_size")).drop("_content")
    return texts.drop("_content").join(winners, "text_sha256").select(
        F.col("_id").alias(id_column), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
