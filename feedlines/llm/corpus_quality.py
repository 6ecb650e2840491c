"""How large each part of a corpus is and how much of it is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlines.llm.hyperminhash import near_duplicates
from feedlines.llm.repeats import remove_repeats

WORD = r"[^\x20\x09-\x0D]+"


def corpus_quality(docs: DataFrame, shingle_words: int = 5, percent: int = 80, repeat_bytes: int = 100) -> DataFrame:
    """One row per source and lang: n_documents, n_words, near_duplicate_share and repeated_byte_share.

    A near duplicate shares ``percent`` of the different runs of ``shingle_words`` words with another
    document anywhere in the corpus, case included; shorter texts have none. Repeated bytes lie in a
    stretch of ``repeat_bytes`` that also occurs elsewhere; the share is null without any byte. A null
    text counts as empty, and null sources and languages are groups of their own. ``doc_id`` must be
    unique.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    groups = near_duplicates(docs, shingle_words, percent, fold_case=False).select("doc_id", "component_id")
    copied = groups.groupBy("component_id").agg(F.count("*").alias("members")).where("members > 1")
    alike = groups.join(copied, "component_id").select("doc_id", F.lit(True).alias("alike"))

    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    repeated = remove_repeats(docs, repeat_bytes).select("doc_id", "n_bytes", lengths.alias("repeated"))

    near = F.coalesce("alike", F.lit(False)) & (F.col("words") >= shingle_words)
    return docs.select("doc_id", "source", "lang", words.alias("words")).join(repeated, "doc_id").join(
        alike, "doc_id", "left").groupBy("source", "lang").agg(
        F.count("*").alias("n_documents"), F.sum("words").alias("n_words"),
        F.avg(near.cast("int")).alias("near_duplicate_share"),
        F.try_divide(F.sum("repeated"), F.sum("n_bytes")).alias("repeated_byte_share"))
