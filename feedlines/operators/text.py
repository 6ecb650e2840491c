"""Word statistics over line tables of prose (seq, source, line).

A word is a maximal run of characters that are not ASCII whitespace; case, punctuation and
code points are kept. Counting is an ``explode`` followed by a ``groupBy``, so each task adds
up its own words before the shuffle and a very common word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlines.functions.ordering import top_rows
from feedlines.functions.words import (
    is_ascii,
    normalize_ascii_word,
    normalize_words,
    split_words,
)
from feedlines.session import scratch_path

DISTINCT_LG_K = 16  # HLL sketch size for the vocabulary: about 0.4% relative standard error.


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_words(F.col("line"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word: word, n."""
    return words(lines).groupBy("word").agg(F.count("*").alias("n"))


def word_count_by_source(lines: DataFrame) -> DataFrame:
    """Occurrences of each word in each source file: source, word, n."""
    return words(lines, "source").groupBy("source", "word").agg(F.count("*").alias("n"))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Word counts after NFC normalisation, lower-casing and trimming edge punctuation.

    Words are first counted exactly as written (on the JVM). Distinct ASCII words are then
    folded on the JVM too; only the distinct non-ASCII words go through the Python
    normaliser, in Arrow batches. The folded counts are added up again, so a non-ASCII
    word that folds to an ASCII one joins its count. Python sees part of the vocabulary,
    never the occurrences.
    """
    return _fold_words(word_count(lines))


def _fold_words(counts: DataFrame) -> DataFrame:
    """Counts of normalised words from counts of written ones; other columns are kept as keys."""
    keys = [c for c in counts.columns if c not in ("word", "n")]
    word = F.col("word")
    others = normalize_words(F.when(~is_ascii(word), word))
    folded = counts.select(*keys, F.coalesce(others, normalize_ascii_word(word)).alias("word"), "n")
    return (folded.filter(F.col("word") != "")
            .groupBy(*keys, "word").agg(F.sum("n").alias("n")))


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each source document apart: source, rank, word, n, score.

    The score is n * ln(documents / documents with the word), rounded to 9 places; equal scores
    go by code-point order of the word. Words are normalised as in :func:`word_count_normalized`.
    """
    # Three steps need the counts, so they are written once: the text is read and folded a single time.
    spark, path = lines.sparkSession, scratch_path(lines.sparkSession, "document_words")
    _fold_words(word_count_by_source(lines)).write.parquet(path)
    counts = spark.read.parquet(path)
    spread = counts.groupBy("word").agg(F.count("*").alias("_holders"))
    documents = counts.agg(F.count_distinct("source")).scalar()
    score = F.round(F.col("n") * F.ln(documents / F.col("_holders")), 9)
    ranked = top_rows(counts.join(spread, "word").withColumn("score", score),
                      [F.col("score").desc(), F.col("word").asc()], k, partition_by=["source"])
    return ranked.select("source", F.col("rank").cast("int"), "word", "n", "score")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words; equal counts in code-point order of the word."""
    ranked = top_rows(word_count(lines), [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Exact number of words and approximate number of distinct words, in one pass."""
    return words(lines).agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", DISTINCT_LG_K)).alias("approx_distinct"),
    )


def approx_frequent_words(lines: DataFrame, support: float = 0.001,
                          max_items: int = 100_000) -> DataFrame:
    """Heavy-hitter words with approximate counts, from one bounded-memory pass.

    Each task keeps a frequent-items sketch of at most ``max_items`` counters
    (``approx_top_k``); sketches merge across tasks. With 100,000 counters a count is off by
    at most about 0.00004 of all words, so reporting estimates at or above
    0.75 * ``support`` of all words returns every word at ``support`` or more and none below
    half of it.
    """
    candidates = max(1, int(2.0 / support))
    summary = words(lines).agg(
        F.count("*").alias("n_words"),
        F.expr(f"approx_top_k(word, {candidates}, {max_items})").alias("top"),
    )
    items = summary.select("n_words", F.explode("top").alias("t"))
    return items.filter(F.col("t.count") >= F.lit(0.75 * support) * F.col("n_words")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("approx_n"))
