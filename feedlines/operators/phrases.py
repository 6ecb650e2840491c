"""Phrases of any length that recur throughout a corpus, found length by length.

A phrase can only be frequent if every shorter one in it is. Each pass knows the frequent phrases of
one length and counts longer ones, up to twice that length, only where all parts are among them. So
no pass counts all phrases of the text, and few passes reach long ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlines.functions.words import normalize_word
from feedlines.session import join_path, scratch_path

_WORD = re.compile(r"[^ \t\n\r\x0B\f]+")
_PHRASES = "phrase string, n_words int, n_lines bigint"


def _normalized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The normalised words of each line, without those that are only punctuation."""
    normalize = lru_cache(1 << 16)(normalize_word)
    for batch in batches:
        words = [[w for w in map(normalize, _WORD.findall(line.as_py() or "")) if w] for line in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string()))], ["words"])


def longer_phrases(words: list[str], known: set[str], length: int) -> set[tuple[str, int]]:
    """The phrases of a line with over ``length`` and up to twice as many words, as (phrase, words).

    Only those whose parts of ``length`` words are all ``known``.
    """
    found, run = set(), 0
    for end in range(length, len(words) + 1):  # ``run`` known parts in a row end here
        run = run + 1 if " ".join(words[end - length:end]) in known else 0
        for size in range(length + 1, length + min(run - 1, length) + 1):
            found.add((" ".join(words[end - size:end]), size))
    return found


def _counted(lines: DataFrame, known: set[str], length: int) -> DataFrame:
    sent = lines.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch.column(0):
                found = longer_phrases(words.as_py(), sent.value, length)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part, kind) for part, kind in zip(zip(*found), (pa.string(), pa.int32()))],
                        ["phrase", "n_words"])

    return lines.mapInArrow(find, "phrase string, n_words int").groupBy("phrase", "n_words").agg(
        F.count("*").alias("n_lines"))


def frequent_phrases(lines: DataFrame, one_in: int = 1000, fewest: int = 2) -> DataFrame:
    """Phrases of two or more words in at least one of ``one_in`` lines: phrase, n_words, n_lines.

    Words are normalised as in ``word_count_normalized``; a phrase is consecutive words of one line and
    counts once for each line. At least ``fewest`` lines must hold it. Phrases within a longer one that
    is in as many lines are left out.

    Spark's driver and every task hold the frequent phrases of one length. There are at most ``one_in``
    times as many as a line has words on average. A passage that is frequent as a whole has as many
    frequent phrases as pairs of its words, so very long repeated lines cost much.
    """
    spark = lines.sparkSession
    folder = scratch_path(spark, "frequent_phrases")
    lines.select("line").mapInArrow(_normalized, "words array<string>").write.parquet(join_path(folder, "words"))
    split = spark.read.parquet(join_path(folder, "words"))
    needed = max(fewest, -(-split.count() // one_in))
    single = split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    known, length, passes = {r.word for r in single.where(F.col("count") >= needed).collect()}, 1, []
    while known:
        target = join_path(folder, f"over_{length}")
        _counted(split, known, length).where(F.col("n_lines") >= needed).write.parquet(target)
        passes.append(spark.read.schema(_PHRASES).parquet(target))
        length *= 2
        known = {r.phrase for r in passes[-1].where(F.col("n_words") == length).collect()}
    if not passes:
        return spark.createDataFrame([], _PHRASES)
    found = reduce(DataFrame.unionByName, passes)
    # A longer phrase in as many lines also makes one with just one word more.
    parts = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    return found.join(found.select(F.explode(parts).alias("phrase"), "n_lines"), ["phrase", "n_lines"], "left_anti").select(
        "phrase", "n_words", "n_lines")
