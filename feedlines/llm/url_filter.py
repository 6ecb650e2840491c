"""Judging web addresses by a list of rules: a Bloom filter first, then an exact join.

A rule names a host and a path prefix, such as ``example.com`` and ``/de/``. It fits that host
and all of its subdomains where the address's path starts with the rule's path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of 64 bits in the filter, 512 KB in all. It holds about 400,000 rules with few false
#: hits. Longer lists stay right, but more addresses reach the join.
FILTER_WORDS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without '://'."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))
    return F.translate(host, UPPER, UPPER.lower()), path


def _labels(host: str) -> Column:
    """Number of parts between the dots of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _word_and_bits() -> tuple[Column, Column]:
    """Where the filter keeps the key ``_key``: the word, and four bits within it."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftright(_key, {6 * i}) & 63 as int))" for i in range(4))
    return F.expr(f"cast(shiftright(_key, 24) & {FILTER_WORDS - 1} as int)"), F.expr(bits)


def _filter_words(rules: DataFrame) -> DataFrame:
    """One row with the Bloom filter of all rules, as an array of ``FILTER_WORDS`` longs."""
    word, bits = _word_and_bits()
    filled = rules.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(
        F.bit_or("_bits").alias("_bits"))
    blank = rules.sparkSession.range(FILTER_WORDS).select(
        F.col("id").cast("int").alias("_word"), F.lit(0).cast("long").alias("_bits"))
    words = blank.union(filled).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    ordered = F.array_sort(F.collect_list(F.struct("_word", "_bits")))
    return words.agg(F.transform(ordered, lambda w: w["_bits"]))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """The rule that fits each page's address best, and the verdict.

    ``rules`` has the columns host, path and verdict. The longest fitting rule (host and path
    together) wins; among equally long ones the one with the longer host, then ``block``.
    Rules with a null host or path fit nothing. Returns one row per input row, repeated rows
    included: the id, host, path, rule (null where none fits) and verdict (``default`` where
    none fits). Other columns of ``pages`` are left out.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.select(F.col(id_column).alias(id_column), host.alias("host"), path.alias("path"))

    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.col("host").alias("_host"), F.col("path").alias("_prefix"),
        F.col("verdict").alias("_verdict"), F.xxhash64("host", "path").alias("_key"))
    lengths = listed.agg(F.collect_set(F.length("_prefix"))).scalar()
    # Only hosts with as many labels as some rule's host are worth a look.
    depths = listed.agg(F.collect_set(_labels("_host"))).scalar()

    keys = (judged.select("host", "path", F.explode(depths).alias("_depth"))
            .where(F.col("_depth") <= _labels("host"))
            .select("host", "path", F.expr("substring_index(host, '.', -_depth)").alias("_host"))
            .select("*", F.explode(lengths).alias("_length"))
            .where(F.col("_length") <= F.length("path"))
            .select("host", "path", "_host",
                    F.expr("substring(path, 1, _length)").alias("_prefix"))
            .withColumn("_key", F.xxhash64("_host", "_prefix")))
    word, bits = _word_and_bits()
    possible = keys.withColumn("_bits", bits).where(
        F.get(_filter_words(listed).scalar(), word).bitwiseAND(F.col("_bits")) == F.col("_bits"))

    hits = possible.join(listed.drop("_key"), ["_host", "_prefix"])
    rank = F.struct(F.length("_host") + F.length("_prefix"), F.length("_host"),
                    F.col("_verdict") == "block")
    best = hits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("_host", "_prefix").alias("rule"), F.col("_verdict")),
                 rank).alias("_best"))
    return judged.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best._verdict", F.lit(default)).alias("verdict"))
