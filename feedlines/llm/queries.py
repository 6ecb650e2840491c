"""The corpus jobs with their production settings, each over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlines.llm import (
    corpus_quality,
    decontaminate,
    exact_dedup,
    hyperminhash,
    language,
    lexical_search,
    mixing,
    repeats,
    secrets,
    sharding,
    simhash,
    url_filter,
    whitening,
)

#: Host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or in reordered pieces."""
    return decontaminate.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    rest = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3, ... takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), mixing.cycled_weights)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas, by start and then by kind."""
    names = F.array(*(F.lit(kind) for kind in [*secrets.SHAPES, "entropy"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by known shape, a digest of those, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(secrets.SHAPES)]
    known = F.filter("secrets", lambda s: s["kind"] < len(secrets.SHAPES))
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    rows = sharding.shuffle_into_shards(_table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return rows.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of("doc_id", SHARDS + 1).alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that share 85 % of their runs of five words, and which of them stays."""
    return hyperminhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=5, percent=85)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.search(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=50)


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and repetition of the corpus by source and language."""
    return corpus_quality.corpus_quality(_table(spark, tables_dir, "documents"))
