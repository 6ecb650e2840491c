"""From raw documents to shuffled training shards, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlines.llm import decontaminate, language, mixing, sharding, simhash
from feedlines.session import scratch_path

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, which leaves out texts without letters."""
    model = language.learn_languages(docs)
    found = language.predict_language(docs, model)["lang_pred"]
    return docs.where(found != language.UNKNOWN)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as a whole (doc), with its id, text and a hash of the text (key).

    Id and hash tell rows apart that share an id or have none.
    """
    return docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))


def _without(keyed: DataFrame, others: DataFrame) -> DataFrame:
    """The documents whose id and key aren't among ``others`` (other_id, other_key)."""
    return keyed.join(others, F.col("id").eqNullSafe(F.col("other_id")) & (
        F.col("key") == F.col("other_key")), "left_anti").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row repeats.

    Documents without an id stay, once for each different text. Texts are grouped by their hash, so
    that an id with several texts doesn't tie their groups together.
    """
    keyed = _keyed(docs)
    named = keyed.where("id IS NOT NULL")
    groups = simhash.near_duplicates(named, shingle_words=3, max_bits=2, id_column="key").select(
        "key", "component_id").distinct()
    texts = named.groupBy("key").agg(F.min("id").alias("least")).join(groups, "key")
    firsts = texts.groupBy("component_id").agg(F.min("least").alias("first"))
    leads = texts.join(firsts, "component_id").select("key", "first")
    others = named.select("id", "key").join(leads, "key").where("id != first")
    return _without(keyed, others.select(F.col("id").alias("other_id"), F.col("key").alias("other_key"))
                    ).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    rows = keyed.select(F.struct(F.col("id").alias("other_id"), F.col("key").alias("other_key")).alias("row"), "text")
    return _without(keyed, decontaminate.find_leaks(rows, benchmark, id_column="row").select("row.*").distinct())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix uses it: not at all, or one to three times.

    Rows that repeat an id, or have none, are used equally often.
    """
    uses = mixing.mix_sources(docs, mixing.cycled_weights).groupBy(F.col("doc_id").alias("other_id")).agg(
        F.max("uses").cast("int").alias("uses")).where("uses > 0")
    return _keyed(docs).join(uses, F.col("id").eqNullSafe(F.col("other_id"))).select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("doc.*")


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results go to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
