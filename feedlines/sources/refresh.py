"""Keeping a stored file catalog up to date, and telling what changed between two walks.

Each walk also stores one digest for each directory, made from the names and sizes of its files. Two
walks are compared by their digests first; only the files of directories that differ are then
compared one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.session import join_path
from feedlines.sources.catalog import CATALOG_SCHEMA, walk_trees

_WALKS = "number bigint, part string"
_DIGESTS = "root string, parent string, digest struct<files:bigint,bytes:decimal(38,0),names:decimal(38,0)>"


def directory_digests(catalog: DataFrame) -> DataFrame:
    """A digest of the files directly in each directory: root, parent, digest."""
    number = F.xxhash64("name", "size_bytes").cast("decimal(20,0)")
    return catalog.where("kind = 'file'").groupBy("root", "parent").agg(F.struct(
        F.count("*").alias("files"), F.sum(F.col("size_bytes").cast("decimal(20,0)")).cast("decimal(38,0)").alias("bytes"),
        F.sum(number).cast("decimal(38,0)").alias("names")).alias("digest"))


def changed_files(before: DataFrame, after: DataFrame, digests_before: DataFrame, digests_after: DataFrame) -> DataFrame:
    """Files that two catalogs don't share: root, path, change, old_size and new_size.

    ``change`` is 'added', 'removed' or 'resized'. Sizes are null where the file is absent.
    """
    place = ["root", "parent"]
    differ = digests_before.withColumnRenamed("digest", "old").join(
        digests_after.withColumnRenamed("digest", "new"), place, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))).select(*place)

    def files(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.where("kind = 'file'").join(differ, place, "left_semi").select(
            "root", "path", F.struct("size_bytes").alias(name))

    both = files(before, "old").join(files(after, "new"), ["root", "path"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("resized")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "root", "path", change.alias("change"), F.col("old.size_bytes").alias("old_size"),
        F.col("new.size_bytes").alias("new_size"))


def _last_walk(spark: SparkSession, output: str) -> tuple[int, str | None]:
    try:
        walks = spark.read.schema(_WALKS).parquet(join_path(output, "walks"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = walks.orderBy(F.desc("number")).first()
    return (last.number, last.part) if last else (0, None)


def stored_catalog(spark: SparkSession, output: str) -> DataFrame:
    """The entries that the last finished walk found."""
    part = _last_walk(spark, output)[1]
    if part is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(join_path(output, part, "entries"))


def refresh_catalog(spark: SparkSession, roots: Sequence[str] | DataFrame, output: str) -> DataFrame:
    """Walk the directories, store what is there now, and return the files that changed.

    ``roots`` is a list of directories, or a DataFrame of ``root``, the name that the catalog knows a
    tree by, and ``location``, where it can be read now (a mount or a snapshot). The changes are those
    of :func:`changed_files` since the last run with the same ``output``; on the first run every file
    is added. A walk counts once it is noted under ``<output>/walks``, so a run that was stopped
    changes nothing. Earlier walks stay on storage.
    """
    if not isinstance(roots, DataFrame):
        roots = spark.createDataFrame([(r, r) for r in roots], "root string, location string")
    number, last = _last_walk(spark, output)
    part = f"walk-{uuid.uuid4().hex}"
    found = walk_trees(spark, roots.select(F.col("location").alias("root")), join_path(output, part, "levels"))

    def renamed(path: str) -> F.Column:
        return F.concat("_name", F.substring(F.col(path), F.length("root") + 1, F.length(path)))

    names = roots.select(F.col("root").alias("_name"), F.col("location").alias("root"))
    found.join(names, "root").select(
        F.col("_name").alias("root"), renamed("parent").alias("parent"), renamed("path").alias("path"), "name", "kind",
        "depth", "size_bytes", "modified_at").write.parquet(join_path(output, part, "entries"))
    after = spark.read.schema(CATALOG_SCHEMA).parquet(join_path(output, part, "entries"))
    directory_digests(after).write.parquet(join_path(output, part, "digests"))

    def digests(of: str | None) -> DataFrame:
        return spark.read.schema(_DIGESTS).parquet(join_path(output, of, "digests")) if of else (
            spark.createDataFrame([], _DIGESTS))

    changes = changed_files(stored_catalog(spark, output), after, digests(last), digests(part))
    changes.write.parquet(join_path(output, part, "changes"))
    spark.createDataFrame([(number + 1, part)], _WALKS).coalesce(1).write.mode("append").parquet(join_path(output, "walks"))
    return spark.read.schema(changes.schema).parquet(join_path(output, part, "changes"))
