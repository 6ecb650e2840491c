"""Copying whole files, with proof that each arrived: a manifest of sizes and digests."""

from __future__ import annotations

import hashlib
import shutil
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.session import join_path
from feedlines.sources.catalog import walk_trees
from feedlines.sources.storage import open_to_read, open_to_write

MANIFEST = "source string, size_bytes bigint, sha256 string, found string"


def _digest(path: str) -> str | None:
    """SHA-256 of a file, read piece by piece; None if there is no such file."""
    try:
        with open_to_read(path) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()
    except FileNotFoundError:
        return None


def _each_file(files: DataFrame, work: Callable[[dict], tuple], schema: str) -> DataFrame:
    """``work`` for every row, spread over all tasks; files may be large, so a batch is one file."""
    names = [field.strip().split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist([dict(zip(names, work(row)))], schema=sent)

    sent = pa.schema([(n, pa.int64() if n == "size_bytes" else pa.string()) for n in names])
    tasks = min(max(1, files.count()), 100 * files.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(tasks).mapInArrow(run, schema)


def verified_copy(spark: SparkSession, source: str, destination: str, work: str) -> DataFrame:
    """Bring the copy of a file tree up to its source, and return the manifest.

    The manifest has a row for each file below ``source``: source (relative path), size_bytes, sha256,
    and found, the state in which the copy was: 'missing', 'damaged' or 'intact'. It is written to
    ``<work>/manifest`` before anything is copied. Only missing and damaged files are copied. They are
    then read back, and the run fails if one still differs. ``work`` must be a new folder. Paths may be
    local or on any store. A run that was stopped can be run again; files of the copy that the source
    doesn't have are left alone, and so are empty directories.
    """
    source, destination = source.rstrip("/"), destination.rstrip("/")

    def inspect(row: dict) -> tuple:
        digest, copied = _digest(f"{source}/{row['source']}"), _digest(f"{destination}/{row['source']}")
        return row["source"], row["size_bytes"], digest, "missing" if copied is None else (
            "intact" if copied == digest else "damaged")

    def copy(row: dict) -> tuple:
        with open_to_read(f"{source}/{row['source']}") as old, open_to_write(f"{destination}/{row['source']}") as new:
            shutil.copyfileobj(old, new, 1 << 20)
        same = _digest(f"{destination}/{row['source']}") == row["sha256"]
        return row["source"], "intact" if same else "damaged"

    found = walk_trees(spark, [source], join_path(work, "levels")).where("kind = 'file'")
    files = found.select(F.substring("path", len(source) + 2, 1 << 30).alias("source"), "size_bytes")
    _each_file(files, inspect, MANIFEST).write.parquet(join_path(work, "manifest"))
    manifest = spark.read.schema(MANIFEST).parquet(join_path(work, "manifest"))
    _each_file(manifest.where("found != 'intact'"), copy, "source string, found string").write.parquet(
        join_path(work, "copied"))
    bad = spark.read.parquet(join_path(work, "copied")).where("found != 'intact'")
    if not bad.isEmpty():
        raise OSError(f"{bad.count()} copied files differ from their source, such as {bad.first().source!r}")
    return manifest
