"""Copying a dataset's records between storage locations (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, at any depth, as column ``line``.

    Lines end at '\\n' only, so a carriage return inside a record stays in it; blank lines
    and repeated lines are kept.
    """
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
            .text(path).withColumnRenamed("value", "line"))


def copy_dataset(spark: SparkSession, source: str, destination: str, fmt: str = "text",
                 mode: str = "errorifexists") -> DataFrame:
    """Copy the records of every file under ``source`` (recursively) to ``destination``.

    Works between any file systems Spark can reach (``file://``, ``hdfs://``, ``s3a://``):
    executors read their splits and write their own output files, nothing passes through
    the driver. Records are copied, not files: names and layout are not kept. Returns the
    destination read back.
    """
    if fmt == "text":
        read_text_records(spark, source).write.mode(mode).option("lineSep", "\n").text(
            destination)
        return read_text_records(spark, destination)
    data = spark.read.option("recursiveFileLookup", True).format(fmt).load(source)
    data.write.mode(mode).format(fmt).save(destination)
    return spark.read.format(fmt).load(destination)
