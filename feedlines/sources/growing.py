"""Text lines under lasting addresses: the file, and the bytes before the line in it.

An address doesn't depend on other files or on how the input is split over tasks. So a set of files
that grows, by new files or by lines at their ends, can be loaded again and again.

Files are read in ranges of bytes, each by one task. A range holds the lines that start in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.session import join_path
from feedlines.sources.storage import input_files, open_to_read

#: Bytes of a file that one task reads.
RANGE_BYTES = 64 << 20
#: Rows and bytes after which lines are handed back to Spark.
_BATCH_ROWS, _BATCH_BYTES = 10_000, 16 << 20
_LOADS = "feed string, source string, end_offset bigint, part string"


def _lines_starting_in(path: str, start: int, stop: int, at_line: bool, ended_only: bool) -> Iterator[tuple[int, bytes]]:
    with open_to_read(path) as file:
        file.seek(start if at_line else start - 1)
        if not at_line:
            file.readline()  # belongs to the range before, unless a line ends right before this one
        offset = file.tell()
        while offset < stop:
            line = file.readline()
            if not line or ended_only and not line.endswith(b"\n"):
                return
            yield offset, line.removesuffix(b"\n")
            offset += len(line)


def _read_ranges(ranges: DataFrame, ended_only: bool) -> DataFrame:
    """(feed, source, byte_offset, line) of the ranges (feed, source, path, start, stop, at_line)."""
    schema = pa.schema([("feed", pa.string()), ("source", pa.string()), ("byte_offset", pa.int64()),
                        ("line", pa.large_binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            offsets, lines, size = [], [], 0

            def batch() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([
                    pa.array([row["feed"]] * len(lines), pa.string()), pa.array([row["source"]] * len(lines), pa.string()),
                    pa.array(offsets, pa.int64()), pa.array(lines, pa.large_binary())], schema=schema)

            for offset, line in _lines_starting_in(row["path"], row["start"], row["stop"], row["at_line"], ended_only):
                offsets.append(offset)
                lines.append(line)
                size += len(line)
                if len(lines) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield batch()
                    offsets, lines, size = [], [], 0
            yield batch()

    found = ranges.mapInArrow(read, "feed string, source string, byte_offset bigint, line binary")
    return found.withColumn("line", F.col("line").cast("string"))  # the same bytes, as text


def _ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """The bytes of each file from ``end_offset`` on, in ranges. Tasks share out many small ones."""
    starts = F.sequence("end_offset", F.col("size_bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.where("size_bytes > end_offset").select("*", F.explode(starts).alias("start")).select(
        "feed", "source", "path", "start", F.least(F.col("start") + range_bytes, "size_bytes").alias("stop"),
        (F.col("start") == F.col("end_offset")).alias("at_line"))
    count, size = ranges.agg(F.count("*"), F.coalesce(F.sum(F.col("stop") - F.col("start")), F.lit(0))).first()
    fewest = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(max(1, min(count, max(fewest, -(-size // range_bytes)))))


def read_addressed_lines(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All text files at or below ``root`` as a line table whose ``seq`` never changes.

    ``seq`` is a struct of source (relative path) and byte_offset, which sorts by file and then by
    place. The last line counts even if no line feed ends it.
    """
    files = input_files(spark, root).withColumns({"feed": F.lit(""), "end_offset": F.lit(0).cast("long")})
    lines = _read_ranges(_ranges(files, range_bytes), ended_only=False)
    return lines.select(F.struct("source", "byte_offset").alias("seq"), "source", "line")


def _loads(spark: SparkSession, output: str) -> DataFrame:
    """What finished runs have loaded: feed, source, the offset they reached and the part they wrote."""
    try:
        return spark.read.schema(_LOADS).parquet(join_path(output, "loads"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOADS)


def load_growing_files(spark: SparkSession, inputs: Mapping[str, str], output: str,
                       range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Store the lines that were added to text files since the last run, and return all stored lines.

    ``inputs`` names each feed's folder (or file). Returns feed, source (relative path), byte_offset and
    line. Only new files, and the ends of those that have grown, are read. A last line without a line
    feed waits until one ends it. Files that got shorter are left alone; what was stored stays.

    A run writes its lines to a part of its own and then notes the part under ``<output>/loads``, in one
    step. A run that was stopped before is not noted: its part counts nowhere, and the next run reads
    the same lines again. Two runs must not overlap.
    """
    files = reduce(DataFrame.unionByName, (
        input_files(spark, root).withColumn("feed", F.lit(feed)) for feed, root in inputs.items()))
    reached = _loads(spark, output).groupBy("feed", "source").agg(F.max("end_offset").alias("end_offset"))
    files = files.join(reached, ["feed", "source"], "left").withColumn(
        "end_offset", F.coalesce("end_offset", F.lit(0).cast("long")))
    if not files.where("size_bytes > end_offset").isEmpty():
        part = uuid.uuid4().hex
        target = join_path(output, "lines", part)
        _read_ranges(_ranges(files, range_bytes), ended_only=True).write.parquet(target)
        after = F.col("byte_offset") + F.octet_length("line") + 1
        spark.read.parquet(target).groupBy("feed", "source").agg(F.max(after).alias("end_offset")).withColumn(
            "part", F.lit(part)).coalesce(1).write.mode("append").parquet(join_path(output, "loads"))
    return stored_lines(spark, output)


def stored_lines(spark: SparkSession, output: str) -> DataFrame:
    """All lines that finished runs of ``load_growing_files`` stored under ``output``."""
    schema = "feed string, source string, byte_offset bigint, line string"
    parts = [row.part for row in _loads(spark, output).select("part").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(join_path(output, "lines", part) for part in parts))
