"""Line tables: one row per text line of a feed, with its arrival position.

A line table has the columns ``seq bigint`` (arrival position, unique, increasing in order of
arrival), ``source string`` (the file the line came from) and ``line string`` (the text, kept
byte for byte). Feeds stored as Parquet already have this shape; raw text files are turned
into it by :func:`read_text_lines`, where ``seq`` is a struct that sorts in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.session import join_path

LINE_COLUMNS = ["seq", "source", "line"]

# The record feeds, by name, and the table each is stored in.
FEED_TABLES = {"salary": "salary_lines", "quote": "quote_lines", "rating": "rating_lines"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored line table, keeping only the line-table columns."""
    return read_table(spark, tables_dir, name).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str],
                    recursive: bool = True, files: Sequence[str] | None = None) -> DataFrame:
    """Scan text files into a line table, in one pass.

    Every line is kept: blank lines, repeats, leading and trailing blanks; lines end at
    '\\n' only, so a carriage return stays inside its line. Files are taken in path order
    (file names are expected to sort in order of arrival) and lines in file order. ``seq`` is a
    line's place in that order: a struct of its file, the start of its file split and its number
    within the task that reads the split. It sorts like a number and needs no count of the
    lines before it. With ``files``, names as in ``source``, no other files are opened.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    path_list = [paths] if isinstance(paths, str) else list(paths)
    source = F.col("_metadata.file_path")
    place = F.struct(source.alias("source"), F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("row_id"))
    found = reader.text(path_list)
    if files is not None:
        found = found.where(source.isin(*files))
    return found.select(
        place.alias("seq"), source.alias("source"), F.col("value").alias("line"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line split at every ',' with empty fields kept (a blank line is [''])."""
    return lines.withColumn("fields", F.split(F.col("line"), ",", -1))


def delimited_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per line of every feed: feed name, seq, source, n_fields and fields.

    No header, quoting, escaping, trimming or type conversion is applied.
    """
    parts = []
    for feed, lines in feeds.items():
        parts.append(
            split_fields(lines).select(
                F.lit(feed).alias("feed"),
                "seq",
                "source",
                F.size("fields").alias("n_fields"),
                "fields",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
