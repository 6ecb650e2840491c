"""Data-quality reports over the record feeds: lines that fail parsing and lines re-sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlines.sources.records import rejected_lines


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rejected_line_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and first failing reason: the number of lines and the smallest seq.

    ``feeds`` maps 'salary', 'quote' and 'rating' to their line tables.
    """
    parts = [
        rejected_lines(feed, lines).select(F.lit(feed).alias("feed"), "reason", "seq")
        for feed, lines in feeds.items()
    ]
    return _union(parts).groupBy("feed", "reason").agg(
        F.count("*").alias("n_lines"), F.min("seq").alias("first_seq"))


def repeated_line_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Line texts that occur in two or more rows of a feed, with copies and seq range."""
    parts = [lines.select(F.lit(feed).alias("feed"), "line", "seq")
             for feed, lines in feeds.items()]
    counted = _union(parts).groupBy("feed", "line").agg(
        F.count("*").alias("n_copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return counted.filter(F.col("n_copies") >= 2)
