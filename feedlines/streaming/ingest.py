"""Incremental loading of landing rating files into a records table.

The Structured Streaming file source remembers, in its checkpoint, which files it has
consumed, so each run picks up only files that landed since the last one, and a run stopped
at any moment resumes without losing or repeating a file. The file sink commits each
micro-batch atomically through its own metadata log, which readers honour, so half-written
output is never visible. Records and rejected lines are two queries over the same landing
folder, each with its own checkpoint, so each line lands in exactly one of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlines.session import join_path
from feedlines.sources import records as rec
from feedlines.streaming.tables import line_stream, run_until_caught_up


def ingest_rating_files(spark: SparkSession, landing: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Load every rating file that has landed and not been loaded; return the records table.

    Records go to ``<work>/records`` and rejected lines (with seq, source, line and reason)
    to ``<work>/rejects``.
    """
    records_dir = join_path(work, "records")
    rejects_dir = join_path(work, "rejects")
    run_until_caught_up(rec.rating_records(line_stream(spark, landing, files_per_batch)),
                        join_path(work, "records-checkpoint"), output_mode="append",
                        sink=records_dir)
    rejected = rec.rejected_lines("rating", line_stream(spark, landing, files_per_batch))
    run_until_caught_up(rejected, join_path(work, "rejects-checkpoint"),
                        output_mode="append", sink=rejects_dir)
    return spark.read.parquet(records_dir)
