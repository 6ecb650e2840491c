"""Stream sources and upsert tables shared by the streaming jobs.

Feeds land as Parquet files of a line table (seq, source, line) in a landing folder, in
order of ``seq``. Output tables are *upsert tables*: every micro-batch writes the rows it
changed into its own ``batch=<id>`` folder, overwriting that folder if the batch runs again
after a failure, and readers keep the row of the latest batch for each key. A batch is
therefore applied exactly once however often it is replayed.

Every ``MERGE_EVERY`` batches, the current rows are also written to a table beside it,
``<table>_merged``, so that a read covers one merge and the few batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlines.session import join_path

LINE_SCHEMA = "seq bigint, source string, line string"
#: Batches of an upsert table between two merges.
MERGE_EVERY = 20


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                schema: str = LINE_SCHEMA) -> DataFrame:
    """Read the Parquet files landing in ``landing`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str] = ()) -> None:
    """Write one micro-batch's changed rows into the upsert table ``table``.

    With ``keys``, the table is merged from time to time. Old batches stay on storage.
    """
    batch.write.mode("overwrite").parquet(join_path(table, f"batch={batch_id}"))
    if keys and (batch_id + 1) % MERGE_EVERY == 0:
        read_upserts(batch.sparkSession, table, keys).write.mode("overwrite").parquet(
            join_path(f"{table}_merged", f"batch={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str | StructType | None = None) -> DataFrame:
    """All rows that micro-batches wrote, with their ``batch``; none if nothing was written yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as missing:
        if schema is None or missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_versions(spark: SparkSession, table: str, schema: str | None = None,
                     before: int | None = None) -> DataFrame:
    """The last finished merge of an upsert table and all batches after it, up to the one ``before``.

    A merge is known to be finished once a later batch has rows: one that was cut short is
    written again, with its batch, before the stream goes on.
    """
    batches = read_batches(spark, table, schema)
    if before is not None:
        batches = batches.where(F.col("batch") < before)
    merges = read_batches(spark, f"{table}_merged", batches.schema)
    newest = batches.agg(F.max("batch")).scalar()
    merged = F.coalesce(merges.where(F.col("batch") < newest).agg(F.max("batch")).scalar(), F.lit(-1))
    return batches.where(F.col("batch") > merged).unionByName(merges.where(F.col("batch") == merged))


def read_upserts(spark: SparkSession, table: str, keys: Sequence[str],
                 schema: str | None = None, before: int | None = None) -> DataFrame:
    """The current rows of an upsert table: for each key, the row of the latest batch.

    A batch that builds on earlier ones passes its own number as ``before``. It may have written rows
    already, if it runs again after a failure.
    """
    versions = current_versions(spark, table, f"{schema}, batch int" if schema else None, before)
    # One aggregate keeps the row of the highest batch per key: each task reduces its
    # versions before the shuffle, and there is no join back to the versions.
    columns = [c for c in versions.columns if c != "batch"]
    values = [c for c in columns if c not in keys]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch").alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in columns])


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handle_batch: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "update", sink: str | None = None,
                        fmt: str = "parquet") -> StreamingQuery:
    """Process everything that has landed, then stop; a later call resumes from
    ``checkpoint`` and picks up only what landed since."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(availableNow=True))
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
