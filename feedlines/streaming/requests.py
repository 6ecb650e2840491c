"""Serving the file service's request queue as streams.

Requests land as Parquet files of the request log (request_id, received_at, method, root,
name, correlation_id) in request_id order. A redelivered request repeats its whole row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.operators import files
from feedlines.operators.custom import reduce_stream
from feedlines.session import join_path
from feedlines.streaming.tables import (
    line_stream,
    read_batches,
    read_upserts,
    run_until_caught_up,
    upsert_batch,
)

REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, method string, root string, "
                  "name string, correlation_id string")
ANSWER_SCHEMA = ("request_id bigint, correlation_id string, method string, status string, "
                 "files array<string>")
SERVED_METHODS = ["get_file", "list_files"]
REPLY_SCHEMA = "reply_id bigint, replied_at timestamp, correlation_id string"
BURST_SCHEMA = "root string, started_at timestamp, ended_at timestamp, n_requests bigint"
_CALL = "struct<request_id:bigint,method:string,root:string,received_at:timestamp>"
_CALLS = f"correlation_id string, answered boolean, requests array<{_CALL}>"


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None):
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def root_listings(entries: DataFrame) -> DataFrame:
    """Per root, the names of its files at depth 1 in code-point order (empty when none).

    This is the answer payload of a list call, so one row holds one directory's listing.
    """
    roots = entries.select("root").distinct()
    names = files.list_files(entries).groupBy("root").agg(
        F.array_sort(F.collect_list("name")).alias("files"))
    return roots.join(names, "root", "left").select(
        "root", F.coalesce("files", F.array().cast("array<string>")).alias("files"))


def answer_requests(batch: DataFrame, entries: DataFrame) -> DataFrame:
    """Answers to one batch of distinct get_file and list_files requests."""
    found = files.answer_get_file(
        batch.filter(F.col("method") == "get_file").select("request_id", "root", "name"),
        entries)
    gets = batch.filter(F.col("method") == "get_file").select(
        "request_id", "correlation_id", "method").join(
        found.select("request_id", "status"), "request_id").select(
        "request_id", "correlation_id", "method", "status",
        F.lit(None).cast("array<string>").alias("files"))
    lists = batch.filter(F.col("method") == "list_files").join(
        root_listings(entries), "root", "left").select(
        "request_id", "correlation_id", "method", F.lit(None).cast("string").alias("status"),
        F.coalesce("files", F.array().cast("array<string>")).alias("files"))
    return gets.unionByName(lists)


def answer_file_requests_stream(spark: SparkSession, landing: str, entries: DataFrame,
                                work: str, files_per_batch: int | None = None) -> DataFrame:
    """Answer every distinct get_file / list_files request once.

    Redeliveries are dropped by request_id in checkpointed state, so a request is answered
    once even across restarts; each batch's answers are upserted by request_id, so a
    replayed batch writes the same rows again. Requests with any other method are set
    aside in ``<work>/unknown``. Returns the answers table.
    """
    answers_dir = join_path(work, "answers")
    unknown_dir = join_path(work, "unknown")
    requests = request_stream(spark, landing, files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        served = batch.filter(F.col("method").isin(SERVED_METHODS))
        upsert_batch(answer_requests(served, entries), batch_id, answers_dir, ["request_id"])
        other = batch.filter(~F.col("method").isin(SERVED_METHODS) | F.col("method").isNull())
        upsert_batch(other, batch_id, unknown_dir)
        batch.unpersist()

    run_until_caught_up(requests, join_path(work, "checkpoint"), handle, output_mode="append")
    return read_upserts(spark, answers_dir, ["request_id"], ANSWER_SCHEMA)


def request_counts_per_minute(spark: SparkSession, landing: str, work: str,
                              files_per_batch: int | None = None,
                              lateness: str = "10 minutes") -> DataFrame:
    """Distinct requests per one-minute window of received_at and method.

    Rows without a time are ignored. A ten-minute watermark bounds the state: rows older
    than the watermark are dropped, redeliveries are dropped within it (a copy carries the
    same received_at as its original). Each batch upserts the windows it changed, so windows
    still open when the stream pauses are present too.
    """
    table = join_path(work, "counts")
    requests = (request_stream(spark, landing, files_per_batch)
                .filter(F.col("received_at").isNotNull())
                .withWatermark("received_at", lateness)
                .dropDuplicatesWithinWatermark(["request_id"]))
    counts = requests.groupBy(F.window("received_at", "1 minute").alias("w"), "method").agg(
        F.count("*").alias("n_requests")).select(
        F.col("w.start").alias("window_start"), "method", "n_requests")
    run_until_caught_up(counts, join_path(work, "checkpoint"),
                        lambda b, i: upsert_batch(b, i, table, ["window_start", "method"]))
    return read_upserts(spark, table, ["window_start", "method"],
                        "window_start timestamp, method string, n_requests bigint")


def unanswered_requests_stream(spark: SparkSession, requests: str, replies: str, work: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Requests that no reply answers so far, while both logs stream in.

    ``requests`` and ``replies`` are landing folders. A reply answers the request with its
    correlation_id, whichever of the two lands first, and withdraws it from the result.
    Requests and replies meet in checkpointed state, one row for each correlation_id; it is
    never dropped, for a reply may come at any time. Returns a row per distinct request.
    """
    table = join_path(work, "calls")
    asked = request_stream(spark, requests, files_per_batch).select(
        "correlation_id", F.struct("request_id", "method", "root", "received_at").alias("request"))
    replied = line_stream(spark, replies, files_per_batch, REPLY_SCHEMA).select(
        "correlation_id", F.lit(None).cast(_CALL).alias("request"))
    calls = asked.unionByName(replied).groupBy("correlation_id").agg(
        F.bool_or(F.col("request").isNull()).alias("answered"),
        F.collect_set("request").alias("requests"))
    run_until_caught_up(calls, join_path(work, "checkpoint"),
                        lambda b, i: upsert_batch(b, i, table, ["correlation_id"]))
    waiting = read_upserts(spark, table, ["correlation_id"], _CALLS).where("NOT answered")
    return waiting.select("correlation_id", F.explode("requests").alias("r")).select(
        "r.request_id", "correlation_id", "r.method", "r.root", "r.received_at")


def replies_without_request(spark: SparkSession, work: str) -> DataFrame:
    """The correlation_ids of replies that match no request, from the same run's folder."""
    calls = read_upserts(spark, join_path(work, "calls"), ["correlation_id"], _CALLS)
    return calls.where("answered AND size(requests) = 0").select("correlation_id")


def request_bursts_stream(spark: SparkSession, landing: str, work: str, files_per_batch: int | None = None,
                          pause: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Bursts of requests to each root: requests with no ``pause`` between them, once the burst is over.

    Returns root, started_at, ended_at and n_requests. Requests up to four hours late join the burst that is
    open when they arrive. Redelivered requests count again. A burst that may still go on has no row.
    """
    def step(key: tuple, row: dict, burst: tuple | None) -> tuple[tuple, list]:
        at = row["received_at"]
        start, end, n = burst or (at, at, 0)
        return (min(start, at), max(end, at), n + 1), []

    bursts = reduce_stream(
        request_stream(spark, landing, files_per_batch), ["root"], step, lambda key, burst: [(*key, *burst)],
        BURST_SCHEMA, "started_at timestamp, ended_at timestamp, n_requests bigint", "received_at", pause,
        timedelta(hours=4), "request_id")
    table = join_path(work, "bursts")
    run_until_caught_up(bursts, join_path(work, "checkpoint"), lambda b, i: upsert_batch(b, i, table), "append")
    return read_batches(spark, table, f"{BURST_SCHEMA}, batch int").drop("batch")
