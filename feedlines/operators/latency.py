"""How long callers of the file service wait for a reply, and how many wait at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COARSE = 1 << 20  # microseconds, or about a second
SECOND = 10**6  # microseconds
HOUR = 3600 * SECOND


def latencies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per request_id: method, received_at and ``micros`` until its first reply that isn't earlier.

    NULL for requests without a time or without such a reply. Redelivered requests count once.
    """
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", "method", "correlation_id", "received_at")
    waited = F.unix_micros("replied_at") - F.unix_micros("received_at")
    answered = asked.join(replies.select("correlation_id", "replied_at"), "correlation_id").filter(
        F.col("replied_at") >= F.col("received_at")).groupBy("request_id").agg(F.min(waited).alias("micros"))
    return asked.select("request_id", "method", "received_at").join(answered, "request_id", "left")


def exact_percentiles(values: DataFrame, key: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Per key, the smallest value that at least each share of the values doesn't exceed: p0, p1, ...

    Values are counted in coarse steps first, which shows the step that holds each percentile.
    Only its values are then counted one by one, so no task sorts all values of a busy key.
    """
    steps = values.groupBy(key, F.floor(F.col(value) / COARSE).alias("_step")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(key)
    upto = F.sum("_n").over(whole.orderBy("_step"))
    steps = steps.select(key, "_step", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"),
                         F.sum("_n").over(whole).alias("_all"))
    found = []
    for i, share in enumerate(shares):
        rank = F.ceil(F.col("_all") * F.lit(str(share)).cast("decimal(10,6)"))
        place = steps.withColumn("_rank", rank).filter("_before < _rank AND _rank <= _upto")
        near = values.withColumn("_step", F.floor(F.col(value) / COARSE)).join(place, [key, "_step"])
        counts = near.groupBy(key, value, "_before", "_rank").agg(F.count("*").alias("_n"))
        reached = F.col("_before") + F.sum("_n").over(whole.orderBy(value))
        found.append(counts.withColumn("_reached", reached).filter("_reached >= _rank")
                     .groupBy(key).agg(F.min(value).alias(f"p{i}")))
    return reduce(lambda a, b: a.join(b, key), found)


def request_latency_by_method(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per method text: requests, those with a latency, and its mean, median, p95 and maximum."""
    waits = latencies(requests, replies)
    totals = waits.groupBy("method").agg(
        F.count("*").alias("n_requests"), F.count("micros").alias("n_timed"),
        (F.avg("micros") / 1e6).alias("mean_seconds"), (F.max("micros") / 1e6).alias("max_seconds"))
    middle = exact_percentiles(waits.filter("micros IS NOT NULL"), "method", "micros", [0.5, 0.95])
    return totals.join(middle, "method", "left").select(
        "method", "n_requests", "n_timed", "mean_seconds", (F.col("p0") / 1e6).alias("median_seconds"),
        (F.col("p1") / 1e6).alias("p95_seconds"), "max_seconds")


def _start_of(moment: Column, unit: int) -> Column:
    return moment - F.pmod(moment, F.lit(unit))


def peak_waiting_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per hour, the most requests that wait at the same moment, and the first such moment:
    hour, peak_waiting, peak_at. Hours without waiting requests are left out.

    A request waits from its arrival until just before its first reply. Arrivals and replies are added
    up within each second, then seconds within each hour, then hours, so a busy hour is spread over
    many tasks and only one row per hour is scanned in a single task.
    """
    start = F.unix_micros("received_at")
    end = start + F.col("micros")
    # The start of an hour is a moment of its own, for those who wait already then.
    changes = F.array(*(F.struct(at.alias("at"), F.lit(n).cast("long").alias("n")) for at, n in (
        (start, 1), (end, -1), (_start_of(start, HOUR), 0), (_start_of(end, HOUR), 0))))
    moments = latencies(requests, replies).where("micros > 0").select(F.inline(changes)).groupBy("at").agg(
        F.sum("n").alias("n")).withColumn("second", _start_of(F.col("at"), SECOND))

    level = F.sum("n").over(Window.partitionBy("second").orderBy("at"))
    seconds = moments.withColumn("level", level).groupBy("second").agg(
        F.sum("n").alias("n"), F.max("level").alias("peak"),
        F.min(F.struct(-F.col("level"), "at"))["at"].alias("at")).withColumn("hour", _start_of(F.col("second"), HOUR))

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(before.partitionBy("hour").orderBy("second")), F.lit(0))
    hours = seconds.withColumn("peak", F.col("peak") + earlier).groupBy("hour").agg(
        F.sum("n").alias("n"), F.max("peak").alias("peak"), F.min(F.struct(-F.col("peak"), "at"))["at"].alias("at"))

    carried = F.coalesce(F.sum("n").over(before.orderBy("hour")), F.lit(0))
    following = F.lead("hour").over(Window.orderBy("hour"))
    hours = hours.select("hour", "at", (F.col("peak") + carried).alias("peak"), (F.col("n") + carried).alias("left"),
                         (following - HOUR).alias("until"))
    # Hours in which nobody comes or goes, but some wait.
    quiet = hours.where("left > 0 AND until > hour").select(
        F.explode(F.sequence(F.col("hour") + HOUR, "until", F.lit(HOUR))).alias("hour"), F.col("left").alias("peak"))
    every = hours.select("hour", "peak", "at").unionByName(quiet.withColumn("at", F.col("hour")))
    return every.where("peak > 0").select(
        F.timestamp_micros("hour").alias("hour"), F.col("peak").alias("peak_waiting"),
        F.timestamp_micros("at").alias("peak_at"))
