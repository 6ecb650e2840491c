"""Stock-quote jobs over quote records (seq, company, price, date).

``seq`` is the order of arrival; quotes arrive roughly, not strictly, by date. Jobs that follow
arrival order use ``seq``; jobs about a price series use one close per (company, date). A
company's number of quoted dates is bounded by the calendar, so windows over closes stay small
however much a company is quoted; scans in arrival order run block by block
(:mod:`feedlines.functions.sequences`) because one company may hold a large share of all
quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlines.functions.aggregates import exact_price_total
from feedlines.functions.ordering import top_rows
from feedlines.functions.sequences import (
    DEFAULT_BLOCK_ROWS,
    never_falls,
    running_max_before,
    seq_blocks,
)

STABLE_STATUS = "Estable o en crecimiento"  # label of a company whose price never falls
LOW_BOUND = 100000.0  # lowest price must be below this to count
HIGH_BOUND = 0.0  # highest price must be above this to count
QUANTILE_ACCURACY = 10_000


def price_extreme_dates(records: DataFrame, bounded: bool = True) -> DataFrame:
    """Per company, the dates of its lowest and highest price: company, min_date, max_date.

    Ties go to the first record in arrival order. With ``bounded`` (the default) only prices
    below 100000 compete for the lowest and only prices above 0 for the highest, and a date
    is '' when no price qualifies; otherwise every price competes.
    """
    price = F.col("price")
    low_ok = price < LOW_BOUND if bounded else F.lit(True)
    high_ok = price > HIGH_BOUND if bounded else F.lit(True)
    low = F.min(F.when(low_ok, F.struct(price.alias("p"), "seq", "date")))
    high = F.min(F.when(high_ok, F.struct((-price).alias("p"), "seq", "date")))
    out = records.groupBy("company").agg(low.alias("low"), high.alias("high"))
    if bounded:
        return out.select(
            "company",
            F.coalesce(F.col("low.date"), F.lit("")).alias("min_date"),
            F.coalesce(F.col("high.date"), F.lit("")).alias("max_date"),
        )
    return out.select("company", F.col("low.date").alias("min_date"),
                      F.col("high.date").alias("max_date"))


def stable_stocks(records: DataFrame, chronological: bool = False,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Companies whose price never falls, with status 'Estable o en crecimiento'.

    Prices are taken in arrival order, or in (date, seq) order with ``chronological``; the
    first price is compared with 0, equal prices pass. Companies that fail give no row.
    """
    if chronological:
        order, blocks = ["date", "seq"], [F.col("date"), *seq_blocks(records, block_rows)]
    else:
        order, blocks = ["seq"], seq_blocks(records, block_rows)
    verdict = never_falls(records, ["company"], order, "price", blocks, start=0.0)
    return verdict.filter("ok").select("company", F.lit(STABLE_STATUS).alias("status"))


def daily_price_totals(records: DataFrame) -> DataFrame:
    """Per date: quotes, distinct companies and the exact total of prices (8 decimals)."""
    return records.groupBy("date").agg(
        F.count("*").alias("n_quotes"),
        F.count_distinct("company").alias("n_companies"),
        exact_price_total("price").alias("_total"),
    ).select("date", "n_quotes", "n_companies", F.col("_total.value").alias("total_price"))


def lowest_total_days(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the smallest total of prices, earlier date first on ties."""
    totals = records.groupBy("date").agg(
        exact_price_total("price").alias("_total"), F.count("*").alias("n_quotes")
    )
    ranked = top_rows(totals, [F.col("_total").asc(), F.col("date").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "date",
                         F.col("_total.value").alias("total_price"), "n_quotes")


def black_day(records: DataFrame) -> DataFrame:
    """The date whose prices add up to the smallest total: date, total_price (one row)."""
    return lowest_total_days(records, 1).select("date", "total_price")


def price_range_by_company(records: DataFrame) -> DataFrame:
    """Per company: quotes, lowest and highest price, first and last price by arrival,
    earliest and latest date text."""
    return records.groupBy("company").agg(
        F.count("*").alias("n_quotes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def late_quotes(records: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Quotes that arrived after a later-dated quote of the same company.

    latest_seen_date is the latest date among the company's earlier arrivals; equal dates are
    not late.
    """
    seen = running_max_before(records.select("seq", "company", "date"), ["company"], ["seq"],
                              "date", seq_blocks(records, block_rows), "latest_seen_date")
    return seen.filter(F.col("latest_seen_date") > F.col("date")).select(
        "seq", "company", "date", "latest_seen_date")


def daily_closes(records: DataFrame) -> DataFrame:
    """One close per (company, date): the price of the last record to arrive that day."""
    return records.groupBy("company", "date").agg(F.max_by("price", "seq").alias("close"))


def _by_date(company: str = "company") -> Window:
    return Window.partitionBy(company).orderBy("date")


def daily_close_change(records: DataFrame) -> DataFrame:
    """Close, previous quoted date's close, change and relative change per (company, date)."""
    closes = daily_closes(records)
    prev = F.lag("close").over(_by_date())
    change = F.col("close") - F.col("prev_close")
    return closes.withColumn("prev_close", prev).select(
        "company", "date", "close", "prev_close",
        change.alias("change"),
        F.when(F.col("prev_close") != 0, change / F.col("prev_close")).alias("pct_change"),
    )


def moving_average_price(records: DataFrame, n_dates: int = 5) -> DataFrame:
    """Trailing mean of the closes on a date and the company's previous quoted dates."""
    frame = _by_date().rowsBetween(-(n_dates - 1), 0)
    return daily_closes(records).select(
        "company", "date", "close",
        F.avg("close").over(frame).alias("ma5"),
        F.count("close").over(frame).cast("int").alias("n_dates"),
    )


def longest_rising_run(records: DataFrame) -> DataFrame:
    """Per company, the longest run of quoted dates whose close never falls.

    The earliest run wins among equally long ones.
    """
    closes = daily_closes(records)
    prev = F.lag("close").over(_by_date())
    breaks = closes.withColumn("_break", F.when(prev.isNull() | (F.col("close") < prev), 1)
                               .otherwise(0))
    runs = breaks.withColumn(
        "_run", F.sum("_break").over(_by_date().rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("company", "_run").agg(
        F.count("*").alias("n"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = per_run.groupBy("company").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "start", "end")).alias("b"))
    return best.select(
        "company",
        (-F.col("b.neg_n")).cast("int").alias("run_length"),
        F.col("b.start").alias("run_start"),
        F.col("b.end").alias("run_end"),
    )


def max_drawdown(records: DataFrame) -> DataFrame:
    """Per company, the largest relative fall of the close from an earlier positive peak.

    drawdown is 0 when the close never falls below a positive peak and NULL when no peak is
    positive; peak_date (earliest date of that peak) and trough_date (earliest date reaching
    the largest drawdown) are NULL unless the drawdown is positive.
    """
    closes = daily_closes(records)
    upto = _by_date().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.min(F.struct((-F.col("close")).alias("neg"), F.col("date").alias("d"))).over(upto)
    with_peak = closes.withColumn("_peak", peak).select(
        "company", "date",
        (-F.col("_peak.neg")).alias("peak"),
        F.col("_peak.d").alias("peak_date"),
        "close",
    )
    dd = F.when(F.col("peak") > 0, (F.col("peak") - F.col("close")) / F.col("peak"))
    worst = with_peak.withColumn("dd", dd).groupBy("company").agg(
        F.min(F.when(F.col("dd").isNotNull(),
                     F.struct((-F.col("dd")).alias("neg"), "date", "peak_date"))).alias("w"))
    drawdown = -F.col("w.neg")
    positive = drawdown > 0
    return worst.select(
        "company",
        drawdown.alias("drawdown"),
        F.when(positive, F.col("w.peak_date")).alias("peak_date"),
        F.when(positive, F.col("w.date")).alias("trough_date"),
    )


def price_volatility_by_company(records: DataFrame) -> DataFrame:
    """Per company, how much the close moves from one quoted date to the next: n_changes,
    avg_pct_change, stddev_pct_change (sample), largest_fall and largest_rise, all over the
    relative changes of :func:`daily_close_change`.

    Changes from a close of 0 have no relative size and are left out; a company with fewer
    than two quoted dates gives no row, and one with a single change has a NULL deviation.
    The aggregates are mergeable, so a heavily quoted company is reduced in every task.
    """
    pct = F.col("pct_change")
    changes = daily_close_change(records).filter(pct.isNotNull())
    return changes.groupBy("company").agg(
        F.count("*").alias("n_changes"),
        F.avg(pct).alias("avg_pct_change"),
        F.stddev_samp(pct).alias("stddev_pct_change"),
        F.min(pct).alias("largest_fall"),
        F.max(pct).alias("largest_rise"),
    )


def quote_gaps(records: DataFrame, min_days: int = 1) -> DataFrame:
    """Per company, the runs of at least ``min_days`` calendar days without a quote that
    lie between two quoted dates: company, gap_start, gap_end, n_days, last_quoted and
    next_quoted (dates as yyyy-mm-dd text).

    A long run points at a feed outage for that company. Quotes are reduced to one row per
    (company, date) before the window, so its partitions are bounded by the calendar.
    """
    days = records.select("company", F.to_date("date").alias("day")).distinct()
    prev = F.lag("day").over(Window.partitionBy("company").orderBy("day"))
    paired = days.select("company", prev.alias("before"), F.col("day").alias("after"))
    n_days = F.datediff("after", "before") - 1
    return paired.filter(F.col("before").isNotNull() & (n_days >= min_days)).select(
        "company",
        F.date_format(F.date_add("before", 1), "yyyy-MM-dd").alias("gap_start"),
        F.date_format(F.date_sub("after", 1), "yyyy-MM-dd").alias("gap_end"),
        n_days.cast("int").alias("n_days"),
        F.date_format("before", "yyyy-MM-dd").alias("last_quoted"),
        F.date_format("after", "yyyy-MM-dd").alias("next_quoted"),
    )


def approx_price_quantiles_by_company(records: DataFrame) -> DataFrame:
    """Approximate quartiles of each company's prices, with the exact quote count."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return records.groupBy("company").agg(F.count("*").alias("n_quotes"), q.alias("_q")).select(
        "company", "n_quotes",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def market_index(records: DataFrame) -> DataFrame:
    """A daily index in which every company weighs the same: date, n_companies, mean_ratio,
    index_level.

    A company takes part on a date when its close there and its previous close are finite and
    above 0. ``mean_ratio`` is the geometric mean of close / previous close, and the level is 100
    times the product of all mean ratios so far.
    """
    before = F.lag("close").over(_by_date())
    steps = daily_closes(records).withColumn("_before", before)
    for close in ("close", "_before"):
        steps = steps.filter((F.col(close) > 0) & (F.col(close) < float("inf")))
    days = steps.groupBy("date").agg(
        F.count("*").alias("n_companies"),
        F.avg(F.ln("close") - F.ln("_before")).alias("_growth"))
    # One row per calendar date is left, which a single task can hold.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date", "n_companies", F.exp("_growth").alias("mean_ratio"),
                       (100 * F.exp(F.sum("_growth").over(so_far))).alias("index_level"))
