"""Every job as a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder (local, HDFS or object store) holding the feeds as Parquet tables
named ``<table>.parquet``: ``salary_lines``, ``quote_lines``, ``rating_lines`` and
``text_lines`` (line tables of seq, source, line), ``file_entries`` (the file catalog) and
``lookup_requests`` (the file service's request log). Results are lazy; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.operators import (
    fairness,
    files,
    latency,
    model,
    payroll,
    phrases,
    quality,
    ratings,
    stocks,
    taste,
    text,
)
from feedlines.sources import lines as line_tables
from feedlines.session import join_path, scratch_path
from feedlines.sources import records as rec
from feedlines.sources.sinks import write_key_value


def _lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return line_tables.read_line_table(spark, tables_dir, line_tables.FEED_TABLES[feed])


def salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.salary_records(_lines(spark, tables_dir, "salary"))


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.quote_records(_lines(spark, tables_dir, "quote"))


def ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.rating_records(_lines(spark, tables_dir, "rating"))


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: _lines(spark, tables_dir, feed) for feed in ("salary", "quote", "rating")}


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_tables.read_line_table(spark, tables_dir, "text_lines")


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_tables.read_table(spark, tables_dir, "file_entries")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_tables.read_table(spark, tables_dir, "lookup_requests")


# Reading and parsing ---------------------------------------------------------------------

def read_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the three record feeds split on ',' by position."""
    return line_tables.delimited_lines(_feeds(spark, tables_dir))


def read_salary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed salary records."""
    return salaries(spark, tables_dir)


def read_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quote records with their arrival position."""
    return quotes(spark, tables_dir)


def read_rating_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating records; genre and date come from the last two fields."""
    return ratings_of(spark, tables_dir)


def rejected_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing parsing, per feed and first reason."""
    return quality.rejected_line_report(_feeds(spark, tables_dir))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts arriving more than once in a feed."""
    return quality.repeated_line_report(_feeds(spark, tables_dir))


# Payroll ------------------------------------------------------------------------------------

def avg_salary_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.avg_salary_by_sector(salaries(spark, tables_dir))


def avg_salary_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.avg_salary_by_employee(salaries(spark, tables_dir))


def sector_count_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.sector_count_by_employee(_lines(spark, tables_dir, "salary"))


def distinct_sectors_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.distinct_sectors_by_employee(salaries(spark, tables_dir))


def salary_summary_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.salary_summary_by_sector(salaries(spark, tables_dir))


def avg_salary_by_sector_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.avg_salary_by_sector_year(salaries(spark, tables_dir))


def employee_salary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.employee_salary_by_year(salaries(spark, tables_dir))


def top_paid_employees_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.top_paid_employees_by_sector(salaries(spark, tables_dir))


def sector_salary_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per sector and year with the change from the previous year."""
    return payroll.sector_salary_trend(salaries(spark, tables_dir))


def approx_median_salary_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.approx_median_salary_by_sector(salaries(spark, tables_dir))


def approx_distinct_employees_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.approx_distinct_employees_by_sector(salaries(spark, tables_dir))


# Stocks -------------------------------------------------------------------------------------

def price_extreme_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.price_extreme_dates(quotes(spark, tables_dir))


def price_extreme_dates_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.price_extreme_dates(quotes(spark, tables_dir), bounded=False)


def stable_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stable_stocks(quotes(spark, tables_dir))


def stable_stocks_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stable_stocks(quotes(spark, tables_dir), chronological=True)


def black_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.black_day(quotes(spark, tables_dir))


def daily_price_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.daily_price_totals(quotes(spark, tables_dir))


def lowest_total_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.lowest_total_days(quotes(spark, tables_dir))


def price_range_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.price_range_by_company(quotes(spark, tables_dir))


def late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.late_quotes(quotes(spark, tables_dir))


def daily_close_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.daily_close_change(quotes(spark, tables_dir))


def quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of calendar days without quotes between a company's quoted dates."""
    return stocks.quote_gaps(quotes(spark, tables_dir))


def price_volatility_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each company's day-to-day relative close changes."""
    return stocks.price_volatility_by_company(quotes(spark, tables_dir))


def moving_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.moving_average_price(quotes(spark, tables_dir))


def longest_rising_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.longest_rising_run(quotes(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.max_drawdown(quotes(spark, tables_dir))


def approx_price_quantiles_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.approx_price_quantiles_by_company(quotes(spark, tables_dir))


# Ratings ------------------------------------------------------------------------------------

def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_rating_stats(ratings_of(spark, tables_dir))


def user_rating_stats_key_value(spark: SparkSession, tables_dir: str,
                                output: str | None = None) -> DataFrame:
    """Write per-user [count, mean] as JSON key/value text lines; return the written lines.

    ``output`` defaults to a new folder under the session's shared folder.
    """
    target = output or scratch_path(spark, "user_rating_stats_key_value")
    stats = ratings.user_rating_stats(ratings_of(spark, tables_dir))
    write_key_value(stats, target, "user_id", ["n_ratings", "avg_rating"])
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.movie_rating_stats(ratings_of(spark, tables_dir))


def busiest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.busiest_day(ratings_of(spark, tables_dir))


def quietest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.quietest_day(ratings_of(spark, tables_dir))


def worst_rated_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.worst_rated_day(ratings_of(spark, tables_dir))


def best_rated_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.best_rated_day(ratings_of(spark, tables_dir))


def genre_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.genre_extremes(ratings_of(spark, tables_dir))


def genre_extremes_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.genre_extremes_by_mean(ratings_of(spark, tables_dir))


def daily_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.daily_rating_stats(ratings_of(spark, tables_dir))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_value_histogram(ratings_of(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.genre_rating_stats(ratings_of(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_movies_per_genre(ratings_of(spark, tables_dir))


def user_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_genre_counts(ratings_of(spark, tables_dir))


def movie_genre_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.movie_genre_conflicts(ratings_of(spark, tables_dir))


def approx_distinct_users_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.approx_distinct_users_per_movie(ratings_of(spark, tables_dir))


def approx_median_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.approx_median_rating_by_genre(ratings_of(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_activity_span(ratings_of(spark, tables_dir))


def monthly_genre_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.monthly_genre_trend(ratings_of(spark, tables_dir))


def genre_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's share of the month's ratings."""
    return ratings.genre_share_by_month(ratings_of(spark, tables_dir))


def rating_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per month of users grouped by the month of their first rating."""
    return ratings.rating_cohort_activity(ratings_of(spark, tables_dir))


def movies_rated_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of movies that at least one user in a hundred has rated both."""
    return ratings.movies_rated_together(ratings_of(spark, tables_dir))


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for every user that they have not rated and will probably like."""
    return model.recommend_movies(ratings_of(spark, tables_dir), scratch_path(spark, "recommendations"))


def recommend_movies_by_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for every user that people with their taste like."""
    return taste.recommend_by_taste(ratings_of(spark, tables_dir), scratch_path(spark, "taste"))


def rating_prediction_model(spark: SparkSession, tables_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Fit the bias model on records whose seq is not a multiple of 10, save it, and
    predict the held-out records."""
    target = model_dir or scratch_path(spark, "rating_prediction_model")
    return model.train_and_predict(ratings_of(spark, tables_dir), target)


# Text ---------------------------------------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count(_text(spark, tables_dir))


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count_normalized(_text(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(_text(spark, tables_dir))


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count_by_source(_text(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_distinct_words(_text(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_frequent_words(_text(spark, tables_dir))


# Files --------------------------------------------------------------------------------------

def list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.list_files(_entries(spark, tables_dir))


def list_files_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.list_files_recursive(_entries(spark, tables_dir))


def find_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.find_files(_requests(spark, tables_dir), _entries(spark, tables_dir))


def most_requested_missing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.most_requested_missing_names(_requests(spark, tables_dir),
                                              _entries(spark, tables_dir))


def suggest_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing names close to requested ones that don't exist."""
    return files.suggest_file_names(_requests(spark, tables_dir), _entries(spark, tables_dir))


def duplicate_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.duplicate_file_names(_entries(spark, tables_dir))


def directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.directory_sizes(_entries(spark, tables_dir))


def stale_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole directories in which no file changed for two years."""
    return files.stale_directories(_entries(spark, tables_dir))


def file_extension_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_extension_summary(_entries(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index of the whole market, every company weighing the same."""
    return stocks.market_index(quotes(spark, tables_dir))


def implausible_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll records far from the employee's own median."""
    return payroll.implausible_salaries(salaries(spark, tables_dir))


def employee_sector_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees' steps between sectors from year to year."""
    return payroll.employee_sector_moves(salaries(spark, tables_dir))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that at least a thousandth of the corpus's lines hold."""
    return phrases.frequent_phrases(_text(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each document apart."""
    return text.document_keywords(_text(spark, tables_dir))


def request_latency_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long callers wait for a reply, per method."""
    replies = line_tables.read_table(spark, tables_dir, "lookup_replies")
    return latency.request_latency_by_method(_requests(spark, tables_dir), replies)


def peak_waiting_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many callers wait at the same time, hour by hour."""
    replies = line_tables.read_table(spark, tables_dir, "lookup_replies")
    return latency.peak_waiting_requests(_requests(spark, tables_dir), replies)


def fair_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies scored as if all users were equally generous."""
    return fairness.fair_movie_scores(ratings_of(spark, tables_dir), scratch_path(spark, "fair_movie_scores"))


def load_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record tables and rejected lines of all feeds in the shared folder, and their counts."""
    return rec.load_feed_records(_feeds(spark, tables_dir), scratch_path(spark, "feed_records"))


#: The classic jobs: the feed that each reads, its parser (none: the job reads lines) and the job.
RECORD_JOBS = {
    "avg_salary_by_sector": ("salary", rec.salary_records, payroll.avg_salary_by_sector),
    "avg_salary_by_employee": ("salary", rec.salary_records, payroll.avg_salary_by_employee),
    "sector_count_by_employee": ("salary", None, payroll.sector_count_by_employee),
    "price_extreme_dates": ("quote", rec.quote_records, stocks.price_extreme_dates),
    "stable_stocks": ("quote", rec.quote_records, stocks.stable_stocks),
    "black_day": ("quote", rec.quote_records, stocks.black_day),
    "user_rating_stats": ("rating", rec.rating_records, ratings.user_rating_stats),
    "busiest_day": ("rating", rec.rating_records, ratings.busiest_day),
    "quietest_day": ("rating", rec.rating_records, ratings.quietest_day),
    "movie_rating_stats": ("rating", rec.rating_records, ratings.movie_rating_stats),
    "worst_rated_day": ("rating", rec.rating_records, ratings.worst_rated_day),
    "best_rated_day": ("rating", rec.rating_records, ratings.best_rated_day),
    "genre_extremes": ("rating", rec.rating_records, ratings.genre_extremes),
}


def run_record_jobs(feeds: dict[str, DataFrame], output: str) -> DataFrame:
    """The thirteen classic jobs over line tables by feed: each result row as JSON under its job's name.

    Every job's result is also written to a table of its own, ``<output>/<job>``.
    """
    results = []
    for name, (feed, parse, job) in RECORD_JOBS.items():
        result = job(parse(feeds[feed]) if parse else feeds[feed])
        result.write.parquet(join_path(output, name))
        stored = result.sparkSession.read.schema(result.schema).parquet(join_path(output, name))
        row = F.to_json(F.struct(*stored.columns), {"ignoreNullFields": "false"})
        results.append(stored.select(F.lit(name).alias("job"), row.alias("result")))
    return reduce(DataFrame.unionByName, results)


def run_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen classic jobs in one run over stored feeds, with results in the shared folder."""
    return run_record_jobs(_feeds(spark, tables_dir), scratch_path(spark, "all_jobs"))
