"""Run one job by name from the command line.

Over raw text files, in the classic MapReduce key/value output format::

    python -m feedlines.plans.jobs genre_extremes hdfs:///feeds/ratings/ --output out/

reads every text file under the input paths (recursively), parses the job's feed, runs the
job and writes one ``JSON(key) <tab> JSON(value)`` line per result.

Over a folder of stored Parquet tables, writing Parquet::

    python -m feedlines.plans.jobs daily_rating_stats --tables s3a://bucket/tables --output out/

Any job of :mod:`feedlines.plans.queries` can be run this way.

Over folders, keeping what the job needs for its next run in the output folder::

    python -m feedlines.plans.jobs streaming_word_count /landing/text --output /streams/words
    python -m feedlines.plans.jobs walk_directories /srv/share --output /catalog
    python -m feedlines.plans.jobs load_rating_lines /feeds/ratings --output /records/ratings
    python -m feedlines.plans.jobs run_all_jobs salary=/feeds/pay quote=/feeds/quotes rating=/feeds/ratings --output out/

See ``FOLDER_JOBS`` for all of these.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlines.operators import payroll, ratings, stocks, text
from feedlines.plans import queries
from feedlines.plans.deliveries import apply_new_files
from feedlines.session import build_session, join_path, scratch_path
from feedlines.sources import records as rec
from feedlines.sources.catalog import walk_trees
from feedlines.sources.copy import copy_dataset
from feedlines.sources.growing import load_growing_files, read_addressed_lines
from feedlines.sources.lines import read_table, read_text_lines
from feedlines.sources.refresh import refresh_catalog
from feedlines.sources.sinks import write_key_value, write_table
from feedlines.sources.verified import verified_copy
from feedlines.streaming import feeds, ingest, requests


FolderJob = Callable[[SparkSession, Sequence[str], str], object]


@dataclass(frozen=True)
class TextJob:
    """A job over raw text lines: how to parse them, what to run, and its output pair."""

    parse: Callable[[DataFrame], DataFrame] | None  # None: the job reads the lines
    run: Callable[[DataFrame], DataFrame]
    key: object
    value: object


# The command-line jobs and their output pairs. The day jobs emit the winning metric as key
# and the date as value, the pair a single final reducer yields.
TEXT_JOBS: dict[str, TextJob] = {
    "avg_salary_by_sector": TextJob(rec.salary_records, payroll.avg_salary_by_sector,
                                    "sector", "avg_salary"),
    "avg_salary_by_employee": TextJob(rec.salary_records, payroll.avg_salary_by_employee,
                                      "employee_id", "avg_salary"),
    "sector_count_by_employee": TextJob(None, payroll.sector_count_by_employee,
                                        "employee_id", "n_sectors"),
    "price_extreme_dates": TextJob(rec.quote_records, stocks.price_extreme_dates, "company",
                                   ["min_date", "max_date"]),
    "stable_stocks": TextJob(rec.quote_records, stocks.stable_stocks, "company", "status"),
    "black_day": TextJob(rec.quote_records, stocks.black_day, "total_price", "date"),
    "user_rating_stats": TextJob(rec.rating_records, ratings.user_rating_stats, "user_id",
                                 ["n_ratings", "avg_rating"]),
    "busiest_day": TextJob(rec.rating_records, ratings.busiest_day, "n_ratings", "date"),
    "quietest_day": TextJob(rec.rating_records, ratings.quietest_day, "n_ratings", "date"),
    "movie_rating_stats": TextJob(rec.rating_records, ratings.movie_rating_stats, "movie_id",
                                  ["n_ratings", "avg_rating"]),
    "worst_rated_day": TextJob(rec.rating_records, ratings.worst_rated_day, "avg_rating",
                               "date"),
    "best_rated_day": TextJob(rec.rating_records, ratings.best_rated_day, "avg_rating", "date"),
    "genre_extremes": TextJob(rec.rating_records, ratings.genre_extremes, "genre",
                              [["worst_score", "worst_movie"], ["best_score", "best_movie"]]),
    "word_count": TextJob(None, text.word_count, "word", "n"),
}


def run_text_job(spark: SparkSession, name: str, inputs: Sequence[str], output: str) -> None:
    """Run a command-line job over raw text files and write key/value lines to ``output``."""
    job = TEXT_JOBS[name]
    lines = read_text_lines(spark, list(inputs))
    result = job.run(job.parse(lines) if job.parse else lines)
    write_key_value(result, output, job.key, job.value)


def _load(feed: str, parse: Callable[[DataFrame], DataFrame]) -> FolderJob:
    """Text files into ``<output>/records`` and ``<output>/rejected_lines``; a later run adds new lines."""
    def run(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
        for lines in (read_addressed_lines(spark, path) for path in inputs):
            rec.append_new(parse(lines), join_path(output, "records"), ["seq"])
            rec.append_new(rec.rejected_lines(feed, lines), join_path(output, "rejected_lines"), ["seq"])
    return run


def _by_feed(inputs: Sequence[str]) -> dict[str, str]:
    """Inputs given as ``feed=path``, by feed."""
    return dict(given.split("=", 1) for given in inputs)


def _load_feeds(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """New lines of all feeds into record tables, and their counts by file into ``<output>/balance``."""
    feeds = {feed: read_addressed_lines(spark, path) for feed, path in _by_feed(inputs).items()}
    write_table(rec.load_feed_records(feeds, output), join_path(output, "balance"))


def _run_all(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """All thirteen record jobs over text files, each into a folder of its own."""
    queries.run_record_jobs({feed: read_text_lines(spark, path) for feed, path in _by_feed(inputs).items()}, output)


def _apply_new(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Files that weren't there at the last run, applied to the stored results of all record jobs."""
    apply_new_files(spark, _by_feed(inputs), output)


def _stream(job: Callable[..., DataFrame]) -> FolderJob:
    """All that landed in the input folders since the last run; ``<output>/result`` is then current."""
    def run(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
        write_table(job(spark, *inputs, output), join_path(output, "result"))
    return run


def _walk(spark: SparkSession, roots: Sequence[str], output: str) -> None:
    """A catalog of the directories, stored so that ``--tables <output>`` runs the file jobs on it."""
    write_table(walk_trees(spark, roots, join_path(output, "levels")), join_path(output, "file_entries.parquet"))


def _answer(spark: SparkSession, landing: str, catalog: str, work: str) -> DataFrame:
    return requests.answer_file_requests_stream(spark, landing, read_table(spark, catalog, "file_entries"), work)


# Jobs over (session, input folders, output folder).
FOLDER_JOBS: dict[str, FolderJob] = {
    "copy_dataset": lambda spark, inputs, output: copy_dataset(spark, *inputs, output),
    "verified_copy": lambda spark, inputs, output: verified_copy(
        spark, *inputs, output, scratch_path(spark, "verified_copy")),
    "walk_directories": _walk,
    "refresh_file_catalog": lambda spark, inputs, output: refresh_catalog(spark, inputs, output),
    # Inputs as feed=path, with the feeds salary, quote and rating.
    "load_feed_records": _load_feeds,
    "run_all_jobs": _run_all,
    "apply_new_delivery": _apply_new,
    "load_growing_files": lambda spark, inputs, output: load_growing_files(spark, _by_feed(inputs), output),
    "load_salary_lines": _load("salary", rec.salary_records),
    "load_quote_lines": _load("quote", rec.quote_records),
    "load_rating_lines": _load("rating", rec.rating_records),
    "ingest_rating_files": lambda spark, inputs, output: ingest.ingest_rating_files(spark, *inputs, output),
    "streaming_word_count": _stream(feeds.streaming_word_count),
    "streaming_daily_rating_counts": _stream(feeds.streaming_daily_rating_counts),
    "streaming_price_extremes": _stream(feeds.streaming_price_extremes),
    "streaming_stable_stocks": _stream(feeds.streaming_stable_stocks),
    "price_fall_alerts": _stream(feeds.price_fall_alerts_stream),
    "request_counts_per_minute": _stream(requests.request_counts_per_minute),
    "request_bursts": _stream(requests.request_bursts_stream),
    # Two inputs: requests and replies, or requests and the folder of a stored catalog.
    "unanswered_requests": _stream(requests.unanswered_requests_stream),
    "answer_file_requests": _stream(_answer),
}


def table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job over a folder of stored tables, by name."""
    skip = {"salaries", "quotes", "ratings_of"}
    return {
        name: fn for name, fn in vars(queries).items()
        if callable(fn) and getattr(fn, "__module__", "") == queries.__name__
        and not name.startswith("_") and name not in skip
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("inputs", nargs="*", help="files or folders to read (without --tables)")
    parser.add_argument("--tables", help="folder of stored Parquet tables (table mode)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"feedlines-{args.job}", master=args.master)
    if args.tables:
        write_table(table_jobs()[args.job](spark, args.tables), args.output)
    elif args.job in FOLDER_JOBS:
        FOLDER_JOBS[args.job](spark, args.inputs, args.output)
    else:
        if args.job not in TEXT_JOBS:
            parser.error(f"{args.job} runs over --tables; others: {', '.join([*TEXT_JOBS, *FOLDER_JOBS])}")
        run_text_job(spark, args.job, args.inputs, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
