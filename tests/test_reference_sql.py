"""Every exact query against its reference SQL on the generated tables."""

import pytest

from feedlines.operators import (
    files_sql,
    payroll_sql,
    quality_sql,
    ratings_sql,
    stocks_sql,
    text_sql,
)
from feedlines.plans import queries as q
from feedlines.sources import records_sql
from tests.compare import assert_same_rows, duckdb_on
from tests.conftest import data_dir

CASES = {
    "read_delimited_lines": (q.read_delimited_lines, records_sql.READ_DELIMITED_LINES),
    "read_salary_records": (q.read_salary_records, records_sql.READ_SALARY_RECORDS),
    "read_quote_records": (q.read_quote_records, records_sql.READ_QUOTE_RECORDS),
    "read_rating_records": (q.read_rating_records, records_sql.READ_RATING_RECORDS),
    "rejected_line_report": (q.rejected_line_report, quality_sql.REJECTED_LINE_REPORT),
    "repeated_line_report": (q.repeated_line_report, quality_sql.REPEATED_LINE_REPORT),
    "avg_salary_by_sector": (q.avg_salary_by_sector, payroll_sql.AVG_SALARY_BY_SECTOR),
    "avg_salary_by_employee": (q.avg_salary_by_employee, payroll_sql.AVG_SALARY_BY_EMPLOYEE),
    "sector_count_by_employee": (q.sector_count_by_employee,
                                 payroll_sql.SECTOR_COUNT_BY_EMPLOYEE),
    "distinct_sectors_by_employee": (q.distinct_sectors_by_employee,
                                     payroll_sql.DISTINCT_SECTORS_BY_EMPLOYEE),
    "salary_summary_by_sector": (q.salary_summary_by_sector,
                                 payroll_sql.SALARY_SUMMARY_BY_SECTOR),
    "avg_salary_by_sector_year": (q.avg_salary_by_sector_year,
                                  payroll_sql.AVG_SALARY_BY_SECTOR_YEAR),
    "employee_salary_by_year": (q.employee_salary_by_year, payroll_sql.EMPLOYEE_SALARY_BY_YEAR),
    "top_paid_employees_by_sector": (q.top_paid_employees_by_sector,
                                     payroll_sql.TOP_PAID_EMPLOYEES_BY_SECTOR),
    "price_extreme_dates": (q.price_extreme_dates, stocks_sql.PRICE_EXTREME_DATES),
    "price_extreme_dates_unbounded": (q.price_extreme_dates_unbounded,
                                      stocks_sql.PRICE_EXTREME_DATES_UNBOUNDED),
    "stable_stocks": (q.stable_stocks, stocks_sql.STABLE_STOCKS),
    "stable_stocks_by_date": (q.stable_stocks_by_date, stocks_sql.STABLE_STOCKS_BY_DATE),
    "black_day": (q.black_day, stocks_sql.BLACK_DAY),
    "daily_price_totals": (q.daily_price_totals, stocks_sql.DAILY_PRICE_TOTALS),
    "lowest_total_days": (q.lowest_total_days, stocks_sql.LOWEST_TOTAL_DAYS),
    "price_range_by_company": (q.price_range_by_company, stocks_sql.PRICE_RANGE_BY_COMPANY),
    "late_quotes": (q.late_quotes, stocks_sql.LATE_QUOTES),
    "daily_close_change": (q.daily_close_change, stocks_sql.DAILY_CLOSE_CHANGE),
    "moving_average_price": (q.moving_average_price, stocks_sql.MOVING_AVERAGE_PRICE),
    "longest_rising_run": (q.longest_rising_run, stocks_sql.LONGEST_RISING_RUN),
    "max_drawdown": (q.max_drawdown, stocks_sql.MAX_DRAWDOWN),
    "user_rating_stats": (q.user_rating_stats, ratings_sql.USER_RATING_STATS),
    "movie_rating_stats": (q.movie_rating_stats, ratings_sql.MOVIE_RATING_STATS),
    "daily_rating_stats": (q.daily_rating_stats, ratings_sql.DAILY_RATING_STATS),
    "busiest_day": (q.busiest_day, ratings_sql.BUSIEST_DAY),
    "quietest_day": (q.quietest_day, ratings_sql.QUIETEST_DAY),
    "worst_rated_day": (q.worst_rated_day, ratings_sql.WORST_RATED_DAY),
    "best_rated_day": (q.best_rated_day, ratings_sql.BEST_RATED_DAY),
    "genre_extremes": (q.genre_extremes, ratings_sql.GENRE_EXTREMES),
    "genre_extremes_by_mean": (q.genre_extremes_by_mean, ratings_sql.GENRE_EXTREMES_BY_MEAN),
    "top_movies_per_genre": (q.top_movies_per_genre, ratings_sql.TOP_MOVIES_PER_GENRE),
    "rating_value_histogram": (q.rating_value_histogram, ratings_sql.RATING_VALUE_HISTOGRAM),
    "genre_rating_stats": (q.genre_rating_stats, ratings_sql.GENRE_RATING_STATS),
    "user_genre_counts": (q.user_genre_counts, ratings_sql.USER_GENRE_COUNTS),
    "movie_genre_conflicts": (q.movie_genre_conflicts, ratings_sql.MOVIE_GENRE_CONFLICTS),
    "user_activity_span": (q.user_activity_span, ratings_sql.USER_ACTIVITY_SPAN),
    "monthly_genre_trend": (q.monthly_genre_trend, ratings_sql.MONTHLY_GENRE_TREND),
    "genre_share_by_month": (q.genre_share_by_month, ratings_sql.GENRE_SHARE_BY_MONTH),
    "movies_rated_together": (q.movies_rated_together, ratings_sql.MOVIES_RATED_TOGETHER),
    "sector_salary_trend": (q.sector_salary_trend, payroll_sql.SECTOR_SALARY_TREND),
    "quote_gaps": (q.quote_gaps, stocks_sql.QUOTE_GAPS),
    "price_volatility_by_company": (q.price_volatility_by_company,
                                    stocks_sql.PRICE_VOLATILITY_BY_COMPANY),
    "rating_cohort_activity": (q.rating_cohort_activity, ratings_sql.RATING_COHORT_ACTIVITY),
    "word_count": (q.word_count, text_sql.WORD_COUNT),
    "word_count_by_source": (q.word_count_by_source, text_sql.WORD_COUNT_BY_SOURCE),
    "top_words": (q.top_words, text_sql.TOP_WORDS),
    "word_count_normalized": (q.word_count_normalized, text_sql.WORD_COUNT_NORMALIZED),
    "list_files": (q.list_files, files_sql.LIST_FILES),
    "list_files_recursive": (q.list_files_recursive, files_sql.LIST_FILES_RECURSIVE),
    "find_files": (q.find_files, files_sql.FIND_FILES),
    "most_requested_missing_names": (q.most_requested_missing_names,
                                     files_sql.MOST_REQUESTED_MISSING_NAMES),
    "duplicate_file_names": (q.duplicate_file_names, files_sql.DUPLICATE_FILE_NAMES),
    "directory_sizes": (q.directory_sizes, files_sql.DIRECTORY_SIZES),
    "file_extension_summary": (q.file_extension_summary, files_sql.FILE_EXTENSION_SUMMARY),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    run, sql = CASES[name]
    actual = run(spark, folder).toPandas()
    expected = duckdb_on(folder).execute(sql).df()
    assert_same_rows(actual, expected)
