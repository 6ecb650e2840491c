"""Movie-rating jobs over rating records (seq, user_id, movie_id, rating, genre, date).

Ratings are never range-checked or clamped, texts are compared exactly ('Drama' and 'drama'
are two genres), and repeated lines count every time. Selections of one day or movie order on
exact keys with fixed tie rules: the earliest date wins a minimum, the latest date a maximum,
and movie ids compare as text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlines.functions.aggregates import exact_sum, mean
from feedlines.functions.ordering import ratio_key, top_rows

HLL_LG_K = 14  # HLL sketch size: 2**14 slots, about 0.8% relative standard error.
QUANTILE_ACCURACY = 10_000


def user_rating_stats(records: DataFrame) -> DataFrame:
    """Per user: number of ratings and mean rating."""
    return records.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), mean("rating").alias("avg_rating"))


def movie_rating_stats(records: DataFrame) -> DataFrame:
    """Per movie, across all genres its lines carry: number of ratings and mean rating."""
    return records.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), mean("rating").alias("avg_rating"))


def daily_rating_stats(records: DataFrame) -> DataFrame:
    """Per date: ratings, distinct raters and mean rating."""
    return records.groupBy("date").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        mean("rating").alias("avg_rating"),
    )


def _daily_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("date").agg(
        F.count("*").alias("n_ratings"), exact_sum("rating").alias("_sum"))


def busiest_day(records: DataFrame) -> DataFrame:
    """The date with the most ratings; the latest date wins a tie. No records, no row."""
    days = _daily_totals(records)
    return top_rows(days, [F.col("n_ratings").desc(), F.col("date").desc()], 1).select(
        "date", "n_ratings")


def quietest_day(records: DataFrame) -> DataFrame:
    """The date with the fewest ratings among dates with any; the earliest wins a tie."""
    days = _daily_totals(records)
    return top_rows(days, [F.col("n_ratings").asc(), F.col("date").asc()], 1).select(
        "date", "n_ratings")


def worst_rated_day(records: DataFrame) -> DataFrame:
    """The date with the lowest mean rating, compared exactly; the earliest wins a tie."""
    days = _daily_totals(records)
    key = ratio_key(F.col("_sum"), F.col("n_ratings"))
    return top_rows(days, [key.asc(), F.col("date").asc()], 1).select(
        "date", (F.col("_sum").cast("double") / F.col("n_ratings")).alias("avg_rating"))


def best_rated_day(records: DataFrame) -> DataFrame:
    """The date with the highest mean rating, compared exactly; the latest wins a tie."""
    days = _daily_totals(records)
    key = ratio_key(F.col("_sum"), F.col("n_ratings"))
    return top_rows(days, [key.desc(), F.col("date").desc()], 1).select(
        "date", (F.col("_sum").cast("double") / F.col("n_ratings")).alias("avg_rating"))


def _movie_scores(records: DataFrame, total: Callable[[str], Column] = F.sum) -> DataFrame:
    return records.groupBy("genre", "movie_id").agg(
        total("rating").alias("_sum"), F.count("*").alias("n_ratings"))


def genre_extremes(records: DataFrame, score: str = "sum") -> DataFrame:
    """Per genre, the worst and the best movie by total (or, with ``score='mean'``, mean)
    rating: genre, worst_score, worst_movie, best_score, best_movie.

    Pairs compare score first and then movie_id as text, so among equal scores the smaller
    id is the worst and the larger id the best. Means compare exactly.
    """
    scores = _movie_scores(records, F.sum if score == "sum" else exact_sum)
    if score == "sum":
        key, value = F.col("_sum"), F.col("_sum")
    elif score == "mean":
        key = ratio_key(F.col("_sum"), F.col("n_ratings"))
        value = F.col("_sum").cast("double") / F.col("n_ratings")
    else:
        raise ValueError(f"score must be 'sum' or 'mean', not {score!r}")
    pair = F.struct(key.alias("k"), F.col("movie_id").alias("m"), value.alias("v"))
    out = scores.groupBy("genre").agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    return out.select(
        "genre",
        F.col("lo.v").alias("worst_score"), F.col("lo.m").alias("worst_movie"),
        F.col("hi.v").alias("best_score"), F.col("hi.m").alias("best_movie"),
    )


def genre_extremes_by_mean(records: DataFrame) -> DataFrame:
    """:func:`genre_extremes` with each movie scored by its mean rating in the genre."""
    return genre_extremes(records, score="mean")


def top_movies_per_genre(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` movies with the highest total rating per genre (larger id wins a tie)."""
    scores = _movie_scores(records)
    ranked = top_rows(scores, [F.col("_sum").desc(), F.col("movie_id").desc()], k,
                      partition_by=["genre"])
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id",
                         F.col("_sum").alias("score"), "n_ratings")


def rating_value_histogram(records: DataFrame) -> DataFrame:
    """How often each rating value occurs, and its share of all records."""
    counts = records.groupBy("rating").agg(F.count("*").alias("n_records"))
    # The grand total is a scalar subquery: Spark computes the one value once (from partial
    # sums) and hands it to every task, so the values' rows never meet in one task.
    total = counts.agg(F.sum("n_records")).scalar()
    return counts.select("rating", "n_records", (F.col("n_records") / total).alias("share"))


def genre_rating_stats(records: DataFrame) -> DataFrame:
    """Per genre: ratings, distinct movies, distinct users and mean rating."""
    return records.groupBy("genre").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("user_id").alias("n_users"),
        mean("rating").alias("avg_rating"),
    )


def user_genre_counts(records: DataFrame) -> DataFrame:
    """Per (user, genre): number of ratings and mean rating."""
    return records.groupBy("user_id", "genre").agg(
        F.count("*").alias("n_ratings"), mean("rating").alias("avg_rating"))


def movie_genre_conflicts(records: DataFrame) -> DataFrame:
    """Movies whose records carry two or more genre texts, with the most used one.

    main_genre is the genre with the most records for the movie, the smaller text on ties.
    """
    per_genre = records.groupBy("movie_id", "genre").agg(F.count("*").alias("n"))
    out = per_genre.groupBy("movie_id").agg(
        F.count("*").alias("n_genres"),
        F.min(F.struct((-F.col("n")).alias("neg"), "genre")).alias("main"),
        F.sum("n").alias("n_records"),
    )
    return out.filter(F.col("n_genres") >= 2).select(
        "movie_id", "n_genres", F.col("main.genre").alias("main_genre"), "n_records")


def approx_distinct_users_per_movie(records: DataFrame) -> DataFrame:
    """Per movie: exact number of ratings and the approximate number of distinct users.

    HLL sketches start as short coupon lists, so the many small movies cost little memory and
    are counted almost exactly; sketches of one movie merge across tasks.
    """
    return records.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("approx_users"),
    )


def approx_median_rating_by_genre(records: DataFrame) -> DataFrame:
    """Per genre: exact count, approximate median and upper quartile of ratings."""
    q = F.percentile_approx("rating", [0.5, 0.75], QUANTILE_ACCURACY)
    return records.groupBy("genre").agg(F.count("*").alias("n_ratings"), q.alias("_q")).select(
        "genre", "n_ratings", F.col("_q")[0].alias("median_rating"),
        F.col("_q")[1].alias("p75_rating"))


def user_activity_span(records: DataFrame) -> DataFrame:
    """Per user: first and last rating date, distinct active dates and number of ratings."""
    return records.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.count("*").alias("n_ratings"),
    )


def monthly_genre_trend(records: DataFrame) -> DataFrame:
    """Per (genre, yyyy-mm month): number of ratings and mean rating."""
    return records.groupBy("genre", F.substring("date", 1, 7).alias("month")).agg(
        F.count("*").alias("n_ratings"), mean("rating").alias("avg_rating"))


def genre_share_by_month(records: DataFrame) -> DataFrame:
    """Each genre's share of a calendar month's ratings: month (yyyy-mm), genre, n_ratings,
    month_ratings and share.

    Ratings are counted per (month, genre) first; the month totals are then a window over
    those few rows per month, so no month's ratings meet in one task.
    """
    month = F.substring("date", 1, 7).alias("month")
    counts = records.groupBy(month, "genre").agg(F.count("*").alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy("month"))
    return counts.withColumn("month_ratings", total).withColumn(
        "share", F.col("n_ratings") / F.col("month_ratings"))


def _month_index(month: Column) -> Column:
    """Months since year 0 of a 'yyyy-mm' text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def rating_cohort_activity(records: DataFrame) -> DataFrame:
    """Users grouped by the calendar month of their first rating (their cohort), and how
    active each cohort is in every later month: cohort_month, month, months_since, n_users
    (cohort members who rated that month) and n_ratings.

    Ratings are first reduced to one row per (user, month); the first month is a window over
    a user's months, which the calendar bounds however much the user rates.
    """
    user_months = records.groupBy("user_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count("*").alias("n"))
    tagged = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    per_cohort = tagged.groupBy("cohort_month", "month").agg(
        F.count("*").alias("n_users"), F.sum("n").alias("n_ratings"))
    return per_cohort.select(
        "cohort_month", "month",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias(
            "months_since"),
        "n_users", "n_ratings",
    )


def movies_rated_together(records: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of movies that at least ``percent`` of all users have both rated.

    Columns: movie_a, movie_b (in code-point order), n_both, n_a, n_b (users who rated both and
    each) and lift, which is above 1 where the movies share more users than chance would give.

    A movie that too few users rated can't be in a pair, so such movies leave before any are
    paired. At most 100 / ``percent`` times the movies that a user rates on average are left.
    """
    rated = records.select("user_id", "movie_id").distinct()
    n_users = rated.agg(F.count_distinct("user_id")).scalar()
    movies = rated.groupBy("movie_id").agg(F.count("*").alias("n")).where(
        100 * F.col("n") >= percent * n_users)
    known = rated.join(movies, "movie_id")
    one = known.select("user_id", F.col("movie_id").alias("movie_a"), F.col("n").alias("n_a"))
    other = known.select("user_id", F.col("movie_id").alias("movie_b"), F.col("n").alias("n_b"))
    pairs = one.join(other, "user_id").where("movie_a < movie_b").groupBy(
        "movie_a", "movie_b", "n_a", "n_b").agg(F.count("*").alias("n_both"))
    return pairs.where(100 * F.col("n_both") >= percent * n_users).select(
        "movie_a", "movie_b", "n_both", "n_a", "n_b",
        (F.col("n_both").cast("double") * n_users / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
