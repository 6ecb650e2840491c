"""Reference SQL (DuckDB) for the movie-rating jobs."""

from feedlines.sources.records_sql import RATING_PARSED, with_ctes

_W = with_ctes(RATING_PARSED)

_DAYS = """,
days AS (
  SELECT date, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
  FROM rating_records GROUP BY date
)"""

_SCORES = """,
scores AS (
  SELECT genre, movie_id, CAST(sum(rating) AS BIGINT) AS score, avg(rating) AS mean_score,
         CAST(count(*) AS BIGINT) AS n_ratings
  FROM rating_records GROUP BY genre, movie_id
)"""

USER_RATING_STATS = _W + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
FROM rating_records GROUP BY user_id"""

MOVIE_RATING_STATS = _W + """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
FROM rating_records GROUP BY movie_id"""

DAILY_RATING_STATS = _W + """
SELECT date, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, avg(rating) AS avg_rating
FROM rating_records GROUP BY date"""

BUSIEST_DAY = _W + _DAYS + """
SELECT date, n_ratings FROM days ORDER BY n_ratings DESC, date DESC LIMIT 1"""

QUIETEST_DAY = _W + _DAYS + """
SELECT date, n_ratings FROM days ORDER BY n_ratings, date LIMIT 1"""

WORST_RATED_DAY = _W + _DAYS + """
SELECT date, avg_rating FROM days ORDER BY avg_rating, date LIMIT 1"""

BEST_RATED_DAY = _W + _DAYS + """
SELECT date, avg_rating FROM days ORDER BY avg_rating DESC, date DESC LIMIT 1"""

_EXTREMES = """
SELECT genre,
       first({score} ORDER BY {score}, movie_id) AS worst_score,
       first(movie_id ORDER BY {score}, movie_id) AS worst_movie,
       first({score} ORDER BY {score} DESC, movie_id DESC) AS best_score,
       first(movie_id ORDER BY {score} DESC, movie_id DESC) AS best_movie
FROM scores GROUP BY genre"""

GENRE_EXTREMES = _W + _SCORES + _EXTREMES.format(score="score")
GENRE_EXTREMES_BY_MEAN = _W + _SCORES + _EXTREMES.format(score="mean_score")

TOP_MOVIES_PER_GENRE = _W + _SCORES + """
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, score, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id DESC) AS rank
  FROM scores
) WHERE rank <= 5"""

RATING_VALUE_HISTOGRAM = _W + """
SELECT rating, CAST(count(*) AS BIGINT) AS n_records,
       count(*) / sum(count(*)) OVER () AS share
FROM rating_records GROUP BY rating"""

GENRE_RATING_STATS = _W + """
SELECT genre, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, avg(rating) AS avg_rating
FROM rating_records GROUP BY genre"""

USER_GENRE_COUNTS = _W + """
SELECT user_id, genre, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
FROM rating_records GROUP BY user_id, genre"""

MOVIE_GENRE_CONFLICTS = _W + """,
per_genre AS (
  SELECT movie_id, genre, count(*) AS n FROM rating_records GROUP BY movie_id, genre
)
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_genres,
       first(genre ORDER BY n DESC, genre) AS main_genre, CAST(sum(n) AS BIGINT) AS n_records
FROM per_genre GROUP BY movie_id HAVING count(*) >= 2"""

USER_ACTIVITY_SPAN = _W + """
SELECT user_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS n_days, CAST(count(*) AS BIGINT) AS n_ratings
FROM rating_records GROUP BY user_id"""

MONTHLY_GENRE_TREND = _W + """
SELECT genre, substr(date, 1, 7) AS month, CAST(count(*) AS BIGINT) AS n_ratings,
       avg(rating) AS avg_rating
FROM rating_records GROUP BY genre, substr(date, 1, 7)"""

GENRE_SHARE_BY_MONTH = _W + """,
counts AS (
  SELECT substr(date, 1, 7) AS month, genre, CAST(count(*) AS BIGINT) AS n_ratings
  FROM rating_records GROUP BY 1, 2
)
SELECT month, genre, n_ratings,
       CAST(sum(n_ratings) OVER (PARTITION BY month) AS BIGINT) AS month_ratings,
       n_ratings / sum(n_ratings) OVER (PARTITION BY month) AS share
FROM counts"""

_MONTH_INDEX = "(CAST(substr({m}, 1, 4) AS INTEGER) * 12 + CAST(substr({m}, 6, 2) AS INTEGER))"

RATING_COHORT_ACTIVITY = _W + f""",
user_months AS (
  SELECT user_id, substr(date, 1, 7) AS month, count(*) AS n FROM rating_records GROUP BY 1, 2
),
tagged AS (
  SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM user_months
)
SELECT cohort_month, month,
       CAST({_MONTH_INDEX.format(m='month')} - {_MONTH_INDEX.format(m='cohort_month')}
            AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS n_users, CAST(sum(n) AS BIGINT) AS n_ratings
FROM tagged GROUP BY cohort_month, month"""


MOVIES_RATED_TOGETHER = _W + """,
rated AS (SELECT DISTINCT user_id, movie_id FROM rating_records),
users AS (SELECT count(DISTINCT user_id) AS n_users FROM rated),
movies AS (SELECT movie_id, count(*) AS n FROM rated GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_both
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
)
SELECT movie_a, movie_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both * n_users AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN movies a ON a.movie_id = movie_a JOIN movies b ON b.movie_id = movie_b, users
WHERE 100 * n_both >= n_users"""
