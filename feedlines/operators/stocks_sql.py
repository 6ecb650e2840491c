"""Reference SQL (DuckDB) for the stock-quote jobs."""

from feedlines.sources.records_sql import QUOTE_PARSED, with_ctes

_W = with_ctes(QUOTE_PARSED)

_CLOSES = """,
closes AS (
  SELECT company, date, arg_max(price, seq) AS close FROM quote_records GROUP BY company, date
)"""

PRICE_EXTREME_DATES = _W + """
SELECT company,
       coalesce(first(date ORDER BY price, seq) FILTER (WHERE price < 100000), '') AS min_date,
       coalesce(first(date ORDER BY price DESC, seq) FILTER (WHERE price > 0), '') AS max_date
FROM quote_records GROUP BY company"""

PRICE_EXTREME_DATES_UNBOUNDED = _W + """
SELECT company, first(date ORDER BY price, seq) AS min_date,
       first(date ORDER BY price DESC, seq) AS max_date
FROM quote_records GROUP BY company"""

_STABLE = """
SELECT company, 'Estable o en crecimiento' AS status FROM (
  SELECT company, price,
         coalesce(lag(price) OVER (PARTITION BY company ORDER BY {order}), 0) AS before
  FROM quote_records
) GROUP BY company HAVING bool_and(price >= before)"""

STABLE_STOCKS = _W + _STABLE.format(order="seq")
STABLE_STOCKS_BY_DATE = _W + _STABLE.format(order="date, seq")

_TOTALS = """,
totals AS (
  SELECT date, CAST(count(*) AS BIGINT) AS n_quotes,
         CAST(count(DISTINCT company) AS BIGINT) AS n_companies,
         round(sum(CAST(price AS DECIMAL(38, 12))), 8) AS total
  FROM quote_records GROUP BY date
)"""

BLACK_DAY = _W + _TOTALS + """
SELECT date, CAST(total AS DOUBLE) AS total_price FROM totals ORDER BY total, date LIMIT 1"""

DAILY_PRICE_TOTALS = _W + _TOTALS + """
SELECT date, n_quotes, n_companies, CAST(total AS DOUBLE) AS total_price FROM totals"""

LOWEST_TOTAL_DAYS = _W + _TOTALS + """
SELECT CAST(row_number() OVER (ORDER BY total, date) AS INTEGER) AS rank, date,
       CAST(total AS DOUBLE) AS total_price, n_quotes
FROM totals ORDER BY total, date LIMIT 10"""

PRICE_RANGE_BY_COMPANY = _W + """
SELECT company, CAST(count(*) AS BIGINT) AS n_quotes, min(price) AS min_price,
       max(price) AS max_price, arg_min(price, seq) AS first_price,
       arg_max(price, seq) AS last_price, min(date) AS first_date, max(date) AS last_date
FROM quote_records GROUP BY company"""

LATE_QUOTES = _W + """
SELECT seq, company, date, latest_seen_date FROM (
  SELECT seq, company, date,
         max(date) OVER (PARTITION BY company ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen_date
  FROM quote_records
) WHERE latest_seen_date > date"""

DAILY_CLOSE_CHANGE = _W + _CLOSES + """
SELECT company, date, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS pct_change
FROM (
  SELECT *, lag(close) OVER (PARTITION BY company ORDER BY date) AS prev_close FROM closes
)"""

MOVING_AVERAGE_PRICE = _W + _CLOSES + """
SELECT company, date, close,
       avg(close) OVER w AS ma5, CAST(count(close) OVER w AS INTEGER) AS n_dates
FROM closes
WINDOW w AS (PARTITION BY company ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

LONGEST_RISING_RUN = _W + _CLOSES + """,
marked AS (
  SELECT *, CASE WHEN lag(close) OVER (PARTITION BY company ORDER BY date) IS NULL
                   OR close < lag(close) OVER (PARTITION BY company ORDER BY date)
                 THEN 1 ELSE 0 END AS brk
  FROM closes
),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY company ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
),
lengths AS (
  SELECT company, run, count(*) AS n, min(date) AS run_start, max(date) AS run_end
  FROM runs GROUP BY company, run
)
SELECT company, CAST(n AS INTEGER) AS run_length, run_start, run_end FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY n DESC, run_start) AS r
  FROM lengths
) WHERE r = 1"""

MAX_DRAWDOWN = _W + _CLOSES + """,
peaks AS (
  SELECT *, max(close) OVER (PARTITION BY company ORDER BY date
                             ROWS UNBOUNDED PRECEDING) AS peak
  FROM closes
),
drops AS (
  SELECT *, CASE WHEN peak > 0 THEN (peak - close) / peak END AS dd FROM peaks
),
best AS (
  SELECT company, max(dd) AS drawdown,
         first(date ORDER BY dd DESC NULLS LAST, date) AS trough_date,
         first(peak ORDER BY dd DESC NULLS LAST, date) AS trough_peak
  FROM drops GROUP BY company
)
SELECT b.company, b.drawdown,
       CASE WHEN b.drawdown > 0 THEN (SELECT min(c.date) FROM closes c
                                      WHERE c.company = b.company AND c.close = b.trough_peak)
       END AS peak_date,
       CASE WHEN b.drawdown > 0 THEN b.trough_date END AS trough_date
FROM best b"""

QUOTE_GAPS = _W + """,
days AS (SELECT DISTINCT company, CAST(date AS DATE) AS day FROM quote_records),
paired AS (
  SELECT company, lag(day) OVER (PARTITION BY company ORDER BY day) AS before, day AS after
  FROM days
)
SELECT company,
       strftime(before + INTERVAL 1 DAY, '%Y-%m-%d') AS gap_start,
       strftime(after - INTERVAL 1 DAY, '%Y-%m-%d') AS gap_end,
       CAST(date_diff('day', before, after) - 1 AS INTEGER) AS n_days,
       strftime(before, '%Y-%m-%d') AS last_quoted,
       strftime(after, '%Y-%m-%d') AS next_quoted
FROM paired
WHERE before IS NOT NULL AND date_diff('day', before, after) - 1 >= 1"""

PRICE_VOLATILITY_BY_COMPANY = _W + _CLOSES + """,
changes AS (
  SELECT company, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS pct
  FROM (
    SELECT *, lag(close) OVER (PARTITION BY company ORDER BY date) AS prev_close FROM closes
  )
)
SELECT company, CAST(count(*) AS BIGINT) AS n_changes, avg(pct) AS avg_pct_change,
       stddev_samp(pct) AS stddev_pct_change, min(pct) AS largest_fall,
       max(pct) AS largest_rise
FROM changes WHERE pct IS NOT NULL GROUP BY company"""
