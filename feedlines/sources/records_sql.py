"""Reference SQL (DuckDB dialect) for parsing the feeds, used to test the Spark parsers.

The fragments are common table expressions over views named like the stored tables
(``salary_lines``, ``quote_lines``, ``rating_lines``); each query's reference SQL starts with
the ones it needs.
"""

# Number grammars as RE2 patterns: optional ASCII blanks, the number, optional blanks.
SQL_INTEGER = r"'^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$'"
SQL_DECIMAL = (
    r"'^[ \t\n\r\f\x0B]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    r"[ \t\n\r\f\x0B]*$'"
)


def _date_ok(expr: str) -> str:
    return (f"coalesce(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_CAST({expr} AS DATE) IS NOT NULL, false)")


def _number(expr: str, pattern: str, sql_type: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({expr}, {pattern}, 1), '') AS {sql_type})"


def integer_sql(expr: str) -> str:
    """SQL for ``expr`` as a BIGINT under the integer grammar, NULL when it breaks it."""
    return _number(expr, SQL_INTEGER, "BIGINT")


# Every salary line with its reason for rejection (NULL for a record) and typed fields.
SALARY_PARSED = f"""
salary_split AS (
  SELECT seq, source, line, string_split(line, ',') AS f FROM salary_lines
),
salary_parsed AS (
  SELECT seq, source, line, f,
         f[1] AS employee_id, f[2] AS sector,
         {_number('f[3]', SQL_INTEGER, 'BIGINT')} AS salary,
         f[4] AS year
  FROM salary_split
),
salary_checked AS (
  SELECT *, CASE WHEN line IS NULL OR line = '' THEN 'blank'
                 WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN salary IS NULL THEN 'bad_number' END AS reason
  FROM salary_parsed
),
salary_records AS (
  SELECT seq, employee_id, sector, salary, year FROM salary_checked WHERE reason IS NULL
)"""

QUOTE_PARSED = f"""
quote_split AS (
  SELECT seq, source, line, string_split(line, ',') AS f FROM quote_lines
),
quote_parsed AS (
  SELECT seq, source, line, f, f[1] AS company,
         {_number('f[2]', SQL_DECIMAL, 'DOUBLE')} AS price,
         f[3] AS date
  FROM quote_split
),
quote_checked AS (
  SELECT *, CASE WHEN line IS NULL OR line = '' THEN 'blank'
                 WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN price IS NULL THEN 'bad_number'
                 WHEN NOT {_date_ok('date')} THEN 'bad_date' END AS reason
  FROM quote_parsed
),
quote_records AS (
  SELECT seq, company, price, date FROM quote_checked WHERE reason IS NULL
)"""

RATING_PARSED = f"""
rating_split AS (
  SELECT seq, source, line, string_split(line, ',') AS f FROM rating_lines
),
rating_parsed AS (
  SELECT seq, source, line, f, f[1] AS user_id, f[2] AS movie_id,
         {_number('f[3]', SQL_INTEGER, 'BIGINT')} AS rating,
         CASE WHEN len(f) >= 2 THEN f[len(f) - 1] END AS genre,
         f[len(f)] AS date
  FROM rating_split
),
rating_checked AS (
  SELECT *, CASE WHEN line IS NULL OR line = '' THEN 'blank'
                 WHEN len(f) < 5 THEN 'too_few_fields'
                 WHEN rating IS NULL THEN 'bad_number'
                 WHEN NOT {_date_ok('date')} THEN 'bad_date' END AS reason
  FROM rating_parsed
),
rating_records AS (
  SELECT seq, user_id, movie_id, rating, genre, date FROM rating_checked WHERE reason IS NULL
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause made of the given fragments."""
    return "WITH " + ",".join(ctes)


READ_DELIMITED_LINES = """
SELECT 'salary' AS feed, seq, source, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       string_split(line, ',') AS fields FROM salary_lines
UNION ALL
SELECT 'quote', seq, source, CAST(len(string_split(line, ',')) AS INTEGER),
       string_split(line, ',') FROM quote_lines
UNION ALL
SELECT 'rating', seq, source, CAST(len(string_split(line, ',')) AS INTEGER),
       string_split(line, ',') FROM rating_lines
"""

READ_SALARY_RECORDS = with_ctes(SALARY_PARSED) + " SELECT * FROM salary_records"
READ_QUOTE_RECORDS = with_ctes(QUOTE_PARSED) + " SELECT * FROM quote_records"
READ_RATING_RECORDS = with_ctes(RATING_PARSED) + " SELECT * FROM rating_records"
