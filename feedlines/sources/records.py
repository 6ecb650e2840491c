"""Typed records parsed from the salary, quote and rating feeds, and the lines set aside.

Each parser adds ``reason`` to every line: NULL for a record, otherwise the first rule the line
breaks, in this order:

- ``blank``: the line is empty (or NULL);
- ``too_few_fields``: fewer than 3 fields (5 for ratings);
- ``bad_number``: the salary, price or rating field breaks its number grammar;
- ``bad_date``: the quote date or the rating's last field is not a yyyy-mm-dd calendar date.

Fields are compared and kept exactly as written: no trimming, case folding or re-encoding.

Fields are cut out with ``substring_index`` (a byte search) rather than by splitting the line
into an array: the optimizer copies field expressions into the record filter, and a copied
split would run the line through a regular expression once per copy.

The record tables are built from a single validity predicate (enough fields, a number, a
date) followed by unguarded field cuts. The reasons are only worked out for the lines set
aside, so the common path evaluates each rule once per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlines.functions.rules import decimal_value, integer_value, is_calendar_date
from feedlines.session import join_path

SALARY_COLUMNS = ["seq", "employee_id", "sector", "salary", "year"]
QUOTE_COLUMNS = ["seq", "company", "price", "date"]
RATING_COLUMNS = ["seq", "user_id", "movie_id", "rating", "genre", "date"]
REJECT_COLUMNS = ["seq", "source", "line", "reason"]

def has_fields(line: Column, n: int) -> Column:
    """True when the line has at least ``n`` fields, i.e. at least ``n - 1`` commas.

    ``substring_index`` stops at the (n-1)-th comma and returns the whole line when there are
    fewer, so comparing byte lengths answers without counting every comma.
    """
    if n <= 1:
        return F.lit(True)
    return F.octet_length(F.substring_index(line, ",", n - 1)) < F.octet_length(line)


def field(line: Column, n: int) -> Column:
    """Field ``n`` (1-based) of the line; from the end when ``n`` is negative.

    The caller must know the line has at least ``abs(n)`` fields.
    """
    if n == 1:
        return F.substring_index(line, ",", 1)
    if n == -1:
        return F.substring_index(line, ",", -1)
    if n > 1:
        return F.substring_index(F.substring_index(line, ",", n), ",", -1)
    return F.substring_index(F.substring_index(line, ",", n), ",", 1)


def _field_if(line: Column, n: int, min_fields: int) -> Column:
    return F.when(has_fields(line, min_fields), field(line, n))


def _line() -> Column:
    return F.col("line")


def _reason(min_fields: int, number: Column, date_ok: Column | None) -> Column:
    line = _line()
    rule = (
        F.when(line.isNull() | (line == ""), F.lit("blank"))
        .when(~has_fields(line, min_fields), F.lit("too_few_fields"))
        .when(number.isNull(), F.lit("bad_number"))
    )
    if date_ok is not None:
        rule = rule.when(~date_ok, F.lit("bad_date"))
    return rule


def parse_salary_lines(lines: DataFrame) -> DataFrame:
    """Salary lines with ``reason`` and the typed fields (valid where ``reason`` is NULL).

    employee_id = field 1, sector = field 2, salary = field 3 as an integer, year = field 4
    as text (NULL when the line has three fields). Later fields are ignored.
    """
    line = _line()
    salary = integer_value(_field_if(line, 3, 3))
    return lines.select(
        "seq", "source", "line",
        _reason(3, salary, None).alias("reason"),
        field(line, 1).alias("employee_id"),
        _field_if(line, 2, 2).alias("sector"),
        salary.alias("salary"),
        _field_if(line, 4, 4).alias("year"),
    )


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Quote lines with ``reason`` and company, price (double) and date (yyyy-mm-dd text)."""
    line = _line()
    price = decimal_value(_field_if(line, 2, 2))
    date = _field_if(line, 3, 3)
    return lines.select(
        "seq", "source", "line",
        _reason(3, price, is_calendar_date(date)).alias("reason"),
        field(line, 1).alias("company"),
        price.alias("price"),
        date.alias("date"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with ``reason`` and the typed fields.

    user_id = field 1, movie_id = field 2, rating = field 3 as an integer (never range
    checked), genre = the second-to-last field and date = the last field, so an extra title
    field in the middle is skipped.
    """
    line = _line()
    rating = integer_value(_field_if(line, 3, 3))
    date = field(line, -1)
    return lines.select(
        "seq", "source", "line",
        _reason(5, rating, is_calendar_date(date)).alias("reason"),
        field(line, 1).alias("user_id"),
        _field_if(line, 2, 2).alias("movie_id"),
        rating.alias("rating"),
        _field_if(line, -2, 2).alias("genre"),
        date.alias("date"),
    )


def _salary_valid(line: Column) -> Column:
    return has_fields(line, 3) & integer_value(field(line, 3)).isNotNull()


def _quote_valid(line: Column) -> Column:
    return (has_fields(line, 3) & decimal_value(field(line, 2)).isNotNull()
            & is_calendar_date(field(line, 3)))


def _rating_valid(line: Column) -> Column:
    return (has_fields(line, 5) & integer_value(field(line, 3)).isNotNull()
            & is_calendar_date(field(line, -1)))


def salary_records(lines: DataFrame) -> DataFrame:
    """Typed salary records: seq, employee_id, sector, salary, year.

    The same rows as the records of :func:`parse_salary_lines`, built by one filter.
    """
    line = _line()
    return lines.filter(_salary_valid(line)).select(
        "seq",
        field(line, 1).alias("employee_id"),
        field(line, 2).alias("sector"),
        integer_value(field(line, 3)).alias("salary"),
        _field_if(line, 4, 4).alias("year"),
    )


def quote_records(lines: DataFrame) -> DataFrame:
    """Typed quote records: seq, company, price, date.

    The same rows as the records of :func:`parse_quote_lines`, built by one filter.
    """
    line = _line()
    return lines.filter(_quote_valid(line)).select(
        "seq",
        field(line, 1).alias("company"),
        decimal_value(field(line, 2)).alias("price"),
        field(line, 3).alias("date"),
    )


def rating_records(lines: DataFrame) -> DataFrame:
    """Typed rating records: seq, user_id, movie_id, rating, genre, date.

    The same rows as the records of :func:`parse_rating_lines`, built by one filter.
    """
    line = _line()
    return lines.filter(_rating_valid(line)).select(
        "seq",
        field(line, 1).alias("user_id"),
        field(line, 2).alias("movie_id"),
        integer_value(field(line, 3)).alias("rating"),
        field(line, -2).alias("genre"),
        field(line, -1).alias("date"),
    )


PARSERS = {
    "salary": parse_salary_lines,
    "quote": parse_quote_lines,
    "rating": parse_rating_lines,
}

VALIDITY = {"salary": _salary_valid, "quote": _quote_valid, "rating": _rating_valid}


def rejected_lines(feed: str, lines: DataFrame) -> DataFrame:
    """The lines of ``feed`` that are not records, with seq, source, line and reason.

    The cheap validity predicate drops the records first; the reason is then worked out only
    for the few lines that remain.
    """
    is_record = F.coalesce(VALIDITY[feed](_line()), F.lit(False))
    parsed = PARSERS[feed](lines.filter(~is_record))
    return parsed.select(*REJECT_COLUMNS)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` lacks, and return the whole table."""
    spark = rows.sparkSession
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        rows = rows.join(stored.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_feed_records(feeds: dict[str, DataFrame], output: str) -> DataFrame:
    """Store every line of the feeds once, as a record or as a rejected line, and count both.

    Records go to ``<output>/<feed>_records`` (with seq and source) and rejected lines of all feeds
    to ``<output>/rejected_lines``. Lines that are stored already are left as they are, so a run
    can be repeated. Returns a row per feed and source: n_lines, n_records and n_rejected.
    """
    counted, refused = [], []
    for feed, lines in feeds.items():
        parsed = PARSERS[feed](lines)
        name = F.lit(feed).alias("feed")
        records = append_new(parsed.filter(F.col("reason").isNull()).drop("line", "reason"),
                              join_path(output, f"{feed}_records"), ["seq"])
        refused.append(rejected_lines(feed, lines).select(name, *REJECT_COLUMNS))
        counted += [lines.select(name, "source", F.lit("n_lines").alias("kind")),
                    records.select(name, "source", F.lit("n_records").alias("kind"))]
    stored = append_new(reduce(DataFrame.unionByName, refused), join_path(output, "rejected_lines"),
                         ["feed", "seq"])
    counted.append(stored.select("feed", "source", F.lit("n_rejected").alias("kind")))
    return reduce(DataFrame.unionByName, counted).groupBy("feed", "source").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("n_lines", "n_records", "n_rejected")))
