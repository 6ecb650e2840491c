"""Grammars that decide whether a text field is a number or a calendar date.

The feeds are split by position and never trimmed, so every rule here works on the raw field
text. All rules are JVM-side regular expressions followed by a ``try_cast``; a field that does
not satisfy its grammar becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace accepted around numbers: space, tab, line feed, carriage return, form feed
# and vertical tab.
BLANK = r"[ \t\n\r\f\x0B]"

# An integer: optional blanks, optional sign, ASCII digits, optional blanks.
INTEGER_PATTERN = rf"^{BLANK}*([+-]?[0-9]+){BLANK}*\z"

# A decimal number: optional blanks, optional sign, digits with an optional point and fraction
# (at least one digit in all), an optional exponent, optional blanks. NaN and inf are excluded.
DECIMAL_PATTERN = (
    rf"^{BLANK}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){BLANK}*\z"
)

# A date written yyyy-mm-dd; the calendar check is done by the cast.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def integer_value(field: Column) -> Column:
    """The field as a bigint when it is an integer within 64-bit range, else NULL.

    A field that breaks the grammar extracts as '', which casts to NULL.
    """
    return F.regexp_extract(field, INTEGER_PATTERN, 1).try_cast("bigint")


def decimal_value(field: Column) -> Column:
    """The field as a double when it is a decimal number, else NULL."""
    return F.regexp_extract(field, DECIMAL_PATTERN, 1).try_cast("double")


def is_calendar_date(field: Column) -> Column:
    """True when the field is exactly yyyy-mm-dd and names a real day (false for NULL)."""
    return F.coalesce(
        field.rlike(DATE_PATTERN) & field.try_cast("date").isNotNull(), F.lit(False)
    )
