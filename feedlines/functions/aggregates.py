"""Aggregate expressions with exact semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_BITS = 22


def exact_sum(col: str | Column) -> Column:
    """Sum of a 64-bit integer column as an exact decimal, which no group can overflow.

    The numbers are cut into three parts of at most 22 bits. Each part adds up safely in 64 bits
    for about 2 * 10**12 rows, and only the three totals become decimals.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("long")
    mask = F.lit((1 << PART_BITS) - 1).cast("long")
    parts = [c.bitwiseAND(mask), F.shiftright(c, PART_BITS).bitwiseAND(mask),
             F.shiftright(c, 2 * PART_BITS)]
    low, middle, high = (F.sum(part).cast("decimal(20,0)") for part in parts)
    unit = F.lit(1 << PART_BITS).cast("decimal(7,0)")
    return (low + unit * (middle + unit * high)).cast("decimal(38,0)")


def mean(col: str | Column) -> Column:
    """Mean of an integer column: the exact sum divided by the count.

    Spark's ``avg`` adds integers as doubles, which stops being exact past 2**53. Here the only
    rounding is the final division. NULL for a group without values.
    """
    return F.try_divide(exact_sum(col).cast("double"), F.count(col))


def price_sums(col: str | Column) -> dict[str, Column]:
    """Sums over a double column that give its exact total by :func:`price_total`.

    They can be stored and added up with those of other rows first.
    """
    c = F.col(col) if isinstance(col, str) else col
    fits = F.abs(c) < 1e20
    # Below 10**15 parts, a double that gives the number back has no shorter text.
    parts = F.rint(c * 1e8)
    plain = (F.abs(c) < 1e7) & (parts / 1e8 == c)
    number = F.when(fits & ~plain, c).cast("decimal(38,18)")
    fraction = (number % F.lit(1).cast("decimal(1,0)")).cast("decimal(18,18)")
    return {
        "plain": F.coalesce(exact_sum(F.when(plain, parts)), F.lit(0).cast("decimal(38,0)")),
        "whole": F.coalesce(F.sum((number - fraction).cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)")),
        "fraction": F.coalesce(F.sum(fraction), F.lit(0).cast("decimal(28,18)")),
        "unfit": F.count_if(~fits),
        "rough": F.sum(c),
    }


def price_total(sums: dict[str, Column]) -> Column:
    """The total that belongs to ``price_sums``, as in :func:`exact_price_total`."""
    unit = F.lit(10**8).cast("decimal(9,0)")
    plain_rest = sums["plain"] % unit
    plain_whole = ((sums["plain"] - plain_rest).cast("decimal(38,0)") / unit).cast("decimal(29,0)")
    fractions = F.round(sums["fraction"], 8).cast("decimal(19,8)") + (
        plain_rest.cast("decimal(9,0)") * F.lit("0.00000001").cast("decimal(8,8)")).cast("decimal(9,8)")
    # 29 whole digits, a carry and the decimals fill Spark's 38; with more, the scale would shrink.
    total = (sums["whole"] + plain_whole).try_cast("decimal(29,0)") + fractions.cast("decimal(20,8)")
    total = F.when((sums["unfit"] == 0) & sums["rough"].isNotNull(), total)
    return F.struct(F.coalesce(total.cast("double"), sums["rough"]).alias("value"), total.alias("exact"))


def exact_price_total(col: str | Column) -> Column:
    """Sum of a double column, added exactly, then rounded to 8 decimals: a struct that sorts.

    Each double stands for its shortest decimal text (0.1 stays 0.1), so the result doesn't depend on
    how rows are partitioned. Numbers below 10**7 with up to 8 decimals, as most prices are, add up
    as whole hundred-millionths. For others, whole and fractional parts are added separately as
    decimals, and fractions are kept to 18 places. Where a number of 10**20 or more, or an infinite
    one, takes part, or the total has over 29 whole digits, ``exact`` is null and ``value`` is the
    ordinary double sum.
    """
    return price_total(price_sums(col))
