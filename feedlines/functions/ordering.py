"""Orderings with explicit tie rules, shared by every arg-min / arg-max job.

Spark's ``min_by`` and ``max_by`` leave ties undefined, so selections here order on structs
whose later fields break ties. Means are compared exactly through :func:`ratio_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 10**18


def _exact_quotient(multiple: Column, den: Column) -> Column:
    """``multiple / den`` for a ``multiple`` that ``den`` divides exactly, as a long."""
    return (multiple / den).cast("long")


def ratio_key(numerator: Column, denominator: Column) -> Column:
    """An exact sort key for ``numerator / denominator`` (integers, denominator > 0).

    The key is the floor of the ratio followed by 36 decimal digits of its fraction, held in
    two 18-digit longs. Two ratios whose denominators are below 10**18 are equal exactly when
    their keys are equal, and sort the same way as their keys; a double mean cannot promise
    that once counts grow past a few million.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    rem0 = F.pmod(num, den)
    whole = _exact_quotient(num - rem0, den)
    step1 = rem0 * F.lit(_SCALE).cast("decimal(38,0)")
    rem1 = F.pmod(step1, den)
    digits1 = _exact_quotient(step1 - rem1, den)
    step2 = rem1 * F.lit(_SCALE).cast("decimal(38,0)")
    digits2 = _exact_quotient(step2 - F.pmod(step2, den), den)
    return F.struct(whole.alias("whole"), digits1.alias("digits1"), digits2.alias("digits2"))


def top_rows(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank",
             partition_by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition_by`` group when given), ranked 1..k.

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each task forwards at most ``k`` rows per group: a hot group never
    reaches one task whole.
    """
    spec = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(spec)).filter(F.col(rank_col) <= k)
