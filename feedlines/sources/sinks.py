"""Writing results: key/value text lines and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_of(parts: str | Column | Sequence[str | Column]) -> Column:
    """JSON text of a column, or of a JSON array built from several columns (nested lists
    become nested arrays). Leaves go through ``variant`` so that arrays may mix types."""
    if isinstance(parts, (list, tuple)):
        return F.to_json(_array(parts))
    return F.to_json(_leaf(parts))


def _leaf(part: str | Column) -> Column:
    c = F.col(part) if isinstance(part, str) else part
    return c.cast("variant")


def _array(parts: Sequence) -> Column:
    return F.array(*[_array(p) if isinstance(p, (list, tuple)) else _leaf(p) for p in parts])


def key_value_lines(df: DataFrame, key, value) -> DataFrame:
    """One text line per row: JSON of ``key``, a tab, JSON of ``value`` (column ``line``)."""
    return df.select(F.concat_ws("\t", json_of(key), json_of(value)).alias("line"))


def write_key_value(df: DataFrame, path: str, key, value, mode: str = "overwrite") -> None:
    """Write ``df`` as tab-separated JSON key/value text lines under ``path``."""
    key_value_lines(df, key, value).write.mode(mode).option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table under ``path``."""
    df.write.mode(mode).parquet(path)
