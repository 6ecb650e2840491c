"""User-written mappers, reducers and multi-step jobs on DataFrames.

These are the extension points for logic the built-in jobs do not cover, in the shape of
classic MapReduce code:

- :func:`flat_map_rows`: a *mapper*, a Python generator called once per input row that
  yields zero or more output rows;
- :func:`reduce_groups`: a *reducer*, a Python generator called once per key with an
  iterator over that key's rows in a given order, yielding zero or more rows;
- :func:`chain`: several steps, each consuming the previous step's output;
- :func:`reduce_stream`: a function over a stream, with a state for each key that expires.

Rows reach user code as dicts of plain Python values: integers stay integers and missing
values are None. Mappers run inside ``mapInArrow``, batch by batch. Reducers run after a shuffle by key
and a sort by key and order: each task walks its sorted rows and feeds every group to the
reducer as a lazy iterator, so a group is never held in memory at once, however large it is
(Spark's sort spills to disk). Prefer built-in aggregations when the logic allows; these are
the slow path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import reduce
from itertools import batched, chain as chained, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

_OUT_ROWS = 10_000  # output rows per Arrow batch handed back to Spark


def _arrow_schema(schema: str | StructType, df: DataFrame) -> pa.Schema:
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    return to_arrow_schema(schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _OUT_ROWS):
            yield from batch.slice(start, _OUT_ROWS).to_pylist()


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``_OUT_ROWS`` rows."""
    for part in batched(rows, _OUT_ROWS):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*part), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
                  schema: str | StructType) -> DataFrame:
    """Apply the mapper ``fn(row_dict)`` to every row; each yielded tuple becomes a row of
    ``schema``."""
    out = _arrow_schema(schema, df)
    return df.mapInArrow(
        lambda batches: _batches(chained.from_iterable(map(fn, _rows(batches))), out), schema)


def _grouped(fn: Callable, keys: list[str], out: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda r: tuple(r[k] for k in keys))
        return _batches(chained.from_iterable(fn(key, group) for key, group in groups), out)

    return run


def reduce_groups(df: DataFrame, keys: Sequence[str],
                  fn: Callable[[tuple, Iterator[dict]], Iterable[tuple]],
                  schema: str | StructType, order_by: Sequence = (),
                  combiner: Callable[[tuple, Iterator[dict]], Iterable[tuple]] | None = None
                  ) -> DataFrame:
    """Call the reducer ``fn(key, rows)`` once per distinct ``keys`` value.

    ``rows`` iterates over the group's rows (as dicts) in ``order_by`` order; it is lazy, so
    the reducer may stop early and never needs the whole group in memory. Each yielded tuple
    becomes a row of ``schema``.

    A ``combiner`` (same signature, yielding rows of the input's own schema) runs on each
    task's rows before the shuffle, as a Hadoop combiner does: for associative reductions a
    key then crosses the network once per task instead of once per row, which also takes
    the weight off a hot key's reducer.
    """
    keys = list(keys)
    if combiner is not None:
        df = df.sortWithinPartitions(*keys).mapInArrow(
            _grouped(combiner, keys, _arrow_schema(df.schema, df)), df.schema)
    prepared = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return prepared.mapInArrow(_grouped(fn, keys, _arrow_schema(schema, df)), schema)


def chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``steps`` in order, each on the previous step's output (one lazy plan)."""
    return reduce(lambda current, step: current.transform(step), steps, df)


def map_step(fn: Callable[[dict], Iterable[tuple]], schema: str) -> Callable:
    """A mapper as a step for :func:`chain`."""
    return lambda df: flat_map_rows(df, fn, schema)


def reduce_step(keys: Sequence[str], fn: Callable, schema: str, order_by: Sequence = (),
                combiner: Callable | None = None) -> Callable:
    """A reducer as a step for :func:`chain`."""
    return lambda df: reduce_groups(df, keys, fn, schema, order_by, combiner)


def reduce_stream(stream: DataFrame, keys: Sequence[str], step: Callable[[tuple, dict, tuple | None], tuple],
                  on_expiry: Callable[[tuple, tuple], Iterable[tuple]], schema: str, state_schema: str,
                  time_column: str, expires_after: timedelta, lateness: timedelta,
                  order_by: str | None = None) -> DataFrame:
    """Run user code over a stream, with a state of its own for each key that expires.

    ``step(key, row, state)`` is called for every row and returns the key's next state, a tuple of
    ``state_schema`` (None to forget the key), and a list of output rows of ``schema``. ``state`` is
    None for a new key. Once a key's rows stop for longer than ``expires_after``, its state is taken
    away and ``on_expiry(key, state)`` yields the last rows from it.

    Time is that of ``time_column``, never the clock, so the result doesn't depend on batch sizes,
    stops or restarts. For that, rows must arrive in order of ``order_by`` (by default the time), and
    none may be later than ``lateness`` behind the newest row. Rows without a time are left out. One key's
    rows of one micro-batch are held in memory at once.
    """
    wait = expires_after // timedelta(microseconds=1)
    order = order_by or time_column

    def run(key: tuple, parts: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        state, last = (held.get[:-1], held.get[-1]) if held.exists else (None, None)
        if held.hasTimedOut:
            found += on_expiry(key, state)
            state = None
        else:
            rows = chained.from_iterable(zip(part["_order"], part["_time"], part["_row"]) for part in parts)
            for _, time, row in sorted(rows, key=itemgetter(0)):
                if state is not None and time - last > wait:
                    found += on_expiry(key, state)
                    state = None
                last = time if state is None else max(last, time)
                state, more = step(key, dict(row) if isinstance(row, dict) else row.asDict(), state)
                found += more
        if state is None:
            held.remove()
        else:
            held.update((*state, last))
            held.setTimeoutTimestamp(max((last + wait) // 1000 + 1, held.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(found, columns=names, dtype=object)

    names = stream.sparkSession.createDataFrame([], schema).columns
    timed = stream.where(F.col(time_column).isNotNull()).withWatermark(
        time_column, f"{lateness // timedelta(milliseconds=1)} milliseconds")
    packed = timed.select(*keys, F.col(time_column).alias("_clock"), F.unix_micros(time_column).alias("_time"),
                          F.col(order).alias("_order"), F.struct(*stream.columns).alias("_row"))
    return packed.groupBy(*keys).applyInPandasWithState(
        run, schema, f"{state_schema}, _last bigint", "append", GroupStateTimeout.EventTimeTimeout)
