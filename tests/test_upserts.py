"""Upsert tables: the latest batch wins per key, replays overwrite their own batch only."""

import os

from feedlines.streaming.tables import read_upserts, upsert_batch

SCHEMA = "company string, ok boolean, last_price double"


def test_latest_batch_wins_per_key(spark, scratch):
    table = os.path.join(scratch, "trend")
    first = spark.createDataFrame([("a", True, 1.0), ("b", True, 2.0), (None, True, 0.5)],
                                  SCHEMA)
    second = spark.createDataFrame([("a", False, 0.5), (None, False, 0.1)], SCHEMA)
    upsert_batch(first, 0, table)
    upsert_batch(second, 1, table)
    # A replay of batch 1 with the same rows leaves the table as it was.
    upsert_batch(second, 1, table)
    got = read_upserts(spark, table, ["company"])
    assert got.columns == ["company", "ok", "last_price"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [("a", False, 0.5), ("b", True, 2.0), (None, False, 0.1)], key=str)


def test_missing_table_reads_empty(spark, scratch):
    got = read_upserts(spark, os.path.join(scratch, "never-written"), ["company"], SCHEMA)
    assert got.count() == 0 and got.columns == ["company", "ok", "last_price"]
