"""Merging of streaming result tables: the same rows as without, and reads of bounded size."""

from feedlines.streaming import tables

SCHEMA = "k string, v int"


def state(spark, table):
    return {r.k: r.v for r in tables.read_upserts(spark, table, ["k"], SCHEMA).collect()}


def test_merges_keep_the_current_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    table, want = f"{scratch}/t", {}
    assert state(spark, table) == {}
    for i in range(8):
        changed = {"always": i, f"k{i % 5}": i, None: -i}
        want |= changed
        tables.upsert_batch(spark.createDataFrame(list(changed.items()), SCHEMA), i, table, ["k"])
        assert state(spark, table) == want
    read = tables.current_versions(spark, table, f"{SCHEMA}, batch int").select("batch").distinct()
    assert {r.batch for r in read.collect()} == {5, 6, 7}


def test_a_merge_cut_short_loses_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    table = f"{scratch}/t"
    batches = [spark.createDataFrame([("a", i), (f"b{i}", i)], SCHEMA) for i in range(3)]
    tables.upsert_batch(batches[0], 0, table, ["k"])
    # The job stops in the merge of batch 1: its changes are written, of the merge only one row.
    tables.upsert_batch(batches[1], 1, table)
    batches[1].limit(1).write.parquet(f"{table}_merged/batch=1")
    assert state(spark, table) == {"a": 1, "b0": 0, "b1": 1}
    tables.upsert_batch(batches[1], 1, table, ["k"])
    tables.upsert_batch(batches[2], 2, table, ["k"])
    assert state(spark, table) == {"a": 2, "b0": 0, "b1": 1, "b2": 2}
