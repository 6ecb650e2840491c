"""The mapper/reducer API, key/value output, copying and walking trees on small inputs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from feedlines.operators import custom, stocks, text
from feedlines.operators.custom import flat_map_rows, reduce_groups
from feedlines.operators.files import list_files_recursive
from feedlines.plans import custom_jobs
from feedlines.plans import queries as q
from feedlines.sources.catalog import _list_remote, walk_trees
from feedlines.sources.copy import copy_dataset
from feedlines.sources.lines import read_text_lines
from feedlines.sources.records import quote_records
from tests.conftest import data_dir


def test_row_mapper_reproduces_word_count(spark):
    folder = data_dir("sf0.01")
    mapped = custom_jobs.custom_row_mapper(spark, folder)
    counted = {r.key: r.n for r in mapped.groupBy("key").agg(F.sum("value").alias("n")).collect()}
    assert counted == {r.word: r.n for r in q.word_count(spark, folder).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_group_reducer_reproduces_stable_stocks(spark, scale):
    folder = data_dir(scale)
    want = sorted(map(tuple, q.stable_stocks(spark, folder).collect()))
    for block_rows in (1 << 20, 1000):
        got = custom_jobs.custom_group_reducer(spark, folder, block_rows)
        assert sorted(map(tuple, got.collect())) == want


def test_chained_steps_reproduce_busiest_day(spark):
    folder = data_dir("sf0.01")
    got = [tuple(r) for r in custom_jobs.chained_job_steps(spark, folder).collect()]
    assert got == [tuple(r) for r in q.busiest_day(spark, folder).collect()]


def test_reducer_sees_rows_in_order_and_may_yield_nothing(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2), ("c", 5)],
                               "k string, v long").repartition(3)

    def firsts(key, rows):
        values = [r["v"] for r in rows]
        if key[0] != "c":
            yield key[0], ",".join(map(str, values))

    out = custom.reduce_groups(df, ["k"], firsts, "k string, vs string", order_by=["v"])
    assert sorted(map(tuple, out.collect())) == [("a", "1,2,3"), ("b", "2")]


def test_key_value_lines(spark, scratch):
    folder = data_dir("sf0.01")
    lines = q.user_rating_stats_key_value(spark, folder, os.path.join(scratch, "kv"))
    stats = {r.user_id: (r.n_ratings, r.avg_rating) for r in q.user_rating_stats(spark, folder)
             .collect()}
    seen = {}
    for row in lines.collect():
        key, value = row.line.split("\t")
        seen[json.loads(key)] = json.loads(value)
    assert seen.keys() == stats.keys()
    for user, (n, mean) in stats.items():
        assert seen[user][0] == n and seen[user][1] == pytest.approx(mean, rel=1e-12)


def test_text_round_trip_and_copy(spark, scratch):
    # Made-up lines with blanks, repeats and a carriage return inside a record.
    src = os.path.join(scratch, "src", "nested", "deeper")
    os.makedirs(src)
    texts = ["a,b", "", "a,b", " x\ry ", "last"]
    with open(os.path.join(src, "part-0.txt"), "w", newline="") as handle:
        handle.write("\n".join(texts[:3]) + "\n")
    with open(os.path.join(scratch, "src", "part-1.txt"), "w", newline="") as handle:
        handle.write("\n".join(texts[3:]))
    copied = copy_dataset(spark, os.path.join(scratch, "src"), os.path.join(scratch, "dst"))
    assert sorted(r.line for r in copied.collect()) == sorted(texts)
    numbered = read_text_lines(spark, os.path.join(scratch, "src"))
    assert [r.line for r in sorted(numbered.collect(), key=lambda r: r.seq)] == texts


def test_walk_lists_hidden_empty_and_nested_files(spark, scratch):
    tree = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(tree, "sub"))
    for name, size in [("a.txt", 3), ("b c+d%.txt", 1), ("empty.txt", 0), (".hid", 2),
                       ("_meta", 1), ("sub/deep.txt", 4), ("sub/a.txt", 5)]:
        with open(os.path.join(tree, name), "wb") as handle:
            handle.write(b"x" * size)
    os.symlink(os.path.join(tree, "sub"), os.path.join(tree, "link"))
    catalog = walk_trees(spark, [tree], os.path.join(scratch, "catalog"))
    got = sorted((r.path[len(tree):], r.kind, r.depth, r.size_bytes) for r in catalog.collect())
    assert got == sorted([
        ("/a.txt", "file", 1, 3), ("/b c+d%.txt", "file", 1, 1), ("/empty.txt", "file", 1, 0),
        ("/.hid", "file", 1, 2), ("/_meta", "file", 1, 1), ("/sub", "dir", 1, None),
        ("/sub/deep.txt", "file", 2, 4), ("/sub/a.txt", "file", 2, 5)])


def test_line_order_survives_many_splits(spark, scratch):
    # Made-up lines of uneven length, so that split boundaries fall inside lines.
    texts = [("x" * (i % 37)) + f",{i}" for i in range(400)] + ["", "tail"]
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as handle:
        handle.write("\n".join(texts[:250]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", newline="") as handle:
        handle.write("\n".join(texts[250:]))
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "512")
        numbered = read_text_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 10
        rows = [r.line for r in sorted(numbered.collect(), key=lambda r: r.seq)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows == texts


def test_other_core_counts_lose_no_lines(spark, scratch):
    # Made-up quotes of one company that never fall.
    with open(os.path.join(scratch, "quotes.txt"), "w") as handle:
        handle.writelines(f"ACME,{i},2020-01-01\n" for i in range(1, 200_001))
    lines = read_text_lines(spark, os.path.join(scratch, "quotes.txt"))
    stable = stocks.stable_stocks(quote_records(lines))
    key = "spark.sql.leafNodeDefaultParallelism"
    try:
        for cores in (2, 12):
            spark.conf.set(key, cores)
            assert lines.groupBy().agg(F.count("*")).first()[0] == 200_000
            assert [r.company for r in stable.collect()] == ["ACME"]
    finally:
        spark.conf.unset(key)


def test_word_count_reads_text_once(spark, scratch, capsys):
    with open(os.path.join(scratch, "a.txt"), "w") as handle:
        handle.write("a b a\n")
    text.word_count(read_text_lines(spark, os.path.join(scratch, "a.txt"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and "Join" not in plan


def test_user_code_gets_integers_and_none(spark):
    rows = spark.createDataFrame([(1, 9007199254740993), (1, None)], "k long, v long")
    seen = flat_map_rows(rows, lambda r: [(repr(r["v"]), r["v"])], "text string, v long")
    assert sorted(map(tuple, seen.collect()), key=str) == [("9007199254740993", 9007199254740993), ("None", None)]
    grouped = reduce_groups(rows, ["k"], lambda key, group: [(repr(sorted(map(str, (r["v"] for r in group)))),)],
                            "text string")
    assert [r.text for r in grouped.collect()] == ["['9007199254740993', 'None']"]


def test_second_walk_and_names_with_percent_signs(spark, scratch):
    first, second = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    os.makedirs(os.path.join(first, "a", "b", "c"))
    os.makedirs(os.path.join(second, "with space"))
    os.makedirs(os.path.join(second, "x%20y"))
    for folder in ("with space", "x%20y"):
        with open(os.path.join(second, folder, "f.txt"), "w") as handle:
            handle.write("x")
    walk_trees(spark, [first], os.path.join(scratch, "catalog"))
    catalog = walk_trees(spark, [second], os.path.join(scratch, "catalog"))
    files = list_files_recursive(catalog).collect()
    assert sorted(r.path[len(second):] for r in files) == ["/with space/f.txt", "/x%20y/f.txt"]
    assert all(r.modified_at is not None for r in files) and catalog.count() == 4
    for folder in ("with space", "x%20y"):  # as on a remote store
        assert [e[:3] for e in _list_remote(f"file://{second}/{folder}")] == [("f.txt", "file", 1)]
