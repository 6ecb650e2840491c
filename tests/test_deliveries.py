import pytest
from pyspark.sql import functions as F

from feedlines.plans import queries
from feedlines.plans.deliveries import RESULT_KEYS, apply_delivery, apply_new_files
from feedlines.session import join_path
from feedlines.sources.lines import FEED_TABLES, read_line_table
from tests.conftest import data_dir


def results(spark, output):
    """All stored results after the last update, by job and item."""
    last = spark.read.parquet(join_path(output, "applied")).orderBy(F.desc("number")).first()
    return by_item({job: spark.read.parquet(join_path(output, last.folder, "results", job)) for job in RESULT_KEYS})


def by_item(tables):
    found = {}
    for job, table in tables.items():
        key = RESULT_KEYS[job]
        for row in table.collect():
            for field, value in row.asDict().items():
                if field != key:
                    found[job, row[key] if key else "", field] = value
    return found


def whole(feeds):
    """The same results by the jobs themselves, over all lines."""
    return by_item({job: run(parse(feeds[feed]) if parse else feeds[feed])
                    for job, (feed, parse, run) in queries.RECORD_JOBS.items()})


def differing(before, after):
    return {k for k in before.keys() | after.keys() if k not in before or k not in after
            or before[k] != (pytest.approx(after[k], rel=1e-9) if isinstance(after[k], float) else after[k])}


def test_three_deliveries_equal_one_run(spark, scratch):
    feeds = {feed: read_line_table(spark, data_dir("odd"), table) for feed, table in FEED_TABLES.items()}
    ends = {feed: [0, *lines.selectExpr("percentile(seq, array(0.5, 0.9))").first()[0], 1 << 60]
            for feed, lines in feeds.items()}
    before = {}
    for turn in range(3):
        part = {feed: lines.where((F.col("seq") > ends[feed][turn]) & (F.col("seq") <= ends[feed][turn + 1]))
                for feed, lines in feeds.items()}
        changes = apply_delivery(part, scratch, [f"part {turn}"]).collect()
        after = results(spark, scratch)
        told = {(r.job, r.item, r.field): r for r in changes}
        assert len(told) == len(changes) and told.keys() == differing(before, after)
        for key, row in told.items():
            old, new = before.get(key), after.get(key)
            text = isinstance(new if old is None else old, str)
            assert (row.old_text, row.new_text) == ((old, new) if text else (None, None))
            assert (row.old_number, row.new_number) == ((None, None) if text else (old, new))
        before = after
    want = whole(feeds)
    assert before.keys() == want.keys() and not differing(before, want)
    # The last delivery arrives again.
    assert sorted(apply_delivery(part, scratch, ["part 2"]).collect(), key=repr) == sorted(changes, key=repr)
    assert results(spark, scratch) == before


def test_only_new_files_are_applied(spark, scratch, tmp_path):
    first = {"salary": "e1,s1,10,2020\ne1,s1,30,2021\n", "quote": "a,5,2020-01-01\n", "rating": "u,m,4,drama,2020-01-01\n"}
    inputs = {feed: str(tmp_path / feed) for feed in first}
    for feed, text in first.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "day 1.txt").write_text(text)
    apply_new_files(spark, inputs, scratch)
    assert apply_new_files(spark, inputs, scratch) is None
    (tmp_path / "quote" / "day 2.txt").write_text("a,5,2020-01-02\na,4,2020-01-03\n")
    changes = apply_new_files(spark, inputs, scratch)
    assert sorted(tuple(r) for r in changes.select("job", "field", "old_text", "new_text").collect()) == [
        ("black_day", "date", "2020-01-01", "2020-01-03"), ("black_day", "total_price", None, None),
        ("price_extreme_dates", "min_date", "2020-01-01", "2020-01-03"),
        ("stable_stocks", "status", "Estable o en crecimiento", None)]
    assert results(spark, scratch)["avg_salary_by_sector", "s1", "avg_salary"] == 20


def test_the_lines_of_a_delivery_are_parsed_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "seq long, source string, line string"
    lines = {"salary": "e,s,10,2020", "quote": "c,1.5,2020-01-01", "rating": "u,m,5,drama,2020-01-01"}
    feeds = {feed: spark.createDataFrame([(1, "a", line)], schema) for feed, line in lines.items()}
    feeds["rating"] = feeds["rating"].mapInArrow(counted, schema)
    apply_delivery(feeds, scratch, ["first"])
    assert results(spark, scratch)["user_rating_stats", "u", "n_ratings"] == 1
    assert read.value == 1
