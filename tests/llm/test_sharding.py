from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedlines.llm.queries import sharded_documents
from feedlines.llm.sharding import shuffle_into_shards, write_shards
from tests.conftest import data_dir
from tests.llm.texts import all_of, documents, rows


def test_all_rows_in_gapless_slots(spark):
    docs = documents(spark).withColumn("slot", F.lit("clash"))
    got = all_of(shuffle_into_shards(docs, 3, bucket_bytes=2000))
    kept = Counter(tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in got)
    assert kept == Counter(rows())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_into_shards(documents(spark, []), 3).count() == 0


def test_reruns_agree_and_seeds_differ(spark):
    docs = documents(spark, [(i, str(i), None, None, 0) for i in range(500)])

    def places(frame, seed):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in all_of(shuffle_into_shards(frame, 4, seed, bucket_bytes=900))}

    assert places(docs, 1) == places(docs.repartition(7), 1) != places(docs, 2)
    order = [i for i, _ in sorted(places(docs, 1).items(), key=lambda p: p[1])]
    assert 0.4 < sum(a < b for a, b in zip(order, order[1:])) / 499 < 0.6


def test_one_more_shard_only_takes(spark):
    got = sharded_documents(spark, data_dir("sf0.01")).collect()
    assert {r.shard for r in got} == set(range(24))
    assert all(r.grown_shard in (r.shard, 24) for r in got)
    assert 10 < sum(r.grown_shard == 24 for r in got) < 90


def test_written_shards(spark, scratch):
    sharded = shuffle_into_shards(documents(spark), 3)
    write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows())
