import math
import re
from collections import Counter

import pytest

from feedlines.llm import lexical_search
from feedlines.llm.lexical_search import search
from tests.llm.texts import all_of, documents, prose, rows


def plain_terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_search(docs, items, k):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    total, words = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in plain_terms(text)}
        scores = []
        for (doc, counts), n in zip(held, sizes):
            m = 50 + 50 * n * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if counts[t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


QUERIES = [(1, prose(1, 30)), (2, "word TWO unknownterm"), (3, None), (4, "?!"), (5, prose(2, 60)), (5, "Àb àb"),
           (6, "日本語 é"), (7, " ".join("abcdefghij"))]


@pytest.mark.parametrize("k", [1, 3, 50])
@pytest.mark.parametrize("batch", [4, 10000])
def test_ranks_equal_brute_force(spark, k, batch):
    many = [(i, prose(i % 90, 3 + i % 40), None, None, 0) for i in range(100, 400)]
    made = [(r[0], r[1], *r[2:]) for r in rows()] + many
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = search(documents(spark, made), spark.createDataFrame(QUERIES, "item_id long, text string"), k)
        assert sorted(map(tuple, got.collect())) == plain_search([r[:2] for r in made], QUERIES, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_queries_in_several_passes(spark, monkeypatch):
    asked = spark.createDataFrame(QUERIES, "item_id long, text string")
    whole = sorted(map(tuple, search(documents(spark), asked, 5).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200)
    assert sorted(map(tuple, search(documents(spark), asked, 5).collect())) == whole != []


def test_rows_without_ids_and_empty_tables(spark):
    asked = spark.createDataFrame([(None, "word"), (1, "two")], "item_id long, text string")
    made = [(None, "word one", None, None, 0), (4, "word one", None, None, 0), (4, "word one", None, None, 0),
            (5, "other", None, None, 0), (6, "words", None, None, 0), (7, "more", None, None, 0)]
    got = all_of(search(documents(spark, made), asked).orderBy("rank"))
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(None, 1, 4), (None, 2, 4), (None, 3, None)]
    assert search(documents(spark, []), asked).count() == 0
    assert search(documents(spark, made), asked.limit(0)).count() == 0
