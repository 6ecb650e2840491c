from collections import Counter

import pytest

from feedlines.llm import repeats
from tests.llm.texts import all_of, documents, prose, rows, stored


def plain_rest(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        yield len(d), list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(d, gone) if not g)


def check(spark, given, length):
    want = sorted((r[0], *rest) for r, rest in zip(given, plain_rest([r[1] for r in given], length)))
    got = sorted((r["doc_id"], r["n_bytes"], [(s["start"], s["end"]) for s in r["removed"]], bytes(r["kept"]))
                 for r in all_of(repeats.remove_repeats(documents(spark, given), length)))
    assert got == want


@pytest.mark.parametrize("piece", [50, 1 << 20])
def test_rest_against_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    given = rows()
    for i in range(30):  # one passage in many surroundings, cut at different places
        given.append((100 + i, prose(50 + i, 9) + prose(8, 80)[i:300 - 2 * i] + prose(90 + i % 7, 30), "en", "s", 0))
    check(spark, given, 60)


def test_stored_documents(spark):
    docs = stored(spark, "odd")
    check(spark, [(r.doc_id, r.text, None, None, 0) for r in docs.collect()], 200)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_texts_are_hashed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(1, "ab" * 300), (2, "c" * 300), (3, None)], "doc_id long, text string")
    found = repeats.remove_repeats(docs.mapInArrow(count, docs.schema))
    assert read.value == 3  # repeated passages are known by now
    assert found.count() == 3
