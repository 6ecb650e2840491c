import random

import numpy as np
import pytest

from feedlines.llm import hyperminhash
from feedlines.llm.hyperminhash import band_keys, near_duplicates, registers, similar_pairs
from tests.llm.test_simhash import components
from tests.llm.texts import all_of, documents, prose, rows


def plain_set(text, length=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def linked(one, other, percent=85):
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [20, 1024])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hyperminhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    made = {r[0]: r[1] for r in rows()}
    for family, (words, copies) in enumerate([(12, 30), (40, 60), (146, 120), (900, 30)]):
        base = prose(50 + family, words).split()
        for i in range(copies):
            made[1000 * (family + 1) + i] = edited(base, rng, rng.randint(0, max(2, words // 25)))
    sets = {i: plain_set(t) for i, t in made.items()}
    links = [(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])]
    group = components(sets, links)
    got = all_of(near_duplicates(documents(spark, [(i, t, None, None, 0) for i, t in made.items()])))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(got) == len(sets) and len(links) > 500


def test_sketches_of_similar_sets_meet_and_agree():
    rng = np.random.default_rng(3)
    for size in (7, 30, 300, 5000):
        agreed = []
        for _ in range(60):
            union = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            cut = size * 15 // 200
            apart = rng.permutation(size)
            one, other = (registers(np.sort(np.delete(union, apart[part]))) for part in (
                slice(0, cut), slice(cut, 2 * cut)))
            assert (band_keys(one) == band_keys(other)).any()
            agreed.append((one == other).mean())
        assert np.mean(agreed) == pytest.approx(1 - 2 * cut / size, abs=0.03)


def test_pairs_are_judged_by_whole_sets():
    whole = np.arange(1, 101, dtype=np.uint64) << np.uint64(50)
    sets = [whole[:85], whole[:84], whole, np.sort(np.append(whole[:84], np.uint64(7)))]
    found = set(similar_pairs(sets, sets, 85))
    assert found == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
                     if linked(set(a.tolist()), set(b.tolist()))}
    assert (0, 2) in found and (1, 2) not in found


def test_odd_rows(spark):
    text = prose(8, 50)
    made = [(None, text, None, None, 0), (5, text, None, None, 0), (5, text, None, None, 0), (3, "", None, None, 0),
            (4, None, None, None, 0), (None, " ", None, None, 0), (None, "only here", None, None, 0),
            (9, "one two", None, None, 0), (8, "One  TWO", None, None, 0), (7, "one two three", None, None, 0)]
    docs = documents(spark, made).selectExpr("*", "1 AS id", "2 AS node", "3 AS key", "4 AS cluster")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(None, 46, 5, False), (5, 46, 5, True), (5, 46, 5, True), (3, 0, 3, True), (4, 0, 4, True),
                          (None, 0, None, False), (None, 1, None, False), (9, 1, 8, False), (8, 1, 8, True),
                          (7, 1, 7, True)], key=repr)
    assert near_duplicates(documents(spark, [])).count() == 0
