import random

import numpy as np
import pytest
import xxhash

from feedlines.llm import simhash
from feedlines.llm.components import connected_components
from tests.llm.texts import all_of, documents, prose, rows


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def close(prints, bits):
    return [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= bits]


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_groups_against_brute_force(spark, bits):
    made = {r[0]: r[1] for r in rows()}
    edited = prose(9, 120).split()
    for i in range(40):  # near copies with one word changed
        made[100 + i] = " ".join(edited[:3 * i] + ["new"] + edited[3 * i + 1:])
    prints = {i: plain_fingerprint(t) for i, t in made.items()}
    group = components(prints, close(prints, bits))
    got = all_of(simhash.near_duplicates(documents(spark, [(i, t, None, None, 0) for i, t in made.items()]), 3, bits))
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


@pytest.mark.parametrize("most", [1, 32])
@pytest.mark.parametrize("bits", [1, 2])
def test_links_of_crowded_fingerprints(spark, monkeypatch, most, bits):
    monkeypatch.setattr(simhash, "MOST_PAIRED", most)
    rng, prints = random.Random(bits), {}
    for seed in (0, (1 << 64) - 1, rng.getrandbits(64)):
        for _ in range(60):
            fp = seed
            for _ in range(rng.randint(0, 4)):
                fp ^= 1 << rng.randrange(64)
            if fp not in prints.values():
                prints[len(prints)] = fp
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "node long, fp long")
    links = [tuple(r) for r in simhash.close_links(nodes, bits).collect()]
    assert components(prints, links) == components(prints, close(prints, bits))


def test_close_words_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 500)
    near = words ^ (1 << rng.integers(0, 23, 500)) ^ (1 << rng.integers(0, 23, 500))
    for a, b in zip(simhash.codeword_keys(words), simhash.codeword_keys(near)):
        assert set(a[a >= 0]) & set(b[b >= 0])
        assert 1 <= (a >= 0).sum() <= 6


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_repeated_rows_nulls_and_empty_tables(spark):
    got = simhash.near_duplicates(documents(spark), 3, 2)
    assert got.count() == len(rows())
    assert simhash.near_duplicates(documents(spark, []), 3, 2).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark), 3, 3)
