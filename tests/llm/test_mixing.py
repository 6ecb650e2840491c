import random
from itertools import product

import pytest

from feedlines.llm import mixing
from tests.llm.texts import all_of, documents, prose, rows


def test_quotas_fill_up_and_share_the_rest():
    assert mixing.quotas(100, [50, 50], [1, 3]) == [25, 75]
    assert mixing.quotas(110, [10, 50, 50], [8, 1, 2]) == pytest.approx([30, 80 / 3, 160 / 3])
    assert mixing.quotas(0, [0, 0], [1, 2]) == [0, 0]
    assert mixing.quotas(0, [], []) == []


def test_flow_is_as_large_and_cheap_as_any():
    for seed in range(40):
        rng = random.Random(seed)
        members = [sorted(rng.sample(range(3), rng.randint(1, 3))) for _ in range(3)]
        sizes, need = [rng.randint(0, 2) for _ in members], [rng.randint(0, 3) for _ in range(3)]

        def fits(given):
            for subset in product([0, 1], repeat=3):  # Hall's condition for what the groups give
                inside = sum(g for g, m in zip(given, members) if all(subset[s] for s in m))
                if inside > sum(n for n, chosen in zip(need, subset) if chosen):
                    return False
            return True

        def cost(given):
            return sum(max(0, g - size) + max(0, g - 2 * size) for g, size in zip(given, sizes))

        options = [g for g in product(*(range(3 * size + 1) for size in sizes)) if fits(g)]
        most = max(map(sum, options))
        given = mixing.cheapest_flow(members, sizes, need)
        assert fits(given) and sum(given) == most
        assert cost(given) == min(cost(g) for g in options if sum(g) == most)


@pytest.mark.parametrize("seed", [0, 5])
def test_sources_come_near_their_targets(spark, seed):
    made = [(i, prose(i, i % 40), None, ("a", "b", "b", None, "c")[i % 5], 0) for i in range(600)]
    got = all_of(mixing.mix_sources(documents(spark, made), mixing.cycled_weights, seed=seed))
    assert len(got) == 600
    targets = []
    for source in ("a", "b", "c", None):
        own = [r for r in got if made[r["doc_id"]][3] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
        assert all(r["taken"] == r["size"] * r["uses"] and 0 <= r["uses"] <= 3 for r in own)
        targets.append(own[0]["target"])
    assert sum(targets) == pytest.approx(sum(r["size"] for r in got))


def test_odd_rows_and_several_sources(spark):
    docs = documents(spark)
    got = all_of(mixing.mix_sources(docs, mixing.cycled_weights))
    assert len(got) == len(rows())
    assert mixing.mix_sources(documents(spark, []), mixing.cycled_weights).count() == 0
    many = spark.createDataFrame([(1, "a b", ["x", "y"]), (2, "a b c", ["y", "x", "x"]), (3, "a", []),
                                  (4, "a", None)], "doc_id long, text string, source array<string>")
    got = {r["doc_id"]: r for r in all_of(mixing.mix_sources(many, mixing.cycled_weights))}
    assert got[1]["source_size"] == got[2]["source_size"] == 10 and got[3]["source_size"] == 2
