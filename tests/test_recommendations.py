"""Movie recommendations: rules against brute force, and quality on held-out ratings."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from feedlines.operators import model, taste
from feedlines.plans import queries
from tests.conftest import data_dir

SCHEMA = "seq long, user_id string, movie_id string, rating long"


@pytest.mark.parametrize("job", [queries.recommend_movies, queries.recommend_movies_by_taste])
def test_recommends_good_unrated_movies(spark, job):
    folder = data_dir("sf0.01")
    records = [r for r in queries.ratings_of(spark, folder).collect() if 1 <= r.rating <= 5]
    rated, held = defaultdict(set), defaultdict(list)
    for r in records:
        if r.seq % 10:
            rated[r.user_id].add(r.movie_id)
        else:
            held[r.movie_id].append(r.rating)
    movies = set().union(*rated.values())
    got = defaultdict(list)
    for r in sorted(job(spark, folder).collect(), key=lambda r: r["rank"]):
        got[r.user_id].append(r)
    assert got.keys() == rated.keys()
    for user, rows in got.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(movies - rated[user])) + 1))
        names = {r.movie_id for r in rows}
        assert len(names) == len(rows) and names <= movies - rated[user]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    mean = sum(map(sum, held.values())) / sum(map(len, held.values()))
    chosen = [r.movie_id for rows in got.values() for r in rows]
    liked = [sum(held[m]) / len(held[m]) if held.get(m) else mean for m in chosen]
    assert sum(liked) / len(liked) > mean + 0.7


def test_few_movies_and_no_records(spark, scratch):
    made = [(1, "u", "a", 5), (2, "u", "b", 1), (3, "v", "a", 4), (10, "w", "c", 5)]
    got = model.recommend_movies(spark.createDataFrame(made, SCHEMA), f"{scratch}/some").collect()
    assert [(r.user_id, r["rank"], r.movie_id) for r in got] == [("v", 1, "b")]
    assert model.recommend_movies(spark.createDataFrame([], SCHEMA), f"{scratch}/none").count() == 0
    assert taste.recommend_by_taste(spark.createDataFrame([], SCHEMA), f"{scratch}/no taste").count() == 0
    assert model.train_and_predict(spark.createDataFrame([], SCHEMA), f"{scratch}/empty").count() == 0


def test_recommendations_come_from_the_saved_training_set(spark, scratch):
    """The feed is parsed once, to save the training set."""
    spark.createDataFrame([(1, "u", "a", 5), (2, "v", "b", 4)], SCHEMA).write.parquet(f"{scratch}/records")
    found = model.recommend_movies(spark.read.parquet(f"{scratch}/records"), f"{scratch}/model")
    assert {(r.user_id, r.movie_id) for r in found.collect()} == {("u", "b"), ("v", "a")}
    assert all("/model/" in name for name in found.inputFiles())


def test_taste_beats_the_common_order(spark, scratch):
    """Half of the users love the odd movies and the others the even ones, so the common order is useless."""
    rng = random.Random(4)
    likes = {(u, m): 5 - rng.randint(0, 1) if (u + m) % 2 else 1 + rng.randint(0, 1)
             for u in range(120) for m in range(40)}
    shown = [(u, m) for u, m in likes if rng.random() < 0.5]
    made = [(10 * i + 1, f"u{u}", f"m{m}", likes[u, m]) for i, (u, m) in enumerate(shown)]
    made += [(5000001, "new", "rare", 3), (5000011, "rare fan", "rare", 5)]
    records = spark.createDataFrame(made, SCHEMA)

    def liked(rows):
        known = [likes[int(r.user_id[1:]), int(r.movie_id[1:])] for r in rows
                 if r.user_id[1:].isdigit() and r.movie_id != "rare"]
        return sum(known) / len(known)

    got = taste.recommend_by_taste(records, f"{scratch}/taste", k=5).collect()
    common = model.recommend_movies(records, f"{scratch}/common", k=5).collect()
    assert liked(got) > 4.2 > 3.5 > liked(common)
    assert not {(r.user_id, r.movie_id) for r in got} & {(f"u{u}", f"m{m}") for u, m in shown}
    # Users without a well-known movie get the common order.
    order = [[r.movie_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == "new"]
             for rows in (got, common)]
    assert len(order[0]) == 5 and order[0] == order[1]


def test_ratings_are_shuffled_once_for_each_bias(spark):
    train = spark.createDataFrame([("u", "a", 5.0), ("u", "a", 4.0), ("v", "b", 1.0)],
                                  "user_id string, movie_id string, rating double")
    found = taste.leftovers(train, model.BiasModel(
        3.0, spark.createDataFrame([("u", 0.5), ("v", -0.5)], "user_id string, user_bias double"),
        spark.createDataFrame([("a", 0.25), ("b", -0.25)], "movie_id string, movie_bias double")))
    assert sorted(map(tuple, found.select("user_id", "movie_id", "extra").collect())) == [
        ("u", "a", 0.75), ("v", "b", -1.25)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 4  # the ratings and the biases, for users and for movies


def test_similar_movies_against_brute_force(spark):
    rng = random.Random(5)
    base = {u: rng.gauss(0, 1) for u in range(60)}
    extras = {(f"u{u}", f"m{m}"): (base[u] if m < 4 else 0) + rng.gauss(0, 0.5 + m / 9)
              for u in range(60) for m in range(8) if rng.random() < 0.8}
    want = defaultdict(list)
    for a, b in permutations(sorted({m for _, m in extras}), 2):
        both = [(x, extras[u, b]) for (u, m), x in extras.items() if m == a and (u, b) in extras]
        r = sum(x * y for x, y in both) / (sum(x * x for x, _ in both) * sum(y * y for _, y in both)) ** 0.5
        if r * len(both) ** 0.5 >= 4:
            want[a].append((-round(r, 9), b))
    want = {(a, b, -r) for a, found in want.items() for r, b in sorted(found)[:2]}
    rows = spark.createDataFrame([(*k, x) for k, x in extras.items()], "user_id string, movie_id string, extra double")
    got = {(r.movie_id, r.like_id, round(r.likeness, 9))
           for r in taste.similar_movies(rows, neighbours=2, certainty=4).collect()}
    assert got == want and len(want) >= 4
