import os
import random

import numpy as np
import pytest

from feedlines.operators.fairness import fair_movie_scores

SCHEMA = "user_id string, movie_id string, rating long"


def solved(records, pull):
    """The same least squares as one dense system."""
    records = [r for r in records if 1 <= r[2] <= 5]
    users, movies = (sorted({r[i] for r in records}) for i in (0, 1))
    mean = sum(r[2] for r in records) / len(records)
    matrix = np.eye(len(movies) + len(users)) * pull
    right = np.zeros(len(matrix))
    for user, movie, rating in records:
        ids = [movies.index(movie), len(movies) + users.index(user)]
        matrix[np.ix_(ids, ids)] += 1
        right[ids] += rating - mean
    return dict(zip(movies, mean + np.linalg.solve(matrix, right)))


def test_scores_equal_a_direct_solution(spark, scratch):
    rng = random.Random(4)
    # One user rates a third of all, some movies are rated by all, and ratings off the scale don't count.
    records = [("0" if rng.random() < 0.3 else str(rng.randrange(60)), str(int(40 * rng.random() ** 3)),
                rng.choice([1, 2, 3, 4, 5, 5, 0, 99])) for _ in range(1500)]
    records += [("lone", "only", 2), ("01", "1", 5), ("1", "01", 1)]
    got = fair_movie_scores(spark.createDataFrame(records, SCHEMA), f"{scratch}/work").collect()
    want = solved(records, 5)
    assert {r.movie_id: r.score for r in got} == pytest.approx(want, rel=1e-5)
    counted = [r[1] for r in records if 1 <= r[2] <= 5]
    assert {r.movie_id: r.n_ratings for r in got} == {m: counted.count(m) for m in want}


def test_harsh_audience_is_made_up_for(spark, scratch):
    # Both movies have mean 3; the users of "b" rate all else lower.
    records = [(f"kind{i}", m, r) for i in range(30) for m, r in (("a", 3), ("x", 5), ("y", 5))]
    records += [(f"harsh{i}", m, r) for i in range(30) for m, r in (("b", 3), ("x", 1), ("y", 1))]
    scores = {r.movie_id: r.score for r in fair_movie_scores(
        spark.createDataFrame(records, SCHEMA), f"{scratch}/work").collect()}
    assert scores["b"] > 3.4 and scores["a"] < 2.6


@pytest.mark.parametrize("records", [[], [("u", "m", 9)]])
def test_no_ratings_to_score(spark, scratch, records):
    assert fair_movie_scores(spark.createDataFrame(records, SCHEMA), f"{scratch}/work").collect() == []


def test_a_longer_feed_takes_no_more_steps(spark, scratch):
    # Every copy has users and movies of its own, so all copies have the same scores.
    rng = random.Random(1)
    ratings = [(rng.randrange(12), rng.randrange(9), rng.randint(1, 5)) for _ in range(50)]
    steps = []
    for copies in (1, 1000):
        records = [(f"{copy}-{u}", f"{copy}-{m}", r) for copy in range(copies) for u, m, r in ratings]
        fair_movie_scores(spark.createDataFrame(records, SCHEMA), f"{scratch}/{copies}")
        steps.append(sum(name.startswith("step=") for name in os.listdir(f"{scratch}/{copies}")))
    assert steps[0] == steps[1] > 0
