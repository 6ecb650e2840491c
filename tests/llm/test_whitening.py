import numpy as np
import pytest

from feedlines.llm import whitening
from feedlines.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(rows, size, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((rows, size)) @ rng.standard_normal((size, size)) / 8).astype(np.float32)


def table(spark, made):
    return spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v], 0)
                                  for i, v in made], SCHEMA).repartition(3)


def whole(vector):
    return [int(np.floor(1024 * np.float64(np.float32(e)))) + 100000 for e in vector]


@pytest.mark.parametrize("size", [1, 2, 3, 9, 64])
def test_components_equal_a_full_decomposition(size):
    for made in (np.cov(vectors(200, size).T).reshape(size, size), np.eye(size), np.diag(np.arange(size) // 2 + 1.0),
                 np.ones((size, size)), np.zeros((size, size))):
        values, found = principal_components(made, 8)
        true = np.linalg.eigvalsh(made)[::-1][:8]
        rank = (true > 1e-12 * max(true.max(), 1e-300)).sum()
        assert values == pytest.approx(true[:rank], rel=1e-12)
        assert found @ found.T == pytest.approx(np.eye(rank), abs=1e-12)
        assert found @ made == pytest.approx(values[:, None] * found, abs=1e-12 * max(1, true.max()))


def test_whitened_rows_equal_plain_arithmetic(spark):
    good = [(i, v) for i, v in enumerate(vectors(300, 12).tolist())]
    good += [(300 + i, good[5][1]) for i in range(100)] + [(7, good[7][1])]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11),
           (905, [1.0] * 5), (906, [1e30] * 12), (907, [0.5] * 11 + [None])]
    got = whiten(table(spark, good + odd)).toPandas()
    x = np.array([whole(v) for _, v in good], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(zip(got.vec_id, got.deviation.map(int))) == sorted(
        (i, d) for (i, _), d in zip(good, deviations) for _ in range(8))
    centred = (x - sums / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for component, rows in got.groupby("component"):
        want = dict(zip([i for i, _ in good], centred @ axes[:, -component] / values[-component] ** 0.5))
        sign = np.sign(rows.whitened.iloc[0] * want[rows.vec_id.iloc[0]])
        assert rows.whitened.to_numpy() == pytest.approx([sign * want[i] for i in rows.vec_id], abs=1e-9)
        assert rows.explained.nunique() == 1
        assert rows.explained.iloc[0] == pytest.approx(values[-component] / values.sum(), rel=1e-12)
    assert sorted(set(got.component)) == list(range(1, 9))


def test_large_sums_are_exact():
    far = whitening.Whitening(10**9, np.array([10**14, 0]), np.eye(2), np.ones(2), 1.0)
    x = np.array([[2**29, 5], [0, -7]])
    assert far.deviations(x) == [(10**9 * 2**29 - 10**14) ** 2 + (5 * 10**9) ** 2, 10**28 + (7 * 10**9) ** 2]


def test_few_and_equal_vectors(spark):
    assert whiten(table(spark, [])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained",
                                                "identity_error"]
    for made in ([], [(1, None)], [(1, [1.0, 2.0])], [(i, [0.5, 0.25]) for i in range(9)]):
        assert whiten(table(spark, made)).count() == 0
    line = whiten(table(spark, [(0, [0.0, 1.0]), (1, [1.0, 1.0])])).toPandas()
    assert sorted(line.whitened) == pytest.approx([-1, 1]) and set(line.explained) == {1.0}
