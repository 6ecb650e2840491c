"""The exact ratio key orders and equates means exactly as rational numbers do."""

from fractions import Fraction

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlines.functions.ordering import ratio_key

numerators = st.integers(min_value=-(10**18), max_value=10**18)
denominators = st.one_of(st.integers(min_value=1, max_value=50),
                         st.integers(min_value=1, max_value=10**18 - 1))
# Pairs with equal ratios written differently, to exercise equality.
scaled = st.builds(lambda s, n, k: (s * k, n * k), st.integers(-1000, 1000),
                   st.integers(1, 1000), st.integers(1, 10**12))
pairs = st.lists(st.one_of(st.tuples(numerators, denominators), scaled), min_size=20,
                 max_size=120)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(pairs)
def test_ratio_key_orders_like_fractions(spark, values):
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(values)],
                               "i long, s long, n long")
    keyed = {r.i: tuple(r.k) for r in
             df.select("i", ratio_key(F.col("s"), F.col("n")).alias("k")).collect()}
    exact = {i: Fraction(s, n) for i, (s, n) in enumerate(values)}
    ids = sorted(exact)
    for a in ids:
        for b in ids:
            assert (keyed[a] < keyed[b]) == (exact[a] < exact[b])
            assert (keyed[a] == keyed[b]) == (exact[a] == exact[b])
