"""Blocked ordered scans against brute force: stable stocks in both orders and late quotes,
with blocks small enough that every company spans many of them."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from feedlines.operators import stocks

prices = st.sampled_from([-1.0, 0.0, 1.0, 2.0, 2.0, 3.5])
dates = st.sampled_from(["2020-01-01", "2020-01-02", "2020-01-03", "2020-02-01"])
quote = st.tuples(st.sampled_from(["a", "b", "c"]), prices, dates)
quotes = st.lists(quote, min_size=1, max_size=60)
block_sizes = st.sampled_from([1, 2, 3, 5, 1 << 20])


def stable_by_brute_force(rows, chronological):
    out = set()
    for company in {c for _, c, _, _ in rows}:
        mine = [(d, s, p) if chronological else (s, p) for s, c, p, d in rows if c == company]
        prices = [r[-1] for r in sorted(mine)]
        if all(b >= a for a, b in zip([0.0] + prices, prices)):
            out.add(company)
    return out


def late_by_brute_force(rows):
    late = set()
    for s, c, _, d in rows:
        earlier = [d2 for s2, c2, _, d2 in rows if c2 == c and s2 < s]
        if earlier and max(earlier) > d:
            late.add((s, c, d, max(earlier)))
    return late


SETTINGS = settings(max_examples=10, deadline=None,
                    phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.too_slow,
                                           HealthCheck.function_scoped_fixture])


@SETTINGS
@given(quotes, block_sizes, st.integers(min_value=1, max_value=4))
def test_blocked_scans_match_brute_force(spark, values, block_rows, step):
    # Arrival positions with gaps, as after rejected lines.
    rows = [(1 + i * step, c, p, d) for i, (c, p, d) in enumerate(values)]
    records = spark.createDataFrame(rows, "seq long, company string, price double, date string")
    for chronological in (False, True):
        got = {r.company for r in stocks.stable_stocks(
            records, chronological=chronological, block_rows=block_rows).collect()}
        assert got == stable_by_brute_force(rows, chronological)
    late = {tuple(r) for r in stocks.late_quotes(records, block_rows=block_rows).collect()}
    assert late == late_by_brute_force(rows)
