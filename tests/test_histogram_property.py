"""Histogram bins agree with a brute-force reading of the binning rule on random fares."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import raw_trips
from tripmart.operators import reports
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.warehouse import to_fact_rows


def brute_force(cents):
    inside = [c for c in cents if 0 < c < 20000]
    if not inside:
        return {}
    lo, hi = min(inside), max(inside)
    if lo == hi:
        lo, hi = lo - 50, hi + 50
    counts = {b: 0 for b in range(50)}
    for c in inside:
        counts[min(49, (50 * (c - lo)) // (hi - lo))] += 1
    return counts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-100, max_value=20100), min_size=1, max_size=40))
def test_histogram_matches_rule(spark, cents):
    fact = to_fact_rows(clean_trips(raw_trips(spark, *[{"total_amount": c / 100} for c in cents])))
    got = {r.bin: r.trips for r in reports.fare_histogram(fact).collect()}
    want = brute_force([c for c in cents if c > 0])
    assert got == want
    if want:
        assert sum(got.values()) == sum(1 for c in cents if 0 < c < 20000)
