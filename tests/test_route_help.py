"""Distances of routes never driven and suggestions for misspelt zone names, against brute force."""

from decimal import Decimal
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.operators.name_suggestions import suggest_zone_names
from tripmart.operators.route_gaps import route_gap_distances


def brute_gaps(routes):
    best = {(a, b): (d, 1) for (a, b), d in routes.items() if a != b}
    zones = {z for pair in routes for z in pair}
    for via, a, b in product(zones, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            way = tuple(map(sum, zip(best[a, via], best[via, b], strict=True)))
            best[a, b] = min(best.get((a, b), way), way)
    return {pair: way for pair, way in best.items() if pair not in routes}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.tuples(st.integers(1, 7), st.integers(1, 7)), st.integers(0, 300), min_size=1, max_size=14))
def test_gaps_take_the_shortest_chain_with_the_fewest_legs(spark, routes):
    rows = [(a, b, Decimal(d) / 100) for (a, b), d in routes.items()]
    stats = spark.createDataFrame(rows, "pu_location_id int, do_location_id int, avg_distance decimal(10,2)")
    got = {(r.pu_location_id, r.do_location_id): (int(r.distance * 100), r.legs) for r in route_gap_distances(stats).collect()}
    assert got == brute_gaps(routes)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    names = {"Alder Park": 1, "Alder Part": 7, "Birch End": 2, "Été Row": 3, "Oz": 4, "alder  park": 5, "Cedar Row": 6}
    typed = ["  ALDER PARK ", "Aldr Park", "Alder Parx", "Alder\tPark", "Birhc End", "Brch Edn", "Ete Row", "été row", "", " ", "x", "ab", "zO", "Oak",
             "Cedar Row" * 500, "Cedar", "irch Endd", "lder Pak", "Alder-Park"]
    got = {r.typed_name: r[1:] for r in suggest_zone_names(
        spark.createDataFrame([(t, i) for i, t in enumerate([*typed, None])], "typed_name string, uses bigint"),
        spark.createDataFrame(list(names.items()), "zone_name string, zone_id int")).collect()}
    assert len(got) == len(typed)
    for i, text in enumerate(typed):
        plain = " ".join(text.lower().split())
        found = [(-edits(plain, " ".join(n.lower().split())), z, n) for n, z in names.items() if len(plain) < 100]
        less, zone, name = max(found, default=(-9, 0, ""))
        assert got[text] == ((i, name, zone, -less) if less >= -2 else (i, None, None, None)), text


def test_no_names_give_no_suggestion(spark):
    typed = spark.createDataFrame([("Oak", 1)], "typed_name string, uses bigint")
    assert [tuple(r) for r in suggest_zone_names(typed, spark.createDataFrame([], "zone_name string, zone_id int")).collect()] == [
        ("Oak", 1, None, None, None)]
