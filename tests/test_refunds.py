"""Refunds cancel the charges they match, one for one."""

from collections import Counter

from tests.rows import BASE_TRIP, raw_trips
from tripmart.operators.refunds import MONEY, settle_refunds


def negated(**changes):
    charge = {**BASE_TRIP, **changes}
    return {**changes, **{c: None if charge[c] is None else -charge[c] for c in MONEY}}


def left(spark, *changes):
    return Counter((r.VendorID, r.total_amount) for r in settle_refunds(raw_trips(spark, *changes)).collect())


def test_each_refund_cancels_one_matching_charge(spark):
    # The refunds are made up for the test.
    assert left(spark, {}, {}, {}, negated()) == {(1, 12.5): 2}
    assert left(spark, {}, negated(), negated()) == {(1, -12.5): 1}
    assert left(spark, {}, {"VendorID": 2}, negated(VendorID=2)) == {(1, 12.5): 1}
    assert left(spark, {}, {**negated(), "tip_amount": -2.0}) == {(1, 12.5): 1, (1, -12.5): 1}


def test_missing_amounts_match_each_other(spark):
    odd = {"congestion_surcharge": None, "Airport_fee": float("nan"), "RatecodeID": None}
    assert left(spark, odd, negated(**odd)) == {}


def test_records_without_a_charge_stay_unchanged(spark):
    free = {c: 0.0 for c in MONEY}
    rows = [free, free, {**free, "tip_amount": -0.0}, {"total_amount": float("nan")}, {"total_amount": None}]
    got = settle_refunds(raw_trips(spark, *rows))
    assert Counter(map(str, got.collect())) == Counter(map(str, raw_trips(spark, *rows).collect()))


def test_settling_twice_removes_nothing_more(spark):
    once = settle_refunds(raw_trips(spark, {}, {}, {"payment_type": 2}, negated(), negated(), negated()))
    assert Counter(once.collect()) == Counter(settle_refunds(once).collect())


def test_no_records(spark):
    assert settle_refunds(raw_trips(spark, {}).limit(0)).collect() == []
