"""Refunds against a plain pairing of trips and refunds, one by one."""

from __future__ import annotations

import math

from farebox.operators.refunds import cancel_refunds

from row_sets import as_multiset


def test_each_refund_cancels_one_trip(spark):
    nan = math.nan
    rows = [
        ("a", 5.0, 1.0), ("a", 5.0, 1.0), ("a", -5.0, -1.0),  # sent twice, refunded once
        ("b", 5.0, None), ("b", -5.0, None), ("b", 0.0, 0.0), ("b", 0.0, -0.0), ("b", None, None), ("b", nan, 0.0),
        ("c", -0.0, -2.0), ("c", 0.0, 2.0), ("c", 0.0, 2.0), ("c", nan, 3.0), ("c", nan, -3.0),
        (None, -7.0, 1.0), (None, -7.0, 1.0), (None, 7.0, -1.0), (None, -7.0, -1.0), ("d", -4.0, 2.0),
    ]
    ledger = spark.createDataFrame(rows, "trip string, fare double, tip double")
    got = cancel_refunds(ledger, ["fare", "tip"])
    same = lambda x, y: x == y or (x is not None and y is not None and math.isnan(x) and math.isnan(y))
    negated = lambda x: None if x is None else -x
    left = []
    for trip, *amounts in rows:
        signed = any(x and not math.isnan(x) for x in amounts)
        partner = next((r for r in left if signed and r[0] == trip and all(same(negated(x), y) for x, y in zip(amounts, r[1:]))), None)
        left.remove(partner) if partner else left.append((trip, *amounts))
    plain = lambda found: as_multiset([(t, *[x if x is None else x + 0.0 for x in a]) for t, *a in found])
    assert plain(got.collect()) == plain(left)
    assert plain(cancel_refunds(got, ["fare", "tip"]).collect()) == plain(left)


def test_rows_repeated_very_often_all_stay(spark):
    ledger = spark.range(25_001).selectExpr("'x' AS trip", "if(id < 2, -1.0D, 1.0D) AS fare")
    assert cancel_refunds(ledger, ["fare"]).groupBy("trip", "fare").count().collect() == [("x", 1.0, 24_997)]
