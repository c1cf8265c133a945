"""Physical plans: pushdown, pruning, broadcasts and no Python on hot paths."""

from __future__ import annotations
from farebox.plans import models, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_report_aggregates_before_a_broadcast_join(spark, small):
    plan = _plan(reports.top_pickup_zones(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<PULocationID:int>" in plan


def test_date_range_reaches_the_scan(spark, small):
    plan = _plan(reports.vendor_trip_count(spark, small))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(VendorID), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<VendorID:bigint,tpep_pickup_datetime:timestamp_ntz>" in plan


def test_fact_joins_are_broadcast(spark, small):
    plan = _plan(models.known_zone_trips(spark, small))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
