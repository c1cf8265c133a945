"""Table layouts, loads, staging models and their laws."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.operators import staging, tables
from farebox.plans import models, warehouse
from farebox.sources.tables import table_path

from row_sets import as_multiset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filter_prunes_days(spark, small, tmp_path):
    table = warehouse.partitioned_trips(spark, small, "t_partitioned", root=str(tmp_path))
    picked = table.filter(F.col("pickup_date").between(F.lit("2019-06-01").cast("date"), F.lit("2019-06-30").cast("date")))
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    files = {r.f for r in picked.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert files and all("pickup_date=2019-06-" in f for f in files)


def test_clustered_files_are_sorted_by_vendor(spark, small, tmp_path):
    warehouse.clustered_trips(spark, small, "t_clustered", root=str(tmp_path))
    files = glob.glob(str(tmp_path / "t_clustered" / "*" / "pickup_date=*" / "*.parquet"))
    assert files
    for f in files:
        vendors = pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()
        keys = [(v is not None, v or 0) for v in vendors]
        assert keys == sorted(keys), f


def test_replacing_a_table_it_reads(spark, small, tmp_path):
    first = warehouse.create_table_as(spark, small, "t_replace", root=str(tmp_path))
    n = first.count()
    spark.table("t_replace").createOrReplaceTempView("previous")
    again = warehouse.create_table_as(
        spark, small, "t_replace", query="SELECT * FROM yellow_trips WHERE fare_amount > :low", args={"low": 5}, root=str(tmp_path)
    )
    assert 0 < again.count() < n
    # The query may read the very table it replaces.
    tables.replace_table(spark.table("t_replace").filter(F.col("fare_amount") > 10), "t_replace", str(tmp_path))
    assert spark.table("t_replace").count() == again.filter(F.col("fare_amount") > 10).count()


def test_dropping_external_table_keeps_files(spark, small):
    path = table_path(small, "yellow_trips")
    tables.register_external(spark, "t_external", path)
    assert spark.table("t_external").count() > 0
    tables.drop_table(spark, "t_external")
    assert os.path.exists(path)


def test_appends_twice(spark, small, tmp_path):
    a = warehouse.load_months(spark, small, 2019, (2, 3), name="t_loads", root=str(tmp_path)).first().rows
    b = warehouse.load_months(spark, small, 2019, (2, 3), name="t_loads", root=str(tmp_path)).first().rows
    assert a == b > 0
    assert spark.table("t_loads").count() == 2 * a


def test_dedupe_laws(spark, odd):
    staged = models.staged(spark, odd, "yellow")
    deduped = models.dedupe_trips(spark, odd, "yellow")
    keys = staged.select("vendor_id", "pickup_datetime").distinct().count()
    assert deduped.count() == keys
    from collections import Counter

    have = Counter(as_multiset(staged.collect()))
    kept = Counter(as_multiset(deduped.collect()))
    assert all(have[row] >= n for row, n in kept.items())
    # NULL keys are equal to each other.
    nulls = deduped.filter(F.col("vendor_id").isNull()).groupBy("pickup_datetime").count()
    assert nulls.filter(F.col("count") > 1).count() == 0


def test_made_up_dedupe_keeps_whole_rows(spark):
    # Invented staged rows sharing keys, one pair with NULL vendors.
    rows = [
        ("yellow", 1, "2019-01-01 00:00:00", 5.0),
        ("yellow", 1, "2019-01-01 00:00:00", 6.0),
        ("yellow", None, "2019-01-01 00:00:00", 7.0),
        ("yellow", None, "2019-01-01 00:00:00", 7.0),
        ("yellow", 2, "2019-01-01 00:00:00", 8.0),
    ]
    df = spark.createDataFrame(rows, "service string, vendor_id bigint, t string, fare_amount double").withColumn(
        "pickup_datetime", F.col("t").cast("timestamp_ntz")
    ).drop("t")
    out = staging.dedupe(df).collect()
    assert len(out) == 3
    assert {(r.vendor_id, r.fare_amount) for r in out} <= {(1, 5.0), (1, 6.0), (None, 7.0), (2, 8.0)}


def test_stage_test_run_limits_rows(spark, small):
    assert models.staged(spark, small, "green", is_test_run=True).count() == 100
    fhv = models.staged(spark, small, "fhv")
    assert fhv.filter(F.col("pickup_location_id").isNotNull()).count() > 0
    assert fhv.filter(F.year("pickup_datetime") != 2019).count() == 0


def test_reconciliation_law(spark, odd, tmp_path):
    rec = {r.service: r for r in models.fact_reconciliation(spark, odd).collect()}
    facts = models.fact_trips(spark, odd, root=str(tmp_path)).groupBy("service").count().collect()
    fhv = models.fact_fhv_trips(spark, odd, root=str(tmp_path)).count()
    for r in rec.values():
        assert r.staged == r.pickup_unknown + r.dropoff_unknown + r.fact_rows
    for r in facts:
        assert rec[r.service].fact_rows == r["count"]
    assert rec["fhv"].fact_rows == fhv


def test_service_share_sums_to_100(spark, small):
    total = sum(r.pct for r in models.service_share(spark, small).collect())
    assert total == pytest.approx(100.0)


def test_dim_zones_rejects_repeated_keys(spark, tmp_path):
    # An invented zone table with a repeated id.
    bad = spark.createDataFrame([(1, "A", "x", "y"), (1, "B", "z", "w")], "LocationID bigint, Borough string, Zone string, service_zone string")
    folder = tmp_path / "zones"
    bad.write.parquet(str(folder / "taxi_zones.parquet"))
    with pytest.raises(ValueError):
        models.dim_zones(spark, str(folder), root=str(tmp_path / "t"))


def test_layout_report_reads_only_the_range(spark, small, tmp_path):
    report = {r.layout: r for r in warehouse.layout_report(spark, small, root=str(tmp_path)).collect()}
    for layout in ("partitioned", "clustered"):
        stored = glob.glob(str(tmp_path / f"yellow_trips_{layout}" / "*" / "pickup_date=*" / "*.parquet"))
        june = [f for f in stored if "pickup_date=2019-06-" in f]
        assert report[layout].files == len(june)
        assert report[layout].bytes == sum(os.path.getsize(f) for f in june)
    assert report["plain"].files == 1


def test_union_keeps_every_row(spark, odd):
    stacked = models.union_services(spark, odd)
    y = spark.read.parquet(table_path(odd, "yellow_trips")).count()
    g = spark.read.parquet(table_path(odd, "green_trips")).count()
    assert stacked.count() == y + g
    got = stacked.filter(F.col("service") == "yellow").drop("service", "ehail_fee", "trip_type")
    assert as_multiset(got.collect()) == as_multiset(
        spark.read.parquet(table_path(odd, "yellow_trips"))
        .withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
        .select(*got.columns)
        .collect()
    )
