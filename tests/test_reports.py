"""Jobs against their plain-SQL statements, run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from farebox.plans import quality, reports
from farebox.sources.tables import TRIP_TABLES, table_path

from row_sets import as_multiset

TABLES = TRIP_TABLES + ("taxi_zones",)

COMPARED = [
    "trips_in_window",
    "max_distance_per_day",
    "trips_by_passengers",
    "tips_from_zone",
    "trips_with_zones",
    "base_trip_count",
    "trips_without_locations",
    "affiliated_bases",
    "count_affiliated_bases",
    "fhv_totals",
    "trips_on_day",
    "longest_trip",
    "trips_by_duration",
    "top_pickup_zones",
    "top_k_pickup_zones",
    "vendors_in_range",
    "vendor_trip_count",
    "monthly_service_volumes",
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.execute(sql).fetchall()


def test_tips_listing_puts_null_tips_first(spark, small):
    tips = [r.tip for r in reports.tips_from_zone(spark, small).collect()]
    nulls = [t is None for t in tips]
    assert nulls == sorted(nulls, reverse=True)
    present = [t for t in tips if t is not None]
    assert present == sorted(present, reverse=True)


def test_durations_sort_as_numbers(spark, small):
    durations = [r.duration for r in reports.trips_by_duration(spark, small).collect()]
    present = [d for d in durations if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in durations[len(present):])


def test_approx_distinct_within_five_percent(spark, medium):
    approx = {
        (r.year, r.month): r for r in reports.approx_distinct_bases(spark, medium).collect()
    }
    exact = duck(
        medium,
        "SELECT year(pickup_datetime), month(pickup_datetime), count(DISTINCT dispatching_base_num),"
        " count(DISTINCT affiliated_base_number) FROM fhv_trips GROUP BY ALL",
    )
    assert len(exact) == len(approx)
    for y, m, d, a in exact:
        row = approx[(y, m)]
        assert abs(row.dispatching_bases - d) <= 0.05 * d
        assert abs(row.affiliated_bases - a) <= 0.05 * a + 0.5


def test_duration_percentile_ranks(spark, medium):
    got = {r.PULocationID: r for r in reports.approx_duration_percentiles(spark, medium).collect()}
    rows = duck(
        medium,
        "SELECT PULocationID, list((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"
        " / 60000000.0 ORDER BY 1) FROM yellow_trips GROUP BY 1",
    )
    for zone, values in rows:
        values = sorted(values)
        n = len(values)
        row = got[zone]
        assert row.trips == n
        for p, q in ((row.p50_minutes, 0.5), (row.p90_minutes, 0.9)):
            lo = sum(v < p - 1e-9 for v in values)
            hi = sum(v <= p + 1e-9 for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, medium):
    a = reports.sample_trips(spark, medium, fraction=0.3, seed=7)
    b = reports.sample_trips(spark, medium, fraction=0.3, seed=7)
    assert as_multiset(a.collect()) == as_multiset(b.collect())
    total = duck(medium, "SELECT count(*) FROM yellow_trips")[0][0]
    n = a.count()
    assert abs(n - 0.3 * total) <= 4 * (total * 0.3 * 0.7) ** 0.5


def test_preview_rows_come_from_the_table(spark, odd):
    from collections import Counter

    table = Counter(as_multiset(spark.read.parquet(table_path(odd, "yellow_trips")).collect()))
    for n in (0, 5, 10**9):
        rows = reports.preview_rows(spark, odd, n).collect()
        assert len(rows) == min(n, sum(table.values()))
        assert all(table[r] >= c for r, c in Counter(as_multiset(rows)).items())


def test_value_drift_of_odd_rows_reads_the_trips_once(spark, tmp_path):
    numbers = {c: "double" for c in quality.DRIFT_NUMBERS} | {c: "bigint" for c in quality.DRIFT_CATEGORIES}
    rows = [
        ("a_2020-01.csv", 1.0, 5), ("a_2020-01.csv", 1.0, 5), ("a_2020-01.csv", None, None), ("b_2020-01.csv", 2.0, 6),
        ("b_2020-01.csv", 2.0, 6), ("a_2020-03.csv", 2.0, None), ("a_2020-03.csv", float("nan"), None), ("a_2020-04.csv", 2.0, 6),
        ("no month.csv", 9.0, 9), (None, 9.0, 9),
    ]
    trips = spark.createDataFrame(rows, "source_file string, fare_amount double, payment_type bigint")
    missing = {c: F.lit(None).cast(kind) for c, kind in numbers.items() if c not in trips.columns}
    trips.withColumns(missing).write.parquet(str(tmp_path / "yellow_trips.parquet"))
    drift = quality.value_drift(spark, str(tmp_path))
    found = {(r.year, r.month, r.column): (r.null_share, r.drift) for r in drift.collect()}
    assert len(found) == drift.count() == 2 * len(numbers)
    assert found[2020, 3, "fare_amount"] == (0.0, 0.5) and found[2020, 4, "fare_amount"] == (0.0, 0.5)
    assert found[2020, 3, "payment_type"] == (1.0, None) and found[2020, 4, "payment_type"] == (0.0, None)
    assert found[2020, 4, "tip_amount"] == (1.0, None)
    assert not any("yellow_trips" in name for name in drift.inputFiles())
