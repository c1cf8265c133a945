"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import cleaning, times
from farebox.functions.udfs import apply_udf, whole_hours_batch


def test_null_tokens(spark):
    df = spark.createDataFrame([("NA",), ("N/A",), ("null",), ("x",), ("",), (None,)], "c string")
    assert [r.v for r in df.select(cleaning.normalize_nulls("c").alias("v")).collect()] == [None, None, None, "x", None, None]


def test_two_meanings_of_not_zero(spark):
    df = spark.createDataFrame([(0,), (1,), (None,), (-2,)], "passenger_count bigint")
    kept = sorted(r.passenger_count for r in cleaning.drop_zero_passengers(df).collect() if r.passenger_count is not None)
    assert kept == [-2, 1] and cleaning.drop_zero_passengers(df).count() == 3
    assert sorted(r.passenger_count for r in df.filter(cleaning.nonzero("passenger_count")).collect()) == [-2, 1]
    assert sorted(r.passenger_count for r in cleaning.fill_missing(df).collect()) == [-2, 0, 0, 1]


def test_category_text(spark):
    df = spark.createDataFrame([(193.0,), (None,)], "id double")
    assert [r.v for r in df.select(cleaning.as_category("id").alias("v")).collect()] == ["193", None]


def test_ranges(spark):
    ts = [dt.datetime(2019, 3, 31, 0, 0), dt.datetime(2019, 3, 31, 10, 0), dt.datetime(2019, 4, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    window = df.filter(times.in_window("t", "2019-01-01", "2019-03-31")).collect()
    days = df.filter(times.on_days("t", "2019-01-01", "2019-03-31")).collect()
    assert [r.t for r in window] == ts[:1]
    assert [r.t for r in days] == ts[:2]


def test_durations(spark):
    rows = [
        (dt.datetime(2021, 6, 1, 12, 0), dt.datetime(2021, 6, 1, 10, 30)),
        (dt.datetime(2021, 6, 1, 0, 0), dt.datetime(2021, 6, 1, 10, 0)),
        (dt.datetime(2021, 6, 1, 0, 0), None),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    out = df.select(
        times.duration_hours("p", "d").alias("signed"),
        times.duration_whole_hours("p", "d").alias("whole"),
        whole_hours_batch(F.col("p").cast("timestamp"), F.col("d").cast("timestamp")).alias("batch"),
        apply_udf(lambda a, b: None if a is None or b is None else abs((b - a).total_seconds()) // 3600, "double", "p", "d").alias("rowwise"),
        times.truncate_day("p").alias("day"),
    ).collect()
    assert [r.signed for r in out] == [-1.5, 10.0, None]
    assert [r.whole for r in out] == [1.0, 10.0, None]
    assert [r.batch for r in out] == [1.0, 10.0, None]
    assert [r.rowwise for r in out] == [1.0, 10.0, None]
    assert out[0].day == dt.datetime(2021, 6, 1)


def test_all_null_and_membership(spark):
    df = spark.createDataFrame([(None, None), (1, None), (None, 2)], "a bigint, b bigint")
    assert df.filter(cleaning.all_null("a", "b")).count() == 1
    assert df.filter(cleaning.is_in("a", [1, 3])).count() == 1


def test_command_line_finds_jobs():
    import pytest

    from farebox.__main__ import find_job
    from farebox.plans import reports

    assert find_job("top_pickup_zones") is reports.top_pickup_zones
    with pytest.raises(SystemExit):
        find_job("no_such_job")
