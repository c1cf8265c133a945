"""Streams take every file once, however old or new its modification time is."""

import os
import time
from datetime import datetime

from farebox.schemas import GREEN_LAYOUT
from farebox.streaming import landing as landing_stream
from farebox.streaming import pickups

DAY = 86_400


def test_landing_stream_takes_old_files_and_no_name_twice(spark, tmp_path):
    landing, now = tmp_path / "landing", time.time()
    landing.mkdir()
    lake, quarantine, checkpoint = (f"{tmp_path}/{p}" for p in ("lake", "quarantine", "checkpoint"))

    def land(name: str, days: int) -> None:
        (landing / name).write_text(",".join(GREEN_LAYOUT.names) + "\n" + "," * (len(GREEN_LAYOUT.names) - 1) + "\n")
        os.utime(landing / name, (now + days * DAY,) * 2)

    def run() -> list:
        landing_stream.start_green_landing(spark, str(landing), lake, quarantine, checkpoint).awaitTermination()
        return sorted(r.file_name for r in landing_stream.converted_rows(spark, lake).collect())

    land("first.csv", 0)
    assert run() == ["first.csv"]
    land("late.csv", -20)
    assert run() == ["first.csv", "late.csv"]
    land("newer.csv", 30)
    assert run() == ["first.csv", "late.csv", "newer.csv"]
    land("first.csv", 31)
    assert run() == ["first.csv", "late.csv", "newer.csv"]


def test_pickup_stream_counts_old_files(spark, tmp_path):
    source, output, checkpoint = (f"{tmp_path}/{p}" for p in ("source", "output", "checkpoint"))
    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID bigint"
    rows = spark.createDataFrame([(datetime(2019, 1, 1, 8), 7)], schema).coalesce(1)
    for days, expected in ((0, 1), (-20, 2)):
        before = set(os.listdir(source)) if os.path.exists(source) else set()
        rows.write.mode("append").parquet(source)
        for name in set(os.listdir(source)) - before:
            os.utime(f"{source}/{name}", (time.time() + days * DAY,) * 2)
        pickups.start_daily_zone_pickups(spark, source, schema, output, checkpoint).awaitTermination()
        assert [r.trips for r in pickups.current_counts(spark, output).collect()] == [expected]
