"""Streams over landing folders, landing-folder readers, drift and JDBC."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from farebox.operators.drift import schema_drift
from farebox.sources.landing import header_names, landed_lines, scan_csv
from farebox.sources.tables import table_path
from farebox.streaming import landing as landing_stream
from farebox.streaming import pickups

from row_sets import as_multiset

GREEN_HEADER = (
    "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,"
    "DOLocationID,passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,ehail_fee,"
    "improvement_surcharge,total_amount,payment_type,trip_type,congestion_surcharge"
)


def _green_line(vendor: int, minute: int) -> str:
    return f"{vendor},2019-01-01 00:{minute:02d}:00,2019-01-01 00:{minute + 5:02d}:00,N,1,1,2,1,1.0,5.0,0,0.5,1.0,0,,0.3,7.0,1,1,0"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_landing_stream_converts_each_file_once(spark, tmp_path):
    # Invented green files landing in two waves; one lands twice, one is bad.
    landing, lake, quarantine, ckpt = (str(tmp_path / p) for p in ("landing", "lake", "quarantine", "ckpt"))
    _write(f"{landing}/green/2019/01/a.csv", GREEN_HEADER + "\n" + _green_line(1, 1) + "\n" + _green_line(2, 2) + "\n")
    _write(f"{landing}/green/2019/01/b.csv", GREEN_HEADER + "\r\n" + _green_line(1, 3) + "\r\n")
    landing_stream.start_green_landing(spark, landing, lake, quarantine, ckpt).awaitTermination()
    _write(f"{landing}/green/2019/02/c.csv", GREEN_HEADER + "\n" + _green_line(2, 4).replace("5.0", "junk") + "\n")
    _write(f"{landing}/green/2019/02/d.csv", GREEN_HEADER + "\n" + _green_line(2, 6) + "\n\n")
    landing_stream.start_green_landing(spark, landing, lake, quarantine, ckpt).awaitTermination()
    # The same name lands again: ignored.
    _write(f"{landing}/green/2019/01/a.csv", GREEN_HEADER + "\n" + _green_line(1, 1) + "\n" + _green_line(2, 2) + "\n")
    landing_stream.start_green_landing(spark, landing, lake, quarantine, ckpt).awaitTermination()
    rows = landing_stream.converted_rows(spark, lake).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in rows} == {
        "green/2019/01/a.csv": 2,
        "green/2019/01/b.csv": 1,
        "green/2019/02/d.csv": 1,
    }
    bad = {r.file_name for r in landing_stream.quarantined(spark, quarantine).collect()}
    assert bad == {"green/2019/02/c.csv"}


def test_landing_stream_takes_small_files_by_their_size(spark, tmp_path):
    # Invented green files of one line each.
    for i in range(20):
        _write(f"{tmp_path}/landing/green/{i}.csv", GREEN_HEADER + "\n" + _green_line(1, i) + "\n")
    size = os.path.getsize(f"{tmp_path}/landing/green/19.csv")
    for limit, batches in ((10 * size, {2, 3}), (None, {1})):
        lake, *rest = (f"{tmp_path}/{limit}/{p}" for p in ("lake", "quarantine", "ckpt"))
        limits = {"max_bytes_per_trigger": limit} if limit else {}
        landing_stream.start_green_landing(spark, f"{tmp_path}/landing", lake, *rest, **limits).awaitTermination()
        assert len([f for f in os.listdir(lake) if f.startswith("batch=")]) in batches
        assert landing_stream.converted_rows(spark, lake).select("file_name").distinct().count() == 20


def test_daily_zone_stream_equals_batch_count(spark, small, tmp_path):
    yellow = spark.read.parquet(table_path(small, "yellow_trips"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in yellow.schema.fields)
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    wave = F.pmod(F.xxhash64(*yellow.columns), F.lit(2))
    yellow.filter(wave == 1).repartition(3).write.parquet(source, mode="append")
    pickups.start_daily_zone_pickups(spark, source, schema, out, ckpt).awaitTermination()
    yellow.filter(wave == 0).repartition(2).write.parquet(source, mode="append")
    pickups.start_daily_zone_pickups(spark, source, schema, out, ckpt).awaitTermination()
    got = pickups.current_counts(spark, out).collect()
    want = pickups.daily_zone_counts(yellow).collect()
    assert as_multiset(got) == as_multiset(want)


def test_landed_lines_keep_bytes(spark, tmp_path):
    # Invented Latin-1 file with CR LF endings and a trailing newline.
    raw = b"a,b\r\n1,B9\xe9\xa0\r\n"
    path = tmp_path / "fhv" / "x.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(raw)
    lines = landed_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, bytes(r.line)) for r in lines] == [
        ("fhv/x.csv", 1, b"a,b\r\n"),
        ("fhv/x.csv", 2, b"1,B9\xe9\xa0\r\n"),
        ("fhv/x.csv", 3, b""),
    ]


def test_scan_binds_by_each_header(spark, tmp_path):
    # Invented files with swapped header order.
    _write(str(tmp_path / "a.csv"), "x,y\n1,2\n")
    _write(str(tmp_path / "b.csv"), "y,x\n2,1\n")
    rows = scan_csv(spark, str(tmp_path / "*.csv")).select("x", "y").collect()
    assert [tuple(r) for r in rows] == [(1, 2), (1, 2)]


def test_scan_reads_files_of_all_headers_at_once(spark, tmp_path, capsys):
    # Invented files, each with an order of columns of its own.
    values = {"a": "1", "b": "2.50", "c": "2019-01-02 03:04:05", "d": "x", "e": ""}
    for number, names in enumerate(itertools.islice(itertools.permutations(values), 30)):
        _write(f"{tmp_path}/{number}.csv", "\n" * (number % 2) + ",".join(names) + "\n" + ",".join(values[n] for n in names) + "\r\n")
    _write(f"{tmp_path}/text.csv", "a,A,f,c\n7,8,true,2019-01-02\n9.0,,false,\n")
    _write(f"{tmp_path}/blank.csv", "\n\n")
    _write(f"{tmp_path}/names/x.csv", 'a,A,f,,"b,c",c\n')
    assert header_names('a,A,f,,"b,c",c', {}) == spark.read.csv(f"{tmp_path}/names", header=True).columns
    rows = scan_csv(spark, f"{tmp_path}/*.csv")
    rows.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert dict(rows.dtypes) == {
        "a": "int", "b": "double", "c": "string", "d": "string", "e": "string", "a0": "double", "A1": "int", "f": "boolean",
    }
    got = Counter(tuple(r) for r in rows.select("a", "b", "c", "d", "e", "a0", "f").collect())
    assert got == {
        (1, 2.5, "2019-01-02 03:04:05", "x", None, None, None): 30,
        (None, None, "2019-01-02", None, None, 7.0, True): 1,
        (None, None, None, None, None, 9.0, False): 1,
    }


def test_schema_drift_reports_changed_columns(spark, tmp_path):
    # Invented lake files: one stores an id as double.
    pq.write_table(pa.table({"a": pa.array([1], pa.int64()), "b": pa.array(["x"])}), str(tmp_path / "m1.parquet"))
    pq.write_table(pa.table({"a": pa.array([1.0], pa.float64()), "b": pa.array(["x"])}), str(tmp_path / "m2.parquet"))
    expected = spark.createDataFrame([], "a bigint, b string").schema
    got = [tuple(r) for r in schema_drift(spark, str(tmp_path), expected).collect()]
    assert got == [("m2.parquet", "a", "bigint", "double")]
