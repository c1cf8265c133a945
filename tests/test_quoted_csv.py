"""Landed CSV files with quoted cells.  All rows are made up."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime
from farebox.session import sql_settings
from farebox.sources.landing import numbered_lines

HEADER = ["tip_amount", "VENDORID", "pickup_place", "tpep_pickup_datetime", "trip_distance", "store_and_fwd_flag"]


def write_files(root, files):
    root.mkdir(exist_ok=True)
    for month, text in files.items():
        (root / f"yellow_tripdata_{month}.csv").write_text(text, encoding="utf-8", newline="")


def test_numbered_lines_of_files_in_several_splits(spark, tmp_path):
    texts = {f"2019-0{n}": "".join(f"{n} {i}\n" for i in range(5000 * n)) for n in (1, 2, 3)}
    write_files(tmp_path / "in", texts | {"2019-04": "one line without an end"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    lines = numbered_lines(spark, str(tmp_path / "in"))
    found = sorted((r.file_name, r.line_no, bytes(r.line).decode()) for r in lines.collect())
    assert lines.rdd.getNumPartitions() > 4
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [
        (f"yellow_tripdata_{month}.csv", i, line)
        for month, text in texts.items() for i, line in enumerate(text.splitlines(), 1)
    ]
    assert found == expected + [("yellow_tripdata_2019-04.csv", 1, "one line without an end")]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    write_files(tmp_path / "in", {"2019-01": "a\nb\n", "2019-02": "c\n"})
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = numbered_lines(spark, str(tmp_path / "in"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert lines.count() == 3
    assert "SortMergeJoin" not in plan


def test_counted_lines_are_read_in_one_scan(spark, tmp_path):
    write_files(tmp_path / "in", {"2019-01": "a\n\nb\n", "2019-02": "c\n", "2019-03": ""})
    root = str(tmp_path / "in")
    lines = numbered_lines(spark, root, counts_at=str(tmp_path / "counts"))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, numbered_lines(spark, root).collect()))
    assert lines._jdf.queryExecution().sparkPlan().toString().count("FileScan text") == 1
