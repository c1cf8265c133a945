"""Tables replaced file by file, and loads compared with the lake.  Most rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import file_tables
from farebox.plans import models, warehouse

from row_sets import as_multiset


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "amount double, source_file string, note string")


def test_replacing_files_leaves_others_and_can_be_stopped(spark, tmp_path, monkeypatch):
    first = [(1.0, "a", None), (1.0, "a", None), (2.0, "b", "x"), (3.0, None, "no file")]
    table = file_tables.create(rows_of(spark, first), "t_files", str(tmp_path))
    file_tables.append(rows_of(spark, [(2.0, "b", "x"), (4.0, "c", "y")]), "t_files")
    assert as_multiset(table.collect()) == as_multiset(first)  # a reader that began earlier
    before = as_multiset([*first, (2.0, "b", "x"), (4.0, "c", "y")])
    assert spark.table("t_files").columns == ["amount", "source_file", "note"]
    assert as_multiset(spark.table("t_files").collect()) == before

    new, files = rows_of(spark, [(9.0, "b", "new"), (9.0, None, "new")]), rows_of(spark, [(0.0, "b", ""), (0.0, None, ""), (0.0, "a", "")])
    with monkeypatch.context() as stopped:
        stopped.setattr(file_tables, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            file_tables.replace_files(new, "t_files", files)
    assert as_multiset(spark.table("t_files").collect()) == before
    for _ in range(2):
        file_tables.replace_files(new, "t_files", files)
        assert as_multiset(spark.table("t_files").collect()) == as_multiset([(9.0, "b", "new"), (9.0, None, "new"), (4.0, "c", "y")])


def test_refreshed_facts_equal_facts_made_anew(spark, small, tmp_path):
    files = ("yellow_tripdata_2019-02.csv.gz", "green_tripdata_2019-03.csv.gz")
    facts = models.trip_facts(spark, small)
    # A first delivery without one of the files, and with nothing but wrong amounts of the other.
    stored = facts.filter(F.col("source_file") != files[1]).withColumn(
        "total_amount", F.when(F.col("source_file") == files[0], 0.0).otherwise(F.col("total_amount"))
    )
    file_tables.create(stored, "t_facts", str(tmp_path))
    want = as_multiset(facts.collect())
    for _ in range(2):
        assert as_multiset(models.refresh_fact_files(spark, small, files, "t_facts").collect()) == want


def test_every_status_of_a_load(spark):
    lake = [
        (1.0, "same", None), (1.0, "same", None), (0.0, "same", "z"), (1.0, "twice", None), (1.0, "twice", "a"), (1.0, "never", None),
        (1.0, "part", "a"), (2.0, "part", "b"), (1.0, "uneven", "a"), (1.0, "uneven", "b"), (5.0, "moved", None), (1.0, None, "a"),
    ]
    stored = [
        (-0.0, "same", "z"), (1.0, "same", None), (1.0, "same", None), *[(1.0, "twice", "a"), (1.0, "twice", None)] * 3,
        (2.0, "part", "b"), *[(1.0, "uneven", "a")] * 3, (1.0, "uneven", "b"), (None, "moved", "5.0"), (1.0, None, "a"), (1.0, "gone", "a"),
    ]
    found = warehouse.compare_loads(rows_of(spark, lake), rows_of(spark, stored)).collect()
    assert {r.source_file: (r.lake_rows, r.warehouse_rows, r.status) for r in found} == {
        "same": (3, 3, "ok"), "twice": (2, 6, "repeated"), "never": (1, 0, "missing"), "part": (2, 1, "differs"),
        "uneven": (2, 4, "differs"), "moved": (1, 1, "differs"), None: (1, 1, "ok"), "gone": (0, 1, "unknown"),
    }


def test_repaired_warehouse_equals_the_lake(spark, odd, tmp_path):
    lake = spark.read.parquet(f"{odd}/yellow_trips.parquet")
    part = F.substring("source_file", 17, 7)
    file_tables.create(lake.filter(part != "2019-05"), "t_repaired", str(tmp_path))
    file_tables.append(lake.filter(part == "2019-02"), "t_repaired")
    file_tables.append(lake.limit(1).withColumn("source_file", F.lit("stray")), "t_repaired")
    untouched = spark.table("t_repaired_live").filter(part == "2019-04").collect()
    status = {r.source_file: r.status for r in warehouse.repair_warehouse_loads(spark, odd, "t_repaired").collect()}
    assert set(status.values()) <= {"ok", "missing", "repeated"} and len(status) == lake.select("source_file").distinct().count()
    assert as_multiset(spark.table("t_repaired").collect()) == as_multiset(lake.collect())
    assert spark.table("t_repaired_live").filter(part == "2019-04").collect() == untouched
    again = warehouse.repair_warehouse_loads(spark, odd, "t_repaired").collect()
    assert {r.status for r in again} == {"ok"}
