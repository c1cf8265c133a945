"""Files keep every value: exports, archives and external CSV tables."""

from datetime import datetime

import pytest

from farebox.operators import sinks, tables


@pytest.mark.parametrize("fmt", sorted(sinks.FORMATS))
def test_export_keeps_text_and_fractions(spark, tmp_path, fmt):
    rows = [
        (1, "", datetime(2019, 1, 1, 0, 0, 0, 500_000)),
        (2, None, datetime(2019, 1, 1)),
        (3, 'two\nlines, "quoted" \\', None),
        (4, "  spaces  ", datetime(2019, 1, 1, 23, 59, 59)),
        (5, "carriage\r\nreturn", None),
        (6, 'ends in a backslash, \\', None),
    ]
    schema = "id int, text string, time timestamp_ntz"
    path = f"{tmp_path}/out"
    sinks.write_format(spark.createDataFrame(rows, schema), path, fmt)
    got = sinks.read_format(spark, path, fmt, schema).orderBy("id").collect()
    assert [tuple(r) for r in got] == rows


def test_external_csv_binds_by_header(spark, tmp_path):
    files = {"a.csv": "id,name\n1,one\n", "b.csv": "NAME,id\ntwo,2\n\n", "c.csv": "id\n3\n", "d.csv": "id,name\n4,four\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    got = tables.register_external_csv(spark, "headed_files", f"{tmp_path}/*.csv")
    assert sorted(tuple(r) for r in got.select("id", "name").collect()) == [("1", "one"), ("2", "two"), ("3", None), ("4", "four")]


def test_external_csv_is_one_table_for_all_headers(spark, tmp_path, capsys):
    # Invented files that all differ in their header.
    for number in range(12):
        (tmp_path / f"{number}.csv").write_text(f"own_{number},id\nx,{number}\n")
    named = lambda: {t.name for t in spark.catalog.listTables() if t.name.startswith("many_headers")}
    got = tables.register_external_csv(spark, "many_headers", f"{tmp_path}/*.csv")
    got.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert sorted(int(r.id) for r in got.select("id").collect()) == list(range(12))
    before = named()
    assert tables.register_external_csv(spark, "many_headers", f"{tmp_path}/1*.csv").count() == 3
    assert named() == before
