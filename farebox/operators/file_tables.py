"""Tables whose rows can be replaced file by file, with one switch from old rows to new.

Rows are stored in loads, by the monthly file that they came from.  A list says
which files of which load count, and the table is a view that joins the two.
A change writes new rows first, which nobody sees, then a new list, and then
points the view at that list in one step of the catalog.  A query sees the
list that was in force when it began; rows that no longer count stay where
they are, so it can finish.  A change that stops before the switch has no
effect and can be repeated.  Only one job may change a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load_id"


def _loads(name: str) -> str:
    return f"{name}_loads"


def _live(name: str) -> str:
    return f"{name}_live"


def create(rows: DataFrame, name: str, root: str, file_column: str = "source_file") -> DataFrame:
    """A new table ``name`` with these rows, instead of any earlier one of that name."""
    spark = rows.sparkSession
    spark.sql(f"DROP VIEW IF EXISTS `{name}`")
    spark.sql(f"DROP VIEW IF EXISTS `{_live(name)}`")
    spark.sql(f"DROP TABLE IF EXISTS `{_loads(name)}`")
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    load = _write(rows, name, file_column, f"{path}/loads")
    _switch(spark, name, _files_of(spark, name, file_column, load), f"{path}/live", "CREATE")
    columns = ", ".join(f"l.`{c}`" for c in rows.columns)
    # The comparison lets Spark read only the loads that the list names.
    spark.sql(
        f"CREATE VIEW `{name}` AS SELECT {columns} FROM `{_loads(name)}` l LEFT SEMI JOIN `{_live(name)}` f "
        f"ON l.{LOAD} = f.{LOAD} AND l.`{file_column}` <=> f.`{file_column}` AND f.file_rows > 0"
    )
    return spark.table(name)


def append(rows: DataFrame, name: str, file_column: str = "source_file") -> None:
    """Add rows; those of a file that is there already come on top."""
    spark = rows.sparkSession
    load = _write(rows, name, file_column)
    _switch(spark, name, spark.table(_live(name)).unionByName(_files_of(spark, name, file_column, load)))


def replace_files(rows: DataFrame, name: str, files: DataFrame, file_column: str = "source_file") -> None:
    """Put ``rows`` in place of all rows of ``files``, a table with their names in ``file_column``.

    Rows of other files are neither read nor written.
    """
    spark = rows.sparkSession
    load = _write(rows, name, file_column)
    live, gone = spark.table(_live(name)), files.select(F.col(file_column).alias("__gone")).distinct()
    kept = live.join(gone, live[file_column].eqNullSafe(F.col("__gone")), "left_anti")
    _switch(spark, name, kept.unionByName(_files_of(spark, name, file_column, load)))


def _write(rows: DataFrame, name: str, file_column: str, path: str | None = None) -> str:
    """Store rows as a new load that does not count yet."""
    load = f"load_{uuid.uuid4().hex}"
    writer = (
        rows.withColumn(LOAD, F.lit(load))
        .hint("rebalance", file_column)
        .write.mode("append").format("parquet").partitionBy(LOAD, file_column)
    )
    (writer.option("path", path) if path else writer).saveAsTable(_loads(name))
    return load


def _files_of(spark: SparkSession, name: str, file_column: str, load: str) -> DataFrame:
    stored = spark.table(_loads(name)).filter(F.col(LOAD) == load)
    return stored.groupBy(LOAD, file_column).agg(F.count("*").alias("file_rows"))


def _switch(spark: SparkSession, name: str, files: DataFrame, folder: str | None = None, how: str = "ALTER") -> None:
    """Write the list of files that count, and make it the one in force."""
    if folder is None:
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{_loads(name)}`")
        folder = details.filter("col_name = 'Location'").first().data_type.rstrip("/").rpartition("/")[0] + "/live"
    path = f"{folder}/{uuid.uuid4().hex}"
    files.write.parquet(path)
    # Altering a view is a single change of the catalog; replacing it would drop it first.
    spark.sql(f"{how} VIEW `{_live(name)}` AS SELECT * FROM parquet.`{path}`")
