"""Named tables: external, plain, day-partitioned and clustered layouts.

Every materialised table is written into a new version folder first and the
catalog name is then pointed at it.  Replacing a table therefore never
leaves it empty, and a query may replace the very table it reads.  Tables
are unmanaged (their data lives at an explicit path under a shared root), so
dropping a name never deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.session import run_folder
from farebox.sources.landing import cell_fields, file_headers, header_names


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _quote_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_external(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", options: dict | None = None, schema: StructType | None = None
) -> DataFrame:
    """Name files at ``path`` as a table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))
    return spark.table(name)


def register_external_csv(spark: SparkSession, name: str, paths: str, options: dict | None = None) -> DataFrame:
    """Name headed CSV files as a view without copying them; cells bind by each file's own header.

    An external CSV table binds by position, so ``<name>_files`` holds the cells
    of all files as they stand, ``<name>_headers`` says where each file has which
    column, and the view ``name`` joins the two.  A column that a file lacks is NULL.
    """
    options = {"header": "true", **(options or {})}
    # One row per file, which names it and its header.
    headers = {r.path: header_names(r.header, options) for r in file_headers(spark, paths).collect()}
    if not headers:
        raise FileNotFoundError(f"no CSV file at {paths}")
    columns = {c.lower(): c for own in sorted(headers.values(), reverse=True) for c in own}
    rows = []
    for path, own in headers.items():
        place = {c.lower(): i for i, c in enumerate(own)}
        rows.append((path, [place.get(key) for key in columns]))
    stored = run_folder(spark, "csv_headers")
    spark.createDataFrame(rows, "path string, places array<int>").coalesce(1).write.parquet(stored)
    register_external(spark, f"{name}_headers", stored)
    width = max(map(len, headers.values()))
    register_external(spark, f"{name}_files", paths, "csv", options, cell_fields(width))
    cells = ", ".join(f"_c{i}" for i in range(width))
    selects = ", ".join(f"get(cells, get(places, {i})) AS {_quote_column(c)}" for i, c in enumerate(columns.values()))
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT /*+ BROADCAST(h) */ {selects} "
        f"FROM (SELECT _metadata.file_path AS path, array({cells}) AS cells FROM {_quote(name + '_files')}) f "
        f"JOIN {_quote(name + '_headers')} h ON f.path = h.path"
    )
    return spark.table(name)


def query_view(df: DataFrame, name: str, sql: str, **args) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run parameterised SQL
    over it (``:param`` markers take ``args``)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or None)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table name; the files of an unmanaged table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def replace_table(
    df: DataFrame,
    name: str,
    root: str,
    partition_by: str | None = None,
    cluster_by: Column | None = None,
    partitions: int | None = None,
    spread_by: Column | None = None,
    max_records_per_file: int = 5_000_000,
) -> DataFrame:
    """Materialise ``df`` as table ``name`` stored under ``root``.

    With ``partition_by`` the table gets one folder per value of that column.
    With ``cluster_by`` every written file is sorted by that key as well, and
    ``spread_by`` (a finer column such as the pickup time) orders rows after
    it.  Rows are rebalanced on the partition column: adaptive execution
    splits a day that is too large for one task into several tasks and files
    and merges small days, without a sampling pass over the input.  Files
    hold at most ``max_records_per_file`` rows.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/v_{uuid.uuid4().hex}"
    out = df
    writer_cols = []
    order = ([cluster_by] if cluster_by is not None else []) + ([spread_by] if spread_by is not None else [])
    if partition_by:
        out = out.hint("rebalance", partition_by).sortWithinPartitions(F.col(partition_by), *order)
        writer_cols = [partition_by]
    elif order:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *order).sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists").format("parquet").option("maxRecordsPerFile", max_records_per_file)
    if writer_cols:
        writer = writer.partitionBy(*writer_cols)
    writer.save(path)
    # The schema is declared, so creating the table reads no file footers.
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    location = path.replace("'", "\\'")
    # The new version is complete before it takes the name, so no reader finds an empty table.
    version = f"{name}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {_quote(version)} ({columns}) USING parquet{partitioned} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quote(version)} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"ALTER TABLE {_quote(version)} RENAME TO {_quote(name)}")
    return spark.table(name)


def append_batch(df: DataFrame, name: str, root: str, batch_column: str = "load_id") -> tuple:
    """Append ``df`` to table ``name`` as one new load batch.

    The table is partitioned by ``batch_column``; every call writes a new
    batch, so running twice appends twice.  A new table is created under
    ``root``; an existing one keeps its own location.  Returns the batch id
    and the rows of that batch read back from the table.
    """
    spark = df.sparkSession
    batch = uuid.uuid4().hex
    rows = df.withColumn(batch_column, F.lit(batch))
    writer = rows.write.mode("append").format("parquet").partitionBy(batch_column)
    if not spark.catalog.tableExists(name):
        writer = writer.option("path", f"{root.rstrip('/')}/{name}")
    writer.saveAsTable(name)
    appended = spark.table(name).filter(F.col(batch_column) == batch).drop(batch_column)
    return batch, appended
