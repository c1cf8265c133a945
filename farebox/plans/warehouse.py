"""Warehouse jobs: table layouts, loads into warehouse tables, layout reports.

Tables are stored under a fresh folder of the shared checkpoint root unless
a ``root`` is given.  Date-range questions on partitioned layouts filter the
``pickup_date`` partition column, so only the matching day folders are
listed and read; on the plain layouts the same range is a timestamp range on
the pickup time, which the Parquet scan uses to skip row groups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.functions.cleaning import fill_missing, nonzero
from farebox.operators import file_tables, tables
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import checkpoint_root, prepare, run_folder
from farebox.sources.tables import read_table, table_path

log = logging.getLogger("farebox")

YELLOW_NAMES = [c for c, _ in YELLOW_COLUMNS]


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or run_folder(spark, name)


def _yellow(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "yellow_trips")


def _with_pickup_date(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("pickup_date", times.pickup_date(ts))


def create_table_as(
    spark: SparkSession,
    folder: str,
    name: str = "yellow_trips_nonzero_fare",
    query: str | None = None,
    root: str | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Materialise a query over the trips as table ``name``, replacing it.

    ``query`` is Spark SQL over a ``yellow_trips`` view, with ``:name``
    parameters taken from ``args``; by default the trips whose fare is not 0
    (which also drops NULL fares).
    """
    yellow = _yellow(spark, folder)
    if query:
        df = tables.query_view(yellow, "yellow_trips", query, **(args or {}))
    else:
        df = yellow.filter(nonzero("fare_amount"))
    return tables.replace_table(df, name, _root(spark, root, "tables"))


def partitioned_trips(
    spark: SparkSession, folder: str, name: str = "yellow_trips_partitioned", root: str | None = None
) -> DataFrame:
    """Yellow trips as a table with one partition per pickup day."""
    df = _with_pickup_date(_yellow(spark, folder), "tpep_pickup_datetime")
    return tables.replace_table(
        df, name, _root(spark, root, "tables"), partition_by="pickup_date", spread_by=F.col("tpep_pickup_datetime")
    )


def clustered_trips(
    spark: SparkSession, folder: str, name: str = "yellow_trips_clustered", root: str | None = None
) -> DataFrame:
    """Yellow trips partitioned by pickup day, each file sorted by VendorID."""
    df = _with_pickup_date(_yellow(spark, folder), "tpep_pickup_datetime")
    return tables.replace_table(
        df,
        name,
        _root(spark, root, "tables"),
        partition_by="pickup_date",
        cluster_by=F.col("VendorID").asc_nulls_first(),
        spread_by=F.col("tpep_pickup_datetime"),
    )


def partition_stats(spark: SparkSession, folder: str, name: str = "yellow_trips_partitioned") -> DataFrame:
    """Rows per partition of the day-partitioned yellow table, largest first.

    Only the partition column is read, so the scan needs file footers alone.
    """
    table = partitioned_trips(spark, folder, name)
    return (
        table.groupBy("pickup_date")
        .agg(F.count("*").alias("total_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.date_format("pickup_date", "yyyyMMdd"), F.lit("__NULL__")).alias("partition_id"),
            "total_rows",
        )
        .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc())
    )


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with NULL counted as one value."""
    return F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("bigint")), F.lit(0).cast("bigint"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side."""
    names = [c for f in frames for c in f.columns]
    stacked = None
    for f in frames:
        padded = f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in names])
        stacked = padded if stacked is None else stacked.unionByName(padded, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def warehouse_layouts(
    spark: SparkSession,
    folder: str,
    from_date: str = "2019-06-01",
    to_date: str = "2019-06-30",
    vendor: int = 1,
    root: str | None = None,
) -> DataFrame:
    """External, plain, day-partitioned and vendor-clustered copies of the
    yellow trips, each answering the same range questions."""
    yellow = _yellow(spark, folder)
    root = _root(spark, root, "tables")
    layouts = {
        "external": tables.register_external(spark, "yellow_trips_external", table_path(folder, "yellow_trips")),
        "plain": tables.replace_table(yellow, "yellow_trips_plain", root),
        "partitioned": partitioned_trips(spark, folder, "yellow_trips_partitioned", root),
        "clustered": clustered_trips(spark, folder, "yellow_trips_clustered", root),
    }
    rows = []
    for layout, df in layouts.items():
        total = df.agg(F.count("*").alias("rows"))
        in_range = times.filter_days(df, "tpep_pickup_datetime", from_date, to_date).agg(
            _distinct_with_null("VendorID").alias("vendors"),
            F.count_if(F.col("VendorID") == vendor).alias("vendor_trips"),
        )
        rows.append(_one_row(total, in_range).select(F.lit(layout).alias("layout"), "rows", "vendors", "vendor_trips"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def fhv_warehouse_layouts(
    spark: SparkSession,
    folder: str,
    from_date: str = "2019-03-01",
    to_date: str = "2019-03-31",
    root: str | None = None,
) -> DataFrame:
    """External, plain and date-partitioned, base-clustered FHV tables, each
    answering the distinct affiliated base question for a date range."""
    prepare(spark)
    fhv = read_table(spark, folder, "fhv_trips")
    root = _root(spark, root, "tables")
    clustered = tables.replace_table(
        _with_pickup_date(fhv, "pickup_datetime"),
        "fhv_trips_clustered",
        root,
        partition_by="pickup_date",
        cluster_by=F.col("affiliated_base_number").asc_nulls_first(),
        spread_by=F.col("pickup_datetime"),
    )
    layouts = {
        "external": tables.register_external(spark, "fhv_trips_external", table_path(folder, "fhv_trips")),
        "plain": tables.replace_table(fhv, "fhv_trips_plain", root),
        "clustered": clustered,
    }
    rows = []
    for layout, df in layouts.items():
        total = df.agg(F.count("*").alias("rows"))
        bases = times.filter_days(df, "pickup_datetime", from_date, to_date).agg(
            _distinct_with_null("affiliated_base_number").alias("bases")
        )
        rows.append(_one_row(total, bases).select(F.lit(layout).alias("layout"), "rows", F.coalesce("bases", F.lit(0)).cast("bigint").alias("bases")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def layout_report(
    spark: SparkSession,
    folder: str,
    from_date: str = "2019-06-01",
    to_date: str = "2019-06-30",
    root: str | None = None,
) -> DataFrame:
    """Per layout, the files and bytes a date-range query reads, and their
    average size.

    Files are those the scan still reads after partition pruning, taken from
    each surviving row's file metadata.
    """
    yellow = _yellow(spark, folder)
    root = _root(spark, root, "tables")
    layouts = {
        "plain": tables.replace_table(yellow, "yellow_trips_plain", root),
        "partitioned": partitioned_trips(spark, folder, "yellow_trips_partitioned", root),
        "clustered": clustered_trips(spark, folder, "yellow_trips_clustered", root),
    }
    parts = []
    for layout, df in layouts.items():
        touched = times.filter_days(df, "tpep_pickup_datetime", from_date, to_date).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
        ).distinct()
        parts.append(
            touched.agg(
                F.count("*").alias("files"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
            ).select(
                F.lit(layout).alias("layout"),
                "files",
                "bytes",
                F.when(F.col("files") > 0, F.col("bytes") / F.col("files")).alias("avg_file_bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- loads into warehouse tables -------------------------------------------


def _month_file(year: int, month: int) -> str:
    return f"yellow_tripdata_{year:04d}-{month:02d}.csv.gz"


def lake_to_warehouse(
    spark: SparkSession,
    folder: str,
    year: int = 2019,
    month: int = 1,
    name: str = "yellow_trips_warehouse",
    root: str | None = None,
) -> DataFrame:
    """Append one month of yellow lake rows to a warehouse table with NULL
    passenger counts set to 0; returns the rows this run appended."""
    yellow = _yellow(spark, folder).filter(F.col("source_file") == _month_file(year, month))
    before, after = Observation("null_before"), Observation("null_after")
    counted = yellow.observe(before, F.count_if(F.col("passenger_count").isNull()).alias("nulls"))
    rows = fill_missing(counted, "passenger_count", 0).observe(
        after, F.count_if(F.col("passenger_count").isNull()).alias("nulls")
    )
    _, appended = tables.append_batch(rows.select(*YELLOW_NAMES), name, _root(spark, root, "warehouse"))
    log.info(
        "appended %04d-%02d to %s; NULL passenger counts before %s, after %s",
        year, month, name, before.get["nulls"], after.get["nulls"],
    )
    return appended


def load_months(
    spark: SparkSession,
    folder: str,
    year: int = 2019,
    months: tuple = (2, 3),
    name: str = "yellow_trips_loaded",
    root: str | None = None,
) -> DataFrame:
    """Append several months of yellow lake rows unchanged as one job and
    report the number of rows appended."""
    files = [_month_file(year, m) for m in months]
    rows = _yellow(spark, folder).filter(F.col("source_file").isin(files))
    _, appended = tables.append_batch(rows.select(*YELLOW_NAMES), name, _root(spark, root, "warehouse"))
    return appended.agg(F.count("*").alias("rows"))


def _content_sums(rows: DataFrame, columns: list, prefix: str) -> DataFrame:
    """Per source file, its rows and sums of two hashes of each row.

    Sums don't depend on the order of rows, and grow k times when each row
    occurs k times as often.  Both halves of a hash are summed on their own,
    so that no sum overflows.
    """
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    types = dict(rows.dtypes)
    # Adding zero makes the two zeros of floating point one.
    values = [F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c) for c in columns]
    hashes = [F.xxhash64(F.lit(seed), nulls, *values) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return rows.groupBy("source_file").agg(
        F.count("*").alias(f"{prefix}_rows"), F.array(*[F.sum(half) for half in halves]).alias(f"{prefix}_sums")
    )


def compare_loads(lake: DataFrame, stored: DataFrame) -> DataFrame:
    """``source_file, lake_rows, warehouse_rows, status`` for each file of either table.

    ``status`` is 'ok' if both hold the same rows equally often, 'missing' if
    the warehouse has none, 'repeated' if it has exactly the lake's rows, each k
    times as often, 'unknown' if the lake has none, and 'differs' otherwise.
    """
    columns = [c for c in lake.columns if c != "source_file"]
    ours = _content_sums(lake, columns, "lake").withColumnRenamed("source_file", "__file")
    both = _content_sums(stored, columns, "warehouse").join(ours, F.col("source_file").eqNullSafe(F.col("__file")), "full")
    times = F.expr("warehouse_rows div lake_rows")
    same = F.col("warehouse_sums") == F.transform("lake_sums", lambda total: total * times)
    whole = same & (F.col("warehouse_rows") == F.col("lake_rows") * times)
    status = (
        F.when(F.col("lake_rows").isNull(), "unknown")
        .when(F.col("warehouse_rows").isNull(), "missing")
        .when(whole & (times == 1), "ok")
        .when(whole & (times > 1), "repeated")
        .otherwise("differs")
    )
    return both.select(
        F.coalesce("source_file", "__file").alias("source_file"),
        F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"),
        status.alias("status"),
    )


def repair_warehouse_loads(spark: SparkSession, folder: str, name: str = "yellow_trips_by_file") -> DataFrame:
    """Compare a warehouse table with the yellow lake file by file, and put right what differs.

    ``name`` is a table of :mod:`farebox.operators.file_tables`.  Files that
    were appended twice, in part or never get the lake's rows, and files that
    the lake doesn't know go; those found ok are not touched.  Returns what was
    found before the repair, for each file of the lake.
    """
    lake = _yellow(spark, folder)
    checkpoint_root(spark)
    report = compare_loads(lake, spark.table(name)).checkpoint()
    wrong = report.filter(F.col("status") != "ok").select("source_file")
    if not wrong.isEmpty():
        bad = wrong.withColumnRenamed("source_file", "__bad")
        rows = lake.join(F.broadcast(bad), F.col("source_file").eqNullSafe(F.col("__bad")), "left_semi")
        file_tables.replace_files(rows, name, wrong)
    return report.filter(F.col("status") != "unknown")


def external_trip_tables(spark: SparkSession, csv_glob: str, parquet_path: str) -> DataFrame:
    """Register landed green CSV files and a Parquet trip file as external
    tables (no copy) and count the rows of each.

    ``green_csv`` binds cells by each file's own header; the header line is
    not a row and blank lines are skipped.
    """
    prepare(spark)
    green = tables.register_external_csv(spark, "green_csv", csv_glob, {"ignoreLeadingWhiteSpace": "false"})
    yellow = tables.register_external(spark, "yellow_parquet", parquet_path, "parquet")
    return green.agg(F.lit("green_csv").alias("table_name"), F.count("*").alias("rows")).unionByName(
        yellow.agg(F.lit("yellow_parquet").alias("table_name"), F.count("*").alias("rows"))
    )
