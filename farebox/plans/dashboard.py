"""From landed CSV files to the dashboard's trips per service and month, in one run.

Every file goes through the lake and the fact table of its service once.  What
it adds to the figures is kept per file, so that a later run works on new files
only and adds theirs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import file_tables, sinks, staging
from farebox.plans.ingest import RunReport, landed_files
from farebox.schemas import LAYOUTS
from farebox.session import prepare, run_folder
from farebox.sources.csv_lines import stage_files
from farebox.sources.tables import read_table

log = logging.getLogger("farebox")

#: The fact table of each service.
FACT_TABLES = {"green": "landed_fact_trips", "fhv": "landed_fact_fhv_trips"}

_FIGURES = "file_name string, service string, status string, year int, month int, trips bigint"


def _load_service(spark: SparkSession, service: str, lines: DataFrame, zones: DataFrame, root: str, first: bool) -> DataFrame:
    """Take new files of one service to its lake and fact table; what each adds to the figures."""
    files = landed_files(lines)
    staged = stage_files(lines, LAYOUTS[service], run_folder(spark, "staged_csv"))
    stem = F.regexp_extract("file_name", r"([^/]+?)(\.csv)?(\.gz)?$", 1)
    (
        # A file that is loaded again replaces its own folder.
        staged.rows.withColumn("source_stem", stem).hint("rebalance", "source_stem")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_stem")
        .parquet(f"{root}/lake/{service}")
    )
    rows = staged.rows.withColumnRenamed("file_name", "source_file")
    facts, name = staging.facts(staging.stage(rows, service), zones), FACT_TABLES[service]
    loaded = files.withColumnRenamed("file_name", "source_file")
    if first:
        file_tables.create(facts, name, f"{root}/tables")
    else:
        file_tables.replace_files(facts, name, loaded)
    months = (
        spark.table(name).join(loaded, "source_file", "left_semi")
        .groupBy(
            F.col("source_file").alias("file_name"), F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
        )
        .agg(F.count("*").alias("trips"))
    )
    rejected = staged.rejected.select("file_name", F.lit("rejected").alias("status"))
    return files.join(rejected, "file_name", "left").join(months, "file_name", "left").select(
        "file_name", F.lit(service).alias("service"), F.coalesce("status", F.lit("loaded")).alias("status"), "year", "month",
        F.coalesce("trips", F.lit(0)).alias("trips"),
    )


def add_figures(figures: DataFrame, ledger: str) -> None:
    """Store the figures of new files, a few rows for each, at once or not at all.

    Only these rows go to one task; what they are made from stays spread.
    """
    figures.repartition(1).write.mode("append").parquet(ledger)


def run_landing_to_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> RunReport:
    """Take landed files that are new to ``root`` to the lake, the fact tables and the figures.

    Files are known by name.  Rejected files are reported, and add nothing.  A
    file's figures are stored last, so a stopped run is repeated for its files,
    whose rows then replace those already written.
    """
    prepare(spark)
    root = root or run_folder(spark, "dashboard")
    ledger = f"{root}/file_figures"
    first = not sinks.path_exists(spark, f"{ledger}/_SUCCESS")
    lines, zones = read_table(spark, folder, "csv_lines"), read_table(spark, folder, "taxi_zones")
    if not first:
        lines = lines.join(spark.read.schema(_FIGURES).parquet(ledger).select("file_name").distinct(), "file_name", "left_anti")
    if first or not lines.isEmpty():
        parts = [
            _load_service(spark, service, lines.filter(F.col("file_name").startswith(f"{service}/")), zones, root, first)
            for service in LAYOUTS
        ]
        add_figures(parts[0].unionByName(parts[1]), ledger)
    figures = spark.read.schema(_FIGURES).parquet(ledger)
    rejected = sorted(r.file_name for r in figures.filter("status = 'rejected'").select("file_name").collect())
    months = figures.filter("trips > 0").groupBy("service", "year", "month").agg(F.sum("trips").alias("trips"))
    months.write.mode("overwrite").parquet(f"{root}/trips_per_month")
    log.info("dashboard figures in %s; rejected %s", root, rejected)
    return RunReport(spark.read.schema(months.schema).parquet(f"{root}/trips_per_month"), {"root": root, "rejected_files": rejected})


def landing_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service and pickup month of all landed files."""
    return run_landing_to_dashboard(spark, folder).output
