"""Data-quality reports on loaded trips: per-file validation, cleaning
audits and load profiles.

Each report is one pass of conditional aggregates; repeated rows are found
by grouping on every column, with map-side combining so a heavily repeated
row is counted in each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.session import prepare, run_folder
from farebox.sources.tables import read_table

UNKNOWN_ZONES = (264, 265)
_DAY_SECONDS = 24 * 3600


def _yellow(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "yellow_trips")


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows, repeated rows, late rows, implausible
    durations, distances, fares and locations."""
    yellow = _yellow(spark, folder)
    # Identical rows share every flag, so the flags are evaluated once per
    # distinct row and weighted by its number of copies.
    distinct_rows = yellow.groupBy(*yellow.columns).agg(F.count("*").alias("copies"))
    # A file name without a month gives NULL, so all its rows count as late.
    file_month = F.try_to_timestamp(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("yyyy-MM")).cast("date")
    pickup_month = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    seconds = times.duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    flags = {
        "late_rows": ~pickup_month.eqNullSafe(file_month),
        "negative_durations": seconds < 0,
        "zero_durations": seconds == 0,
        "over_day_durations": seconds > _DAY_SECONDS,
        "zero_distance": F.col("trip_distance") == 0,
        "bad_fares": F.col("fare_amount").isNull() | (F.col("fare_amount") <= 0),
        "unknown_locations": pu.isNull() | do.isNull() | pu.isin(*UNKNOWN_ZONES) | do.isin(*UNKNOWN_ZONES),
    }
    weighted = [
        F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("copies")).otherwise(0)).cast("bigint").alias(name)
        for name, cond in flags.items()
    ]
    return distinct_rows.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("repeated_rows"),
        *weighted,
    )


def cleaning_audit(
    spark: SparkSession, folder: str, source_file: str = "yellow_tripdata_2019-01.csv.gz"
) -> DataFrame:
    """Zero and missing passenger counts of one file before and after each
    cleaning rule (drop zeros keeping NULLs; NULL becomes 0)."""
    rows = _yellow(spark, folder).filter(F.col("source_file") == source_file)
    counts = rows.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        F.count_if(~F.col("passenger_count").eqNullSafe(0)).alias("kept_after_drop"),
        F.count_if(F.coalesce(F.col("passenger_count"), F.lit(0)) == 0).alias("zeros_after_fill"),
    )
    return counts


def batch_profile(
    spark: SparkSession, folder: str, source_file: str = "yellow_tripdata_2019-01.csv.gz"
) -> DataFrame:
    """Per column of one month's load: its type, the row count and NULLs.

    One aggregate computes every NULL count; the single result row is then
    unpivoted into one row per column.
    """
    rows = _yellow(spark, folder).filter(F.col("source_file") == source_file)
    names = rows.columns
    counts = rows.agg(
        F.count("*").alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    )
    types = dict((f.name, f.dataType.simpleString()) for f in rows.schema.fields)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col("__rows").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
            )
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(entries))


DRIFT_NUMBERS = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount", "tip_amount")
DRIFT_CATEGORIES = ("PULocationID", "DOLocationID", "payment_type")


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each tip-model column moved from one monthly file to the next.

    ``drift`` is the greatest distance between the two distributions of a number,
    or the share of a category's rows that changed value, from 0 to 1.  Missing
    values are left out of it and reported as ``null_share``; it is NULL when a
    month has nothing but missing values.

    Trips are counted by value first, so what follows handles distinct values.
    The counts are stored, as the months are taken from them as well.
    """
    file_month = [F.regexp_extract("source_file", r"(\d{4})-(\d{2})", i).try_cast("int") for i in (1, 2)]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in DRIFT_NUMBERS + DRIFT_CATEGORIES
    ])
    counts = (
        _yellow(spark, folder)
        # Before the cells become rows, or each of them would parse the file's name.
        .withColumn("month", file_month[0] * 12 + file_month[1] - 1)
        .filter(F.col("month").isNotNull())
        .select("month", F.inline(cells))
        .groupBy("month", "column", "value")
        .agg(F.count("*").alias("trips"))
    )
    counts_at = run_folder(spark, "value_counts")
    counts.write.parquet(counts_at)
    counts = spark.read.parquet(counts_at)
    # A handful of rows: one for each month.
    months = counts.select("month").distinct().select(
        "month", F.lead("month").over(Window.orderBy("month")).alias("next"), F.lag("month").over(Window.orderBy("month")).alias("before")
    )
    # Each count stands in its own month and, as the earlier one, in the next.
    sides = F.array(
        F.struct(F.col("month").alias("at"), F.col("trips").alias("new"), F.lit(0).cast("bigint").alias("old")),
        F.struct(F.col("next").alias("at"), F.lit(0).cast("bigint").alias("new"), F.col("trips").alias("old")),
    )
    both = (
        counts.join(F.broadcast(months), "month")
        .select("column", "value", F.inline(sides))
        .groupBy("at", "column", "value")
        .agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    )
    group, known = Window.partitionBy("at", "column"), F.col("value").isNotNull()
    below = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trips = lambda side: F.when(known, F.col(side)).otherwise(0)
    total = lambda side: F.nullif(F.sum(trips(side)).over(group), F.lit(0))
    distance = F.sum(trips("new")).over(below) / total("new") - F.sum(trips("old")).over(below) / total("old")
    change = trips("new") / total("new") - trips("old") / total("old")
    moved = both.select("at", "column", "value", "new", F.abs(distance).alias("distance"), F.abs(change).alias("change"))
    drift = F.when(F.col("column").isin(*DRIFT_CATEGORIES), F.sum("change") / 2).otherwise(F.max("distance"))
    return (
        moved.groupBy("at", "column")
        .agg(
            (F.sum(F.when(~known, F.col("new")).otherwise(0)) / F.sum("new")).alias("null_share"),
            F.round(drift, 9).alias("drift"),
        )
        .join(F.broadcast(months.filter(F.col("before").isNotNull()).select(F.col("month").alias("at"))), "at")
        .select(F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "column", "null_share", "drift")
    )
