"""Staging, dimension and fact models and the reports built on them.

Models are functions from input tables to DataFrames; the jobs here
materialise them as named tables (replacing earlier versions) and read them
back, so later reports start from the stored model instead of recomputing
staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import file_tables, staging, tables
from farebox.operators.zones import check_unique_key, join_known_zones
from farebox.session import prepare, run_folder
from farebox.sources.tables import read_table

SERVICE_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def _root(spark: SparkSession, root: str | None) -> str:
    return root or run_folder(spark, "models")


def staged(spark: SparkSession, folder: str, service: str, years=None, is_test_run: bool = False) -> DataFrame:
    """The staged rows of one service (not materialised)."""
    prepare(spark)
    return staging.stage(read_table(spark, folder, SERVICE_TABLES[service]), service, years, is_test_run)


def stage_trips(
    spark: SparkSession,
    folder: str,
    service: str = "yellow",
    years=None,
    is_test_run: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Stage one service's trips under the common columns, as a table."""
    df = staged(spark, folder, service, years, is_test_run)
    return tables.replace_table(df, f"stg_{service}_trips", _root(spark, root))


def dedupe_trips(
    spark: SparkSession,
    folder: str,
    service: str = "yellow",
    years=None,
    keys=("vendor_id", "pickup_datetime"),
) -> DataFrame:
    """One staged trip per key (NULL keys equal), the optional dedupe step."""
    return staging.dedupe(staged(spark, folder, service, years), keys)


def dim_zones(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The typed zone dimension, published only when LocationID is unique."""
    prepare(spark)
    zones = read_table(spark, folder, "taxi_zones").select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string"),
        F.col("Zone").cast("string"),
        F.col("service_zone").cast("string"),
    )
    check_unique_key(zones, "LocationID")
    return tables.replace_table(zones, "dim_zones", _root(spark, root))


def union_services(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow and green trips stacked with a service tag, repeats kept."""
    prepare(spark)
    stacked = staging.union_services(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "green_trips"))
    return stacked.select(
        "service", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "ehail_fee", "trip_type", "source_file",
    )


def trip_facts(
    spark: SparkSession, folder: str, years=(2019, 2020), dedupe: bool = False, files: tuple | None = None
) -> DataFrame:
    """Staged yellow and green trips with both zones known, of all monthly files or only of ``files``."""
    zones = read_table(spark, folder, "taxi_zones")
    parts = []
    for service in ("yellow", "green"):
        s = staged(spark, folder, service, years)
        if files is not None:
            s = s.filter(F.col("source_file").isin(*files))
        parts.append(staging.dedupe(s) if dedupe else s)
    return staging.facts(parts[0].unionByName(parts[1]), zones)


def fact_trips(
    spark: SparkSession, folder: str, years=(2019, 2020), dedupe: bool = False, root: str | None = None
) -> DataFrame:
    """Staged yellow and green trips with both zones known, as a table."""
    return tables.replace_table(trip_facts(spark, folder, years, dedupe), "fact_trips", _root(spark, root))


def refresh_fact_files(
    spark: SparkSession,
    folder: str,
    files: tuple = ("yellow_tripdata_2019-02.csv.gz", "yellow_tripdata_2019-03.csv.gz"),
    name: str = "fact_trips_by_file",
    years=(2019, 2020),
) -> DataFrame:
    """Replace the fact rows of monthly files that were sent again.

    ``name`` is a table of :mod:`farebox.operators.file_tables`.  Rows belong
    to the file in ``source_file``, whatever month they were picked up in; those
    of other files are not touched.  Readers see the old rows of all the files
    or the new ones, and a stopped run can be repeated.
    """
    rows = trip_facts(spark, folder, years, files=files)
    file_tables.replace_files(rows, name, spark.createDataFrame([(f,) for f in files], "source_file string"))
    return spark.table(name)


def fact_fhv_trips(spark: SparkSession, folder: str, years=(2019,), root: str | None = None) -> DataFrame:
    """Staged FHV trips with both zones known, as a table (no dedupe)."""
    zones = read_table(spark, folder, "taxi_zones")
    df = staging.facts(staged(spark, folder, "fhv", years), zones)
    return tables.replace_table(df, "fact_fhv_trips", _root(spark, root))


def late_row_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The late and clock-error trips of every monthly file, with the month they belong to."""
    prepare(spark)
    parts = [staging.common_columns(read_table(spark, folder, table), service) for service, table in SERVICE_TABLES.items()]
    return staging.late_rows(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def known_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All yellow trips whose two ends are known zones, zone names attached."""
    prepare(spark)
    yellow = read_table(spark, folder, "yellow_trips")
    joined = join_known_zones(yellow, read_table(spark, folder, "taxi_zones"), "PULocationID", "DOLocationID")
    return joined.select(*yellow.columns, *staging.FACT_ZONE_COLUMNS)


def service_share(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trips and percentage share per service in the trip fact table."""
    facts = fact_trips(spark, folder, root=root)
    per_service = facts.groupBy("service").agg(F.count("*").alias("trips"))
    # One row per service: the window sums a handful of rows.
    total = F.sum("trips").over(Window.partitionBy())
    return per_service.select("service", "trips", (F.lit(100.0) * F.col("trips") / total).alias("pct"))


def trips_per_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fact rows per service and pickup month, busiest first."""
    both = fact_trips(spark, folder, root=root).unionByName(fact_fhv_trips(spark, folder, root=root))
    return (
        both.groupBy(
            "service",
            F.year("pickup_datetime").alias("year"),
            F.month("pickup_datetime").alias("month"),
        )
        .agg(F.count("*").alias("trips"))
        .orderBy(F.col("trips").desc(), "service", "year", "month")
    )


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: staged rows = unknown pickups + unknown drop-offs + facts."""
    prepare(spark)
    zones = read_table(spark, folder, "taxi_zones")
    parts = [staged(spark, folder, s) for s in ("yellow", "green", "fhv")]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return staging.reconcile(stacked, zones)


# --- dashboard tables over the facts -------------------------------------------


def daily_zone_revenue(spark: SparkSession, folder: str, years=(2019, 2020)) -> DataFrame:
    """Trips and fare, tip and total amounts per service, pickup day and
    pickup zone of the yellow and green facts.

    Facts are aggregated by zone id before the zone name is attached, so the
    hot pickup zone is combined in every task before the shuffle.
    """
    prepare(spark)
    parts = [staged(spark, folder, s, years) for s in ("yellow", "green")]
    zones = read_table(spark, folder, "taxi_zones")
    facts = staging.facts(parts[0].unionByName(parts[1]), zones)
    return facts.groupBy(
        "service",
        F.to_date("pickup_datetime").alias("pickup_date"),
        "pickup_location_id",
        "pickup_borough",
        "pickup_zone",
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.sum("total_amount").alias("total_amount"),
    )


def payment_mix_by_month(spark: SparkSession, folder: str, years=(2019, 2020)) -> DataFrame:
    """Trips per payment type with its share of the month, per service and
    pickup month of the staged yellow and green trips (NULL type included)."""
    prepare(spark)
    parts = [staged(spark, folder, s, years) for s in ("yellow", "green")]
    per_type = (
        parts[0]
        .unionByName(parts[1])
        .groupBy(
            "service",
            F.year("pickup_datetime").alias("year"),
            F.month("pickup_datetime").alias("month"),
            "payment_type",
        )
        .agg(F.count("*").alias("trips"))
    )
    # At most a few payment types per month: the window sums a handful of rows.
    month_total = F.sum("trips").over(Window.partitionBy("service", "year", "month"))
    return per_type.withColumn("share", F.col("trips") / month_total)


def hourly_pickup_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service, weekday (1 = Sunday) and hour of pickup over all four
    trip tables, raw rows included."""
    prepare(spark)
    sources = {
        "yellow": ("yellow_trips", "tpep_pickup_datetime"),
        "green": ("green_trips", "lpep_pickup_datetime"),
        "fhv": ("fhv_trips", "pickup_datetime"),
        "fhvhv": ("fhvhv_trips", "pickup_datetime"),
    }
    out = None
    for service, (table, ts) in sources.items():
        part = (
            read_table(spark, folder, table)
            .groupBy(F.dayofweek(ts).alias("weekday"), F.hour(ts).alias("hour"))
            .agg(F.count("*").alias("trips"))
            .select(F.lit(service).alias("service"), "weekday", "hour", "trips")
        )
        out = part if out is None else out.unionByName(part)
    return out


def zone_pair_flows(spark: SparkSession, folder: str, years=(2019, 2020)) -> DataFrame:
    """Origin-destination matrix of the yellow and green facts: trips, exact
    median duration (minutes) and exact median distance per pickup and
    drop-off zone pair."""
    from farebox.functions.ordinal import exact_middle_by
    from farebox.functions.times import duration_minutes

    prepare(spark)
    parts = [staged(spark, folder, s, years) for s in ("yellow", "green")]
    facts = staging.facts(parts[0].unionByName(parts[1]), read_table(spark, folder, "taxi_zones"))
    pair = ["pickup_location_id", "dropoff_location_id"]
    flows = facts.select(
        *pair,
        "pickup_zone",
        "dropoff_zone",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes"),
        "trip_distance",
    )
    counts = flows.groupBy(*pair, "pickup_zone", "dropoff_zone").agg(F.count("*").alias("trips"))
    minutes = exact_middle_by(flows, pair, "minutes").withColumnRenamed("median", "median_minutes")
    miles = exact_middle_by(flows, pair, "trip_distance").withColumnRenamed("median", "median_distance")
    return counts.join(minutes, pair, "left").join(miles, pair, "left")


def base_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips per dispatching base and pickup day, with the day's share of
    the base's trips in that month."""
    prepare(spark)
    fhv = read_table(spark, folder, "fhv_trips")
    per_day = fhv.groupBy("dispatching_base_num", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("trips")
    )
    # The window runs over the per-day counts of one base and month: at most
    # 31 rows per group.
    month = Window.partitionBy("dispatching_base_num", F.trunc("pickup_date", "month"))
    return per_day.withColumn("month_share", F.col("trips") / F.sum("trips").over(month))
