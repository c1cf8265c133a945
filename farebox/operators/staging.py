"""Staging and fact models: common trip columns for every service.

``stage`` maps a service's own column names onto the shared staged layout,
``dedupe`` keeps one trip per key, ``union_services`` stacks yellow and green
trips, and ``facts`` keeps trips whose two ends are known zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.zones import bounded_broadcast, join_known_zones, known_zones
from farebox.schemas import STAGED_COLUMNS

# Where each service keeps the staged columns (None: the service lacks it).
SERVICE_COLUMNS = {
    "yellow": {
        "vendor_id": "VendorID",
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "total_amount": "total_amount",
        "payment_type": "payment_type",
        "dispatching_base_num": None,
        "source_file": "source_file",
    },
    "green": {
        "vendor_id": "VendorID",
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "total_amount": "total_amount",
        "payment_type": "payment_type",
        "dispatching_base_num": None,
        "source_file": "source_file",
    },
    "fhv": {
        "vendor_id": None,
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "pickup_location_id": "PUlocationID",
        "dropoff_location_id": "DOlocationID",
        "passenger_count": None,
        "trip_distance": None,
        "fare_amount": None,
        "tip_amount": None,
        "total_amount": None,
        "payment_type": None,
        "dispatching_base_num": "dispatching_base_num",
        "source_file": "source_file",
    },
}

DEFAULT_YEARS = {"yellow": (2019, 2020), "green": (2019, 2020), "fhv": (2019,)}
FACT_ZONE_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
STAGED_NAMES = [c for c, _ in STAGED_COLUMNS]


def _source(df: DataFrame, name: str | None) -> Column | None:
    """Column ``name`` of ``df`` matched without regard to case."""
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(c)
    return None


def common_columns(df: DataFrame, service: str) -> DataFrame:
    """All rows of one service's table, renamed and typed."""
    mapping = SERVICE_COLUMNS[service]
    cols = []
    for name, spark_type in STAGED_COLUMNS:
        if name == "service":
            cols.append(F.lit(service).alias("service"))
            continue
        src = _source(df, mapping[name])
        value = src if src is not None else F.lit(None)
        cols.append(value.cast(spark_type).alias(name))
    return df.select(*cols)


def stage(df: DataFrame, service: str, years=None, is_test_run: bool = False, test_rows: int = 100) -> DataFrame:
    """Rows of one service's table with a listed pickup year, renamed and typed.

    Repeated rows are kept.  ``is_test_run`` keeps any ``test_rows`` rows.
    """
    years = tuple(years or DEFAULT_YEARS[service])
    pickup = _source(df, SERVICE_COLUMNS[service]["pickup_datetime"])
    # Year bounds as a timestamp range, so the filter reaches the scan.
    cond = F.lit(False)
    for y in years:
        cond = cond | (
            (pickup >= F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz"))
            & (pickup < F.lit(f"{y + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
        )
    staged = common_columns(df.filter(cond), service)
    return staged.limit(test_rows) if is_test_run else staged


def dedupe(staged: DataFrame, keys=("vendor_id", "pickup_datetime")) -> DataFrame:
    """One staged row per key value, NULL keys equal to each other.

    Built on a keyed aggregate with map-side combining: a hot key is reduced
    in every task before the shuffle, and each kept row is a whole input row.
    """
    return staged.dropDuplicates(list(keys))


def union_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and green trips under one column set with a service tag."""
    y = yellow.withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}
    ).withColumn("service", F.lit("yellow"))
    g = green.withColumnsRenamed(
        {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"}
    ).withColumn("service", F.lit("green"))
    return y.unionByName(g, allowMissingColumns=True)


def facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips whose pickup and drop-off zones are both known, with
    borough and zone names attached."""
    joined = join_known_zones(staged, zones, "pickup_location_id", "dropoff_location_id")
    return joined.select(*STAGED_NAMES, *FACT_ZONE_COLUMNS)


def late_rows(trips: DataFrame) -> DataFrame:
    """Trips in common columns whose pickup lies outside the month in their file's name.

    ``kind`` is 'late' for a pickup in the month before the file's, else
    'clock_error'.  ``belongs_year`` and ``belongs_month`` are those of the
    pickup for a late trip, and the file's for a clock error, whose own date
    can't be right.
    """
    part = lambda number: F.regexp_extract("source_file", r"_(\d{4})-(\d{2})", number).try_cast("int")
    file_year, file_month = part(1), part(2)
    year, month = F.year("pickup_datetime"), F.month("pickup_datetime")
    months_late = (file_year * 12 + file_month) - (year * 12 + month)
    late = months_late == 1
    return trips.filter(months_late != 0).select(
        *STAGED_NAMES,
        F.when(late, "late").otherwise("clock_error").alias("kind"),
        F.when(late, year).otherwise(file_year).alias("belongs_year"),
        F.when(late, month).otherwise(file_month).alias("belongs_month"),
    )


def reconcile(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per service: staged rows, rows lost to an unknown pickup, rows lost to
    an unknown drop-off, and fact rows.

    Known ids are flagged by broadcast left joins and counted in one
    aggregate, so the staged rows are read once.
    """
    ids = bounded_broadcast(known_zones(zones).select(F.col("LocationID").alias("__known")))
    pu = ids.withColumnRenamed("__known", "__pu_known")
    do = ids.withColumnRenamed("__known", "__do_known")
    flagged = staged.join(pu, F.col("pickup_location_id") == F.col("__pu_known"), "left").join(
        do, F.col("dropoff_location_id") == F.col("__do_known"), "left"
    )
    pickup_known = F.col("__pu_known").isNotNull()
    dropoff_known = F.col("__do_known").isNotNull()
    return flagged.groupBy("service").agg(
        F.count("*").alias("staged"),
        F.count_if(~pickup_known).alias("pickup_unknown"),
        F.count_if(pickup_known & ~dropoff_known).alias("dropoff_unknown"),
        F.count_if(pickup_known & dropoff_known).alias("fact_rows"),
    )
