"""Trip questions answered over the trip tables.

Each job takes the session, the folder holding the input tables and its own
parameters, and returns a lazy DataFrame.  Filters are written on the raw
columns so they reach the Parquet scan; zone names are attached after the
trips are aggregated by location id, so the join sees a few hundred rows
instead of every trip and a hot pickup zone costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import times
from farebox.functions.cleaning import all_null, is_in
from farebox.operators import zones as zone_ops
from farebox.schemas import GREEN_CSV_COLUMNS
from farebox.session import prepare
from farebox.sources.tables import read_table


GREEN_CSV_NAMES = [c for c, _ in GREEN_CSV_COLUMNS]


def _tables(spark: SparkSession, folder: str, *names: str):
    prepare(spark)
    return [read_table(spark, folder, n) for n in names]


# --- green trips ----------------------------------------------------------


def trips_in_window(
    spark: SparkSession,
    folder: str,
    start: str = "2019-01-15 00:00:00",
    end: str = "2019-01-16 00:00:00",
    both_ends: bool = False,
) -> DataFrame:
    """Green pickups in the closed window [start, end]; optionally drop-offs too."""
    (green,) = _tables(spark, folder, "green_trips")
    cond = times.in_window("lpep_pickup_datetime", start, end)
    if both_ends:
        cond = cond & times.in_window("lpep_dropoff_datetime", start, end)
    return green.filter(cond).agg(F.count("*").alias("trips"))


def max_distance_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Longest green trip distance per pickup day, longest first (NULL first)."""
    (green,) = _tables(spark, folder, "green_trips")
    return (
        green.groupBy(times.truncate_day("lpep_pickup_datetime").alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_distance"))
        .orderBy(F.col("max_distance").desc_nulls_first(), F.col("pickup_day").asc())
    )


def trips_by_passengers(
    spark: SparkSession,
    folder: str,
    start: str = "2019-01-01 00:00:00",
    end: str = "2019-01-02 00:00:00",
    sizes: tuple = (2, 3),
) -> DataFrame:
    """Green trips per listed party size within [start, end]."""
    (green,) = _tables(spark, folder, "green_trips")
    return (
        green.filter(
            times.in_window("lpep_pickup_datetime", start, end)
            & is_in("passenger_count", sizes)
        )
        .groupBy("passenger_count")
        .agg(F.count("*").alias("trips"))
    )


def tips_from_zone(spark: SparkSession, folder: str, zone: str = "Pinecrest Commons") -> DataFrame:
    """Every green trip from a named pickup zone, its destination and tip.

    Largest tip first with NULL tips first, as a Postgres listing orders them.
    """
    green, zones = _tables(spark, folder, "green_trips", "taxi_zones")
    # Only the ids carrying the name are needed on the pickup side; they are
    # a handful of rows, so the trips are filtered by a broadcast semi-join.
    pickup_ids = zones.filter(F.col("Zone") == zone).select(
        F.col("LocationID").alias("pu_id"), F.col("Zone").alias("puzone")
    )
    trips = green.select("PULocationID", "DOLocationID", "tip_amount").join(
        zone_ops.bounded_broadcast(pickup_ids), F.col("PULocationID") == F.col("pu_id"), "inner"
    )
    dropoff = zone_ops.bounded_broadcast(
        zones.select(F.col("LocationID").alias("do_id"), F.col("Zone").alias("dozone"))
    )
    return (
        trips.join(dropoff, F.col("DOLocationID") == F.col("do_id"), "left")
        .select(
            "puzone",
            "dozone",
            F.col("tip_amount").alias("tip"),
            "PULocationID",
            "DOLocationID",
        )
        # Trailing keys only break ties (their order is free); they let the
        # range partitioner split a value shared by many trips, such as 0.
        .orderBy(F.col("tip").desc_nulls_first(), "PULocationID", "DOLocationID", "dozone")
    )


def trips_with_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with pickup zone (required) and drop-off zone (optional)."""
    green, zones = _tables(spark, folder, "green_trips", "taxi_zones")
    joined = zone_ops.join_zone_roles(green, zones, "PULocationID", "DOLocationID")
    return joined.select(
        *GREEN_CSV_NAMES, "source_file", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"
    )


# --- FHV trips ------------------------------------------------------------


def base_trip_count(
    spark: SparkSession,
    folder: str,
    start: str = "2019-03-01",
    end: str = "2019-03-31",
    bases: tuple = ("B94678", "B93601"),
) -> DataFrame:
    """FHV trips of listed bases whose drop-off time lies in [start, end]."""
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return fhv.filter(
        times.in_window("dropoff_datetime", start, end) & is_in("dispatching_base_num", bases)
    ).agg(F.count("*").alias("trips"))


def trips_without_locations(spark: SparkSession, folder: str) -> DataFrame:
    """FHV trips with neither pickup nor drop-off location."""
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return fhv.agg(
        F.count_if(all_null("PUlocationID", "DOlocationID")).alias("trips")
    )


def _fhv_on_days(fhv: DataFrame, from_date, to_date) -> DataFrame:
    if from_date is None and to_date is None:
        return fhv
    return fhv.filter(times.on_days("pickup_datetime", from_date or "0001-01-01", to_date or "9999-12-30"))


def affiliated_bases(spark: SparkSession, folder: str, from_date=None, to_date=None) -> DataFrame:
    """Distinct affiliated bases (NULL is a value), overall or for pickup days."""
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return _fhv_on_days(fhv, from_date, to_date).select("affiliated_base_number").distinct()


def count_affiliated_bases(spark: SparkSession, folder: str, from_date=None, to_date=None) -> DataFrame:
    """Exact number of distinct non-NULL affiliated bases."""
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return _fhv_on_days(fhv, from_date, to_date).agg(
        F.count_distinct("affiliated_base_number").alias("bases")
    )


def fhv_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All FHV trips and the distinct non-NULL dispatching bases."""
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return fhv.agg(
        F.count("*").alias("trips"), F.count_distinct("dispatching_base_num").alias("bases")
    )


def approx_distinct_bases(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct dispatching and affiliated bases per pickup month.

    HyperLogLog++ sketches merge map-side, so a month of any size costs one
    small shuffle of sketches.
    """
    (fhv,) = _tables(spark, folder, "fhv_trips")
    return fhv.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(
        F.approx_count_distinct("dispatching_base_num", relative_sd).alias("dispatching_bases"),
        F.approx_count_distinct("affiliated_base_number", relative_sd).alias("affiliated_bases"),
    )


# --- high-volume FHV trips ------------------------------------------------


def trips_on_day(spark: SparkSession, folder: str, day: str = "2021-06-15") -> DataFrame:
    """High-volume FHV pickups on one calendar day."""
    (hv,) = _tables(spark, folder, "fhvhv_trips")
    return hv.filter(times.on_days("pickup_datetime", day, day)).agg(F.count("*").alias("trips"))


def longest_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest signed duration in hours over all high-volume FHV trips."""
    (hv,) = _tables(spark, folder, "fhvhv_trips")
    return hv.agg(F.max(times.duration_hours("pickup_datetime", "dropoff_datetime")).alias("hours"))


def trips_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Every high-volume FHV trip with whole-hour duration, shortest first."""
    (hv,) = _tables(spark, folder, "fhvhv_trips")
    return hv.select(
        "pickup_datetime",
        "dropoff_datetime",
        times.duration_whole_hours("pickup_datetime", "dropoff_datetime").alias("duration"),
        "PULocationID",
        "DOLocationID",
    ).orderBy(
        # Most trips share a few whole-hour values; the pickup and drop-off
        # times only break ties, so a hot value is range-split over tasks.
        F.col("duration").asc_nulls_last(),
        "pickup_datetime",
        "dropoff_datetime",
    )


def _pickups_per_zone_name(spark: SparkSession, folder: str) -> DataFrame:
    hv, zones = _tables(spark, folder, "fhvhv_trips", "taxi_zones")
    # Count by location id first: the partial aggregate collapses every task's
    # rows to at most one row per zone before anything is shuffled or joined.
    per_id = hv.groupBy("PULocationID").agg(F.count("*").alias("n"))
    z = zone_ops.bounded_broadcast(zones.select("LocationID", "Zone"))
    return (
        per_id.join(z, per_id["PULocationID"] == z["LocationID"], "inner")
        .groupBy("Zone")
        .agg(F.sum("n").cast("bigint").alias("nb_pickup"))
    )


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """High-volume FHV pickups per zone name (ids sharing a name merge), most first."""
    return _pickups_per_zone_name(spark, folder).orderBy(
        F.col("nb_pickup").desc(), F.col("Zone").asc()
    )


def top_k_pickup_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k zone names with most pickups, NULL name skipped, ties by name."""
    per_zone = _pickups_per_zone_name(spark, folder).filter(F.col("Zone").isNotNull())
    top = per_zone.orderBy(F.col("nb_pickup").desc(), F.col("Zone").asc()).limit(k)
    # At most k rows remain, so one window over them is cheap.
    w = Window.orderBy(F.col("nb_pickup").desc(), F.col("Zone").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Zone", "nb_pickup")


# --- yellow trips ---------------------------------------------------------


def vendors_in_range(
    spark: SparkSession, folder: str, from_date: str = "2019-06-01", to_date: str = "2019-06-30"
) -> DataFrame:
    """Distinct vendors (NULL is a value) with pickups on the days of a range."""
    (yellow,) = _tables(spark, folder, "yellow_trips")
    return yellow.filter(times.on_days("tpep_pickup_datetime", from_date, to_date)).select("VendorID").distinct()


def vendor_trip_count(
    spark: SparkSession,
    folder: str,
    from_date: str = "2019-06-01",
    to_date: str = "2020-12-31",
    vendor: int = 1,
) -> DataFrame:
    """One vendor's trips with a pickup date in [from_date, to_date]."""
    (yellow,) = _tables(spark, folder, "yellow_trips")
    return yellow.filter(
        times.on_days("tpep_pickup_datetime", from_date, to_date) & (F.col("VendorID") == vendor)
    ).agg(F.count("*").alias("trips"))


def approx_duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile duration (minutes) per pickup zone.

    Quantile sketches merge map-side, so the hot pickup zone is summarised in
    every task before the shuffle instead of landing whole on one reducer.
    """
    (yellow,) = _tables(spark, folder, "yellow_trips")
    minutes = times.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (
        yellow.groupBy("PULocationID")
        .agg(F.count("*").alias("trips"), q.alias("q"))
        .select(
            "PULocationID",
            "trips",
            F.col("q")[0].alias("p50_minutes"),
            F.col("q")[1].alias("p90_minutes"),
        )
    )


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any n yellow trips."""
    (yellow,) = _tables(spark, folder, "yellow_trips")
    return yellow.limit(n)


def sample_trips(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row, repeats separately, kept with probability f.

    Whether a row is kept depends on the seed, its file and its place in the
    file, so the sample is the same however the files are split into tasks.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    (yellow,) = _tables(spark, folder, "yellow_trips")
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return yellow.where(F.pmod(drawn, F.lit(2**53)) < F.lit(int(fraction * 2**53))).select(*yellow.columns)


def monthly_service_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips per service and pickup month over all four trip tables."""
    sources = {
        "yellow": ("yellow_trips", "tpep_pickup_datetime"),
        "green": ("green_trips", "lpep_pickup_datetime"),
        "fhv": ("fhv_trips", "pickup_datetime"),
        "fhvhv": ("fhvhv_trips", "pickup_datetime"),
    }
    prepare(spark)
    parts = []
    for service, (table, ts) in sources.items():
        df = read_table(spark, folder, table)
        # Aggregate each table before the union: only month totals move.
        parts.append(
            df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count("*").alias("trips"))
            .select(F.lit(service).alias("service"), "year", "month", "trips")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def peak_trips_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """The most FHV trips that each base had under way at once, by pickup day.

    A trip sent twice counts once, and one without a later drop-off never.  A
    trip that ends as another starts doesn't overlap it.

    Trips under way are pickups less drop-offs so far.  They are summed within
    each hour of a base and carried from hour to hour, so that no task has to
    put all trips of a large base in order.
    """
    prepare(spark)
    trips = read_table(spark, folder, "fhv_trips").distinct().filter("dropoff_datetime > pickup_datetime")
    moments = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    )
    base = F.col("dispatching_base_num")
    changes = (
        trips.select(base, F.inline(moments))
        .groupBy(base, "at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumn("hour", F.floor(times.epoch_seconds("at") / 3600))
    )
    earlier = Window.partitionBy("of_base").orderBy("from_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        changes.groupBy(base.alias("of_base"), F.col("hour").alias("from_hour"))
        .agg(F.sum("change").alias("change"))
        .select("of_base", "from_hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    )
    so_far = Window.partitionBy(base, "hour").orderBy("at")
    under_way = changes.withColumn("peak_trips", F.sum("change").over(so_far)).join(
        carried, base.eqNullSafe(F.col("of_base")) & (F.col("hour") == F.col("from_hour"))
    ).withColumn("peak_trips", F.col("peak_trips") + F.col("carried"))
    return (
        under_way.filter(F.col("started") > 0)
        .groupBy(base, F.to_date("at").alias("pickup_date"))
        .agg(
            F.sum("started").alias("trips"),
            F.max("peak_trips").alias("peak_trips"),
            F.min(F.struct(-F.col("peak_trips"), "at"))["at"].alias("peak_at"),
        )
    )
