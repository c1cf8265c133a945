"""Attach the zone dimension to trips.

The zone lookup is a fixed list of a few hundred city zones.  It is broadcast
only after its row count has been checked against a bound; past the bound the
planner is left to choose a shuffle join, so a larger dimension still works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def prefixed_zones(zones: DataFrame, prefix: str, columns=("Zone", "Borough")) -> DataFrame:
    """The zone table keyed by ``LocationID`` with columns renamed ``prefix_x``."""
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_location_key"),
        *[F.col(c).alias(f"{prefix}_{c.lower()}") for c in columns],
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame, pickup_col: str, how: str = "inner") -> DataFrame:
    """Add ``pickup_zone`` and ``pickup_borough``; inner drops NULL and unmatched ids."""
    z = bounded_broadcast(prefixed_zones(zones, "pickup"))
    joined = trips.join(z, F.col(pickup_col) == F.col("pickup_location_key"), how)
    return joined.drop("pickup_location_key")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, dropoff_col: str, how: str = "left") -> DataFrame:
    """Add ``dropoff_zone`` and ``dropoff_borough``; left keeps unmatched trips."""
    z = bounded_broadcast(prefixed_zones(zones, "dropoff"))
    joined = trips.join(z, F.col(dropoff_col) == F.col("dropoff_location_key"), how)
    return joined.drop("dropoff_location_key")


def join_zone_roles(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Pickup zone required (inner), drop-off zone optional (left)."""
    return join_dropoff_zone(join_pickup_zone(trips, zones, pickup_col), zones, dropoff_col)


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones that name a real place: Borough is not 'Unknown'."""
    return zones.filter(F.col("Borough") != "Unknown")


def join_known_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Trips whose two ends are both known zones, with borough and zone attached.

    Adds ``pickup_borough, pickup_zone, dropoff_borough, dropoff_zone``.
    """
    known = known_zones(zones)
    pu = bounded_broadcast(prefixed_zones(known, "pickup", ("Borough", "Zone")))
    do = bounded_broadcast(prefixed_zones(known, "dropoff", ("Borough", "Zone")))
    return (
        trips.join(pu, F.col(pickup_col) == F.col("pickup_location_key"), "inner")
        .join(do, F.col(dropoff_col) == F.col("dropoff_location_key"), "inner")
        .drop("pickup_location_key", "dropoff_location_key")
    )


def check_unique_key(zones: DataFrame, key: str = "LocationID") -> None:
    """Fail when ``key`` is NULL in any row or repeats."""
    stats = zones.agg(
        F.count("*").alias("rows"),
        F.count(key).alias("present"),
        F.count_distinct(key).alias("distinct"),
    ).first()
    if stats["present"] != stats["rows"]:
        raise ValueError(f"{stats['rows'] - stats['present']} zone rows have a NULL {key}")
    if stats["distinct"] != stats["rows"]:
        raise ValueError(f"{key} repeats: {stats['rows']} rows but {stats['distinct']} distinct keys")
