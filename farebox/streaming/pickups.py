"""Running pickup counts per day and zone over trips arriving as a stream.

No watermark is set: a late row, however late, still counts in its own day.
The state holds one count per (day, zone), so it grows with the calendar and
the zone list, not with the trips.  Each micro-batch's updated counts are
written to ``<output>/batch_id=<id>`` (replaced on replay); the current
count of a key is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.times import pickup_date
from farebox.session import sql_settings
from farebox.streaming import NEVER_TOO_OLD

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_SCHEMA = "pickup_date date, PULocationID bigint, trips bigint, batch_id bigint"


def daily_zone_counts(trips: DataFrame) -> DataFrame:
    """Pickups per calendar day and pickup zone (NULL zone is its own key)."""
    return trips.groupBy(pickup_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID").agg(
        F.count("*").alias("trips")
    )


def start_daily_zone_pickups(
    spark: SparkSession,
    source: str,
    schema: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rocksdb_state: bool = True,
) -> StreamingQuery:
    """Start the running count over Parquet files arriving in ``source``.

    With ``rocksdb_state`` the counts are kept in the RocksDB state store,
    which holds state on local disk instead of the executor heap; the choice
    is recorded in the checkpoint when the query first starts.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    trips = reader.parquet(source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        daily_zone_counts(trips)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER} if rocksdb_state else {}
    with sql_settings(spark, settings):
        return writer.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every (day, zone) key published so far."""
    published = spark.read.schema(COUNT_SCHEMA).parquet(output)
    return published.groupBy("pickup_date", "PULocationID").agg(F.max_by("trips", "batch_id").alias("trips"))
