"""Convert green CSV files as they land in a watched folder.

The folder is a file stream source: every new file is read once as a binary
record, split into numbered lines and parsed by the batch converter rules
(:mod:`farebox.sources.csv_lines`).  Progress is kept in the checkpoint, so
a stopped job resumes with the files it has not committed, and a file that
lands again under a name already seen is ignored.

Each micro-batch writes its accepted rows to ``<lake>/batch=<id>`` and its
rejected files' problems to ``<quarantine>/batch=<id>``, replacing those
folders: a batch replayed after a failure rewrites the same folders, so
every file reaches the lake exactly once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.schemas import GREEN_LAYOUT, ddl
from farebox.session import run_folder
from farebox.sources.csv_lines import parse_files, stage_files
from farebox.sources.landing import split_file_lines
from farebox.streaming import NEVER_TOO_OLD

log = logging.getLogger("farebox")

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LAKE_SCHEMA = ddl(GREEN_LAYOUT.columns) + ", file_name string"


def start_green_landing(
    spark: SparkSession,
    landing: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 16 * 2**30,
) -> StreamingQuery:
    """Start the conversion stream; ``available_now`` stops once caught up.

    A batch takes files up to ``max_bytes_per_trigger``, however many they are,
    so that small files don't need a batch for every few of them.  With
    ``max_files_per_trigger`` their number is the limit instead.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NEVER_TOO_OLD)
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = reader.load(landing)

    def convert(batch: DataFrame, batch_id: int) -> None:
        lines = split_file_lines(batch.select("path", "content"), landing)
        staged = stage_files(lines, GREEN_LAYOUT, run_folder(spark, "staged_csv"))
        staged.rows.write.mode("overwrite").parquet(f"{lake}/batch={batch_id}")
        # Only the files that turned out bad are parsed again, for their problems.
        bad = lines.join(staged.rejected.select("file_name"), "file_name", "left_semi")
        problems = parse_files(bad, GREEN_LAYOUT).problems()
        problems.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        # One name per rejected file of this batch.
        rejected = sorted(r.file_name for r in staged.rejected.select("file_name").collect())
        if rejected:
            log.warning("batch %s quarantined %s", batch_id, rejected)

    writer = files.writeStream.foreachBatch(convert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def converted_rows(spark: SparkSession, lake: str) -> DataFrame:
    """All rows the stream has converted so far."""
    return spark.read.schema(LAKE_SCHEMA + ", batch bigint").parquet(lake).drop("batch")


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Problems of every rejected file, with the batch that saw it."""
    return spark.read.schema(
        "file_name string, line_no bigint, column string, text string, problem string, batch bigint"
    ).parquet(quarantine)
