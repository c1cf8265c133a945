"""Session settings and the shared work folder every job writes under.

Jobs that write (lakes, warehouse tables, databases, models, checkpoints) put
their output below one root folder.  On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; it is only invented (a fresh local
temporary folder) when the session has none, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SQL_SETTINGS = {
    # Trip times are wall-clock values without a zone; every epoch-second
    # calculation treats them as UTC so results never depend on the host zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A table with a row for each of a few large files is broadcast too.  By
    # default its many empty partitions prevent that, and each file's rows would
    # go to one task.
    "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library relies on."""
    for key, value in _SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``.

    It lies under the shared checkpoint root, so every executor can read and
    write it, and a new run never collides with an earlier one.
    """
    base = checkpoint_root(spark)
    # The checkpoint root already carries a per-application subfolder.
    return f"{base}/farebox/{name}/{uuid.uuid4().hex}"


@contextmanager
def sql_settings(spark: SparkSession, settings: dict):
    """Apply SQL settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
