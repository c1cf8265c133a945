"""Helpers the text operators share: lineage cuts and bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.session import checkpoint_root


#: Rows of ids and a few numbers that may be broadcast; some 50 MB.
BROADCAST_ROWS = 1_000_000

#: Documents that a Python task gets at once.  It and Spark hold several copies
#: of them, and documents are long.
DOCUMENTS_AT_ONCE = 1_000


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, after setting their session to hand them to Python tasks in small batches."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)
    return documents


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fold(doc_id: str, folds: int):
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by the hash of ``key``.

    Keys are spread over ``per_label`` buckets and the smallest hash of each
    bucket is taken, so the same rows are chosen however the table is split.
    The first pass reads only the label and the key; the result has at most
    ``per_label`` rows per distinct label, whatever the size of the table.
    Rows whose label is null are left out.
    """
    hashed = rows.where(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(key))
    hashed = hashed.withColumn("_bucket", F.pmod("_hash", F.lit(per_label)))
    chosen = hashed.groupBy(label, "_bucket").agg(F.min("_hash").alias("_hash"))
    picked = hashed.join(F.broadcast(chosen), [label, "_bucket", "_hash"])
    return picked.dropDuplicates([label, "_bucket"]).drop("_bucket", "_hash")


def joined_by_id(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, sending ``chosen`` to every task only if it is small.

    ``chosen`` is counted first: up to ``BROADCAST_ROWS`` narrow rows are
    broadcast, so that ``rows``, with their texts, stay where they are; beyond
    that both sides are shuffled.
    """
    few = chosen.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(chosen) if few else chosen.hint("merge"), key)
