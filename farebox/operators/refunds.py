"""Trips taken out together with the refunds that cancel them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one row that are written out at a time.
_COPIES = 10_000


def cancel_refunds(ledger: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """The rows of ``ledger`` that stand once every refund has cancelled one trip.

    A refund has all ``amounts`` of a trip negated and equals it in every other
    column; NULL equals NULL, and NaN NaN.  Of equal trips and their refunds
    only the surplus of the more frequent kind stays.  Rows without any amount
    but 0, NULL and NaN cancel nothing.

    Trips and refunds are counted before they are shuffled, so a row that is
    repeated very often costs no more than others.
    """
    others = [c for c in ledger.columns if c not in amounts]
    # The first amount that has a sign tells a trip's copies from their refunds.
    signs = [F.when((F.col(c) != 0) & ~F.isnan(c), F.signum(c)) for c in amounts]
    signed = ledger.withColumn("__sign", F.coalesce(*signs, F.lit(0.0)))
    # Adding 0.0 turns -0.0 into 0.0.
    sizes = [(F.col(c) * F.when(F.col("__sign") < 0, -1.0).otherwise(1.0) + 0.0).alias(f"__size_{c}") for c in amounts]
    values = F.struct(*amounts)
    counted = (
        signed.select("*", *sizes)
        .groupBy(*others, *[f"__size_{c}" for c in amounts])
        .agg(
            F.count_if(F.col("__sign") >= 0).alias("__trips"),
            F.count_if(F.col("__sign") < 0).alias("__refunds"),
            F.max(F.when(F.col("__sign") >= 0, values)).alias("__trip"),
            F.max(F.when(F.col("__sign") < 0, values)).alias("__refund"),
        )
        .withColumn("__left", F.abs(F.col("__trips") - F.col("__refunds")))
        .filter(F.col("__left") > 0)
        .withColumn("__kept", F.when(F.col("__trips") > F.col("__refunds"), F.col("__trip")).otherwise(F.col("__refund")))
    )
    # A row with very many copies is written out in parts of bounded size.
    parts = counted.withColumn("__part", F.explode(F.sequence(F.lit(0), F.floor((F.col("__left") - 1) / _COPIES))))
    copies = F.least(F.lit(_COPIES), F.col("__left") - F.col("__part") * _COPIES)
    repeated = parts.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*[F.col(f"__kept.{c}").alias(c) if c in amounts else F.col(c) for c in ledger.columns])
