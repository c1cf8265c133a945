"""Applying Python functions to columns.

Built-in expressions are preferred everywhere (see ``times``); when a rule
can only be written in Python it runs as an Arrow-batched UDF with an
explicit return type, so values arrive as typed batches and results never
come back as text.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def apply_udf(fn: Callable, return_type: str, *cols) -> Column:
    """Apply a row-wise Python function to columns through Arrow batches."""
    return F.udf(fn, returnType=return_type, useArrow=True)(*cols)


@F.pandas_udf(DoubleType())
def whole_hours_batch(pickup: pd.Series, dropoff: pd.Series) -> pd.Series:
    """Absolute whole hours between two times, computed on Arrow batches.

    The same rule as :func:`farebox.functions.times.duration_whole_hours`,
    which is the built-in (and preferred) form; NULL in gives NULL out.
    """
    seconds = (dropoff - pickup).dt.total_seconds().abs()
    return (seconds // 3600).astype("float64")
