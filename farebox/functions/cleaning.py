"""Cleaning rules and filters as column expressions and DataFrame steps.

Two meanings of "not zero" exist in trip cleaning: dropping zero passenger
counts keeps rows whose count is unknown (NULL), while a SQL ``<> 0`` filter
drops them.  Both are offered, with names that say which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that mean "missing" in the green trip files.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_nulls(c, tokens=NULL_TOKENS) -> Column:
    """NULL where the text is one of ``tokens``; other text is kept."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Drop rows whose count is 0; rows with a NULL count are kept."""
    return df.filter(~F.col(column).eqNullSafe(0))


def fill_missing(df: DataFrame, column: str = "passenger_count", value=0) -> DataFrame:
    """Replace NULL in ``column`` by ``value``."""
    return df.fillna({column: value})


def nonzero(c) -> Column:
    """SQL ``c <> 0``: drops zeros and NULLs, keeps negatives."""
    return _col(c) != 0


def as_category(c) -> Column:
    """An integer id as its decimal text ('193', never '193.0'); NULL stays NULL."""
    return _col(c).cast("bigint").cast("string")


def all_null(*cols) -> Column:
    """True when every one of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNull()
    return cond


def is_in(c, values) -> Column:
    """Membership in a list; NULL matches nothing."""
    return _col(c).isin(list(values))
