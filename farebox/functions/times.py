"""Column functions on trip times.

Trip times are ``TIMESTAMP_NTZ`` wall-clock values.  Epoch arithmetic goes
through ``TIMESTAMP`` in the UTC session set by :func:`farebox.session.prepare`
so that no daylight-saving shift enters a duration.  Every function here is a
built-in expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a wall-clock time, read as UTC."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def epoch_micros(ts) -> Column:
    """Epoch microseconds of a wall-clock time, read as UTC."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def duration_hours(pickup, dropoff) -> Column:
    """Signed, fractional hours between whole epoch seconds of two times."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(3600.0)


def duration_seconds(pickup, dropoff) -> Column:
    """Signed seconds (with fractions) from pickup to drop-off."""
    return (epoch_micros(dropoff) - epoch_micros(pickup)) / F.lit(1_000_000.0)


def duration_minutes(pickup, dropoff) -> Column:
    """Signed minutes from pickup to drop-off."""
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def duration_whole_hours(pickup, dropoff) -> Column:
    """Absolute hours between two times, rounded down, as a double.

    NULL when either time is NULL; 90 minutes either way gives 1.0.
    """
    micros = F.abs(epoch_micros(dropoff) - epoch_micros(pickup))
    return F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("double")


def truncate_day(ts) -> Column:
    """Midnight of the day of ``ts``, as a wall-clock timestamp."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def pickup_date(ts) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def date_bounds(from_date: str, to_date: str) -> tuple:
    """Literal bounds selecting whole days ``from_date``..``to_date``.

    ``ts >= lo AND ts < hi`` reaches the Parquet scan as a timestamp range, so
    row groups and partitions outside the days are skipped.
    """
    lo = F.lit(from_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(to_date).cast("date"), 1).cast("timestamp_ntz")
    return lo, hi


def on_days(ts, from_date: str, to_date: str) -> Column:
    """``ts`` falls on a date in ``[from_date, to_date]`` (whole days)."""
    lo, hi = date_bounds(from_date, to_date)
    c = _col(ts)
    return (c >= lo) & (c < hi)


def in_window(ts, start: str, end: str) -> Column:
    """``ts`` lies in the closed window ``[start, end]``; a bare date is midnight."""
    c = _col(ts)
    return c.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def filter_days(df, ts: str, from_date: str, to_date: str, partition_col: str = "pickup_date"):
    """Rows of ``df`` whose ``ts`` falls on a day in ``[from_date, to_date]``.

    When ``df`` carries the day partition column, the same range is also
    stated on it, so only the matching day folders are listed and read.
    """
    cond = on_days(ts, from_date, to_date)
    if partition_col in df.columns:
        day = F.col(partition_col)
        cond = cond & day.between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    return df.filter(cond)
