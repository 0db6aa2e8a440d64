"""Scalar column expressions.

Everything here is a composition of built-in Spark SQL functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    The day number is taken from the microseconds since the epoch, so a bar
    stamped at New York midnight (04:00 or 05:00 UTC) keeps its day.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, and nulls, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def simple_return(current: Column | str, previous: Column | str) -> Column:
    """current / previous - 1; null when either is null or previous is zero."""
    c, p = _col(current), _col(previous)
    return F.when(p != 0, F.try_divide(c, p) - F.lit(1.0))


def log_return(ret: Column | str) -> Column:
    """ln(1 + ret); null when ret <= -1, where the logarithm is undefined."""
    r = _col(ret)
    return F.when(r > -1, F.log1p(r))


def breakpoint_position(k: Column | str, n: Column | str) -> Column:
    """0-based sorted position of nearest-rank breakpoint k (1-10) among n."""
    k, n = _col(k).cast("long"), _col(n).cast("long")
    return F.floor(((n - 1) * k + 5) / F.lit(10)).cast("long")


def joined_attributes(attributes: Column | str) -> Column:
    """List items joined with ', ' in list order; an empty or null list is null."""
    a = _col(attributes)
    return F.when(F.size(a) > 0, F.array_join(a, ", "))
