"""Clean vendor price tables into return panels.

Raw vendor prices come long (Date, Ticker, Close, ...) or wide
(<Field>_<Ticker> columns). Cleaning lower-cases names, takes calendar dates,
resolves repeated keys, optionally keeps month-end rows, adds simple returns
and drops incomplete rows. The result is cached as a stored table whose name
carries the interval, so a daily and a monthly clean never serve each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.operators.panel import drop_null_rows, resample_monthly, unique_bars, with_returns
from factorframe.schemas import CLEAN_DAILY_SCHEMA, CLEAN_MONTHLY_SCHEMA
from factorframe.sources.landed import lowercase_columns, unpivot_prices
from factorframe.sources.store import TableStore

INTERVALS = ("daily", "monthly")


def _long_dated(raw: DataFrame) -> DataFrame:
    lower = lowercase_columns(raw)
    return lower.withColumn("date", F.col("date").cast("date"))


def clean_daily(raw: DataFrame) -> DataFrame:
    """Daily clean of long raw prices: date, ticker, close, high, low, open, volume, ret.

    Exact repeats count once and a (ticker, date) with distinct rows is
    dropped; returns carry the latest non-null close forward; then every row
    with a null anywhere (ret included) is dropped. NaN is a value.
    """
    rows = unique_bars(_long_dated(raw))
    rows = with_returns(rows, nan_as_null=False)
    return drop_null_rows(rows.select(*CLEAN_DAILY_SCHEMA.names))


def clean_monthly(raw: DataFrame) -> DataFrame:
    """Month-end clean of long raw prices: date, ticker, close, ret.

    Per ticker and month the row with the latest date is kept with its close,
    even a null one; monthly returns carry the latest non-null month-end
    close forward; rows with a null close or return are then dropped.
    """
    rows = unique_bars(_long_dated(raw))
    monthly = with_returns(resample_monthly(rows), nan_as_null=False)
    return monthly.where(F.col("close").isNotNull() & F.col("ret").isNotNull()).select(
        *CLEAN_MONTHLY_SCHEMA.names
    )


def clean_wide_daily(wide: DataFrame) -> DataFrame:
    """Wide field-by-ticker prices unpivoted, then cleaned as ``clean_daily``."""
    return clean_daily(unpivot_prices(wide))


def clean_prices(store: TableStore, raw: DataFrame, interval: str = "daily") -> DataFrame:
    """Clean raw long prices once per interval and read the stored result.

    An existing clean table of the same interval is reused as it is.
    """
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVALS}")
    name = f"clean_prices_{interval}"
    schema = CLEAN_DAILY_SCHEMA if interval == "daily" else CLEAN_MONTHLY_SCHEMA
    if not store.exists(name):
        cleaned = clean_daily(raw) if interval == "daily" else clean_monthly(raw)
        store.write_table(name, cleaned)
    return store.read_table(name, schema)
