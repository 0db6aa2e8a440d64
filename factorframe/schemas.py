"""Declared schemas of every table the library reads or stores.

Tables are always read with a declared schema, never inferred: an empty
table, a table written by an older job and a freshly landed batch must all
present the same columns and types to the operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_FIELDS = ("open", "high", "low", "close", "volume", "trade_count", "vwap")


def _bar_values() -> list[T.StructField]:
    return [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]


# Stored daily or monthly bars, one row per (ticker, date) by convention.
BAR_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + _bar_values()
)

# Bars as a data vendor lands them: symbol and the bar's start instant.
LANDED_BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + _bar_values()
)

_ASSET_FLAGS = ("tradable", "marginable", "shortable", "easy_to_borrow", "fractionable")
_ASSET_NUMBERS = (
    "min_order_size",
    "min_trade_increment",
    "price_increment",
    "maintenance_margin_requirement",
)


def _asset_schema(symbol_name: str, attributes_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("asset_class", T.StringType()),
            T.StructField("exchange", T.StringType()),
            T.StructField(symbol_name, T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
        + [T.StructField(f, T.BooleanType()) for f in _ASSET_FLAGS]
        + [T.StructField(f, T.DoubleType()) for f in _ASSET_NUMBERS]
        + [T.StructField("attributes", attributes_type)]
    )


# Asset records as landed from the broker's asset list.
LANDED_ASSET_SCHEMA = _asset_schema("symbol", T.ArrayType(T.StringType()))

# The stored universe: flat columns, attributes joined into one string.
UNIVERSE_SCHEMA = _asset_schema("ticker", T.StringType())

# Raw vendor prices in long form, names capitalised as landed.
RAW_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)

# Vendor price fields in the order the vendor lists them; wide tables name
# their columns <Field>_<Ticker> with these fields.
RAW_PRICE_FIELDS = ("Close", "High", "Low", "Open", "Volume")

# A cleaned daily price table with simple returns.
CLEAN_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ret", T.DoubleType()),
    ]
)

# A cleaned month-end price table with monthly returns.
CLEAN_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("ret", T.DoubleType()),
    ]
)

# A book of signed weights: positive is long, negative is short.
BOOK_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Profit and loss, one row per date with positions.
PNL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("weighted_ret_mean", T.DoubleType()),
        T.StructField("portfolio_ret", T.DoubleType()),
        T.StructField("portfolio_logret", T.DoubleType()),
        T.StructField("cumprod", T.DoubleType()),
        T.StructField("cumsum", T.DoubleType()),
    ]
)


def same_columns(left: T.StructType, right: T.StructType) -> bool:
    """True when names, order and types agree; nullability is ignored."""
    if len(left.fields) != len(right.fields):
        return False
    return all(
        a.name == b.name and _strip_nullability(a.dataType) == _strip_nullability(b.dataType)
        for a, b in zip(left.fields, right.fields)
    )


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt
