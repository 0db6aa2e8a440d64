"""Landed vendor data: readers and the transforms that normalise it.

Landed tables are Parquet files or folders written by an upstream landing
job. They are always read with their declared schema so that a new vendor
column or a type drift fails loudly instead of flowing into stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorframe.functions.columns import joined_attributes, utc_date
from factorframe.schemas import (
    BAR_SCHEMA,
    LANDED_ASSET_SCHEMA,
    LANDED_BAR_SCHEMA,
    PRICE_FIELDS,
    RAW_PRICE_FIELDS,
    RAW_PRICE_SCHEMA,
    UNIVERSE_SCHEMA,
)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_landed_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, LANDED_BAR_SCHEMA)


def read_landed_assets(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, LANDED_ASSET_SCHEMA)


def read_raw_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, RAW_PRICE_SCHEMA)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, BAR_SCHEMA)


def normalize_bars(landed: DataFrame) -> DataFrame:
    """Landed bars in the stored form: symbol -> ticker, timestamp -> UTC date.

    One output row per input row; values, nulls and NaN unchanged.
    """
    return landed.select(
        F.col("symbol").alias("ticker"),
        utc_date("timestamp").alias("date"),
        *[F.col(c) for c in PRICE_FIELDS],
    )


def filter_universe(assets: DataFrame) -> DataFrame:
    """Asset records that are active, tradable, fractionable and shortable.

    A null flag drops the record. Records are otherwise unchanged.
    """
    cond = (F.col("status") == "active") & F.col("tradable") & F.col("fractionable") & F.col("shortable")
    return assets.where(F.coalesce(cond, F.lit(False)))


def flatten_assets(assets: DataFrame) -> DataFrame:
    """Active US-equity records flattened to the sixteen stored columns.

    Records repeated whole count once; symbol becomes ticker and the
    attribute list becomes one ', '-joined string (null when empty or null).
    No flag filter is applied here.
    """
    kept = assets.where(
        F.coalesce((F.col("status") == "active") & (F.col("asset_class") == "us_equity"), F.lit(False))
    ).dropDuplicates()
    cols = []
    for field in UNIVERSE_SCHEMA.fields:
        if field.name == "ticker":
            cols.append(F.col("symbol").alias("ticker"))
        elif field.name == "attributes":
            cols.append(joined_attributes("attributes").alias("attributes"))
        else:
            cols.append(F.col(field.name))
    return kept.select(*cols)


def universe_from_assets(assets: DataFrame) -> DataFrame:
    """The tradable universe: active US equities passing the flag filter, flat."""
    return flatten_assets(filter_universe(assets))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name lower-cased; values and types unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def wide_price_tickers(wide: DataFrame, date_col: str = "Date") -> list[str]:
    """Tickers named by <Field>_<Ticker> columns, in first-seen column order.

    This reads only the schema, never the data.
    """
    tickers: list[str] = []
    for name in wide.columns:
        if name == date_col or "_" not in name:
            continue
        field, ticker = name.split("_", 1)
        if field in RAW_PRICE_FIELDS and ticker not in tickers:
            tickers.append(ticker)
    return tickers


def unpivot_prices(wide: DataFrame, date_col: str = "Date") -> DataFrame:
    """Wide <Field>_<Ticker> prices as one row per (date, ticker).

    Rows whose five values are all null are kept. A missing field column
    reads as null. Names keep their vendor case: Date, Ticker, Close, High,
    Low, Open, Volume. A narrow transform: each input row emits its tickers'
    rows in place, with no shuffle.
    """
    present = set(wide.columns)
    types = {f.name: f.dataType for f in RAW_PRICE_SCHEMA.fields}
    structs = []
    for ticker in wide_price_tickers(wide, date_col):
        fields = [F.lit(ticker).alias("Ticker")]
        for field in RAW_PRICE_FIELDS:
            name = f"{field}_{ticker}"
            value = F.col(f"`{name}`") if name in present else F.lit(None)
            fields.append(value.cast(types[field]).alias(field))
        structs.append(F.struct(*fields))
    if not structs:
        raise ValueError("no <Field>_<Ticker> columns in the wide price table")
    return wide.select(F.col(date_col).alias("Date"), F.inline(F.array(*structs)))
