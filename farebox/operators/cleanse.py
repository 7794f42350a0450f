"""Silver cleansing: time windows and the decoded 22-column trip record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import (
    PAYMENT_TYPE_DEFAULT, PAYMENT_TYPE_LABELS, RATE_TYPE_DEFAULT, RATE_TYPE_LABELS,
    VENDOR_DEFAULT, VENDOR_LABELS, decode,
)
from farebox.functions.time import (
    duration_minutes, instant, lagged_month, lagged_month_start, month_bounds, month_of, ntz,
)
from farebox.schema import CLEANSED_NAMES, PROCESSED

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def stamp_processed(df: DataFrame, at: str | dt.datetime | None = None) -> DataFrame:
    """Add ``processed_timestamp``: the given load instant, or the query's start time."""
    value = instant(at) if at is not None else F.current_timestamp()
    return df.withColumn(PROCESSED, value)


def _bound(value) -> Column:
    return ntz(value) if not isinstance(value, Column) else value


def filter_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep ``start <= col < end``; NULL times are dropped."""
    c = F.col(col)
    return df.filter((c >= _bound(start)) & (c < _bound(end)))


def filter_month(df: DataFrame, col: str, month: str) -> DataFrame:
    """Keep the half-open calendar month ``yyyy-MM``."""
    start, end = month_bounds(month)
    return filter_range(df, col, start, end)


def filter_lagged_month(df: DataFrame, col: str, as_of: str | dt.date, lag: int = 2) -> DataFrame:
    """Keep the calendar month ``lag`` months before the run date."""
    return filter_month(df, col, month_of(as_of, lag))


def filter_since(df: DataFrame, col: str, start) -> DataFrame:
    """Inclusive lower bound, no upper bound."""
    return df.filter(F.col(col) >= _bound(start))


def filter_after(df: DataFrame, col: str, start) -> DataFrame:
    """Exclusive lower bound, no upper bound: a row exactly at ``start`` is left out."""
    return df.filter(F.col(col) > _bound(start))


def decode_vendor(df: DataFrame) -> DataFrame:
    """Add ``vendor``, the label of ``VendorID``."""
    return df.withColumn("vendor", decode("VendorID", VENDOR_LABELS, VENDOR_DEFAULT))


def decode_rate_type(df: DataFrame) -> DataFrame:
    """Add ``rate_type``, the label of ``RatecodeID``."""
    return df.withColumn("rate_type", decode("RatecodeID", RATE_TYPE_LABELS, RATE_TYPE_DEFAULT))


def decode_payment_type(df: DataFrame) -> DataFrame:
    """Replace the ``payment_type`` code with its label."""
    return df.withColumn("payment_type", decode("payment_type", PAYMENT_TYPE_LABELS, PAYMENT_TYPE_DEFAULT))


def with_duration(df: DataFrame, start: str = PICKUP, end: str = DROPOFF,
                  name: str = "trip_duration_mins") -> DataFrame:
    """Add whole trip minutes, truncated toward zero."""
    return df.withColumn(name, duration_minutes(start, end))


def with_lagged_month(df: DataFrame, col: str, lag: int = 2, name: str = "lagged_month") -> DataFrame:
    """Add the ``yyyy-MM`` of the month ``lag`` months before ``col``."""
    return df.withColumn(name, lagged_month(col, lag))


def with_lagged_month_start(df: DataFrame, col: str, lag: int = 2, name: str = "lagged_month_start") -> DataFrame:
    """Add the first day of the month ``lag`` months before ``col``."""
    return df.withColumn(name, lagged_month_start(col, lag))


def cleanse_trips(raw: DataFrame) -> DataFrame:
    """Decode codes, compute trip minutes and rename the location ids.

    One narrow ``select``: no row is dropped and nothing shuffles.
    """
    exprs = {
        "vendor": decode("VendorID", VENDOR_LABELS, VENDOR_DEFAULT),
        "trip_duration_mins": duration_minutes(PICKUP, DROPOFF),
        "rate_type": decode("RatecodeID", RATE_TYPE_LABELS, RATE_TYPE_DEFAULT),
        "pu_location_id": F.col("PULocationID"),
        "do_location_id": F.col("DOLocationID"),
        "payment_type": decode("payment_type", PAYMENT_TYPE_LABELS, PAYMENT_TYPE_DEFAULT),
    }
    if PROCESSED not in raw.columns:
        exprs[PROCESSED] = F.lit(None).cast("timestamp")
    return raw.select(*[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in CLEANSED_NAMES])
