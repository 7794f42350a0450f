"""Column lists and types of every layer.

The raw schema is what bronze stores: the landed columns under one set of
names and types, whatever file version they arrived in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns in bronze order, with their unified Spark SQL types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]

# Money columns, in the order they appear in a trip record.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee",
]
# The parts that should add up to total_amount.
FARE_COMPONENTS = [c for c in MONEY_COLUMNS if c != "total_amount"]

PROCESSED = "processed_timestamp"
LANDING_MONTH = "landing_month"
YEAR_MONTH = "year_month"

BRONZE_NAMES = RAW_NAMES + [PROCESSED, LANDING_MONTH]

CLEANSED_NAMES = [
    "vendor", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_duration_mins",
    "passenger_count", "trip_distance", "rate_type", "store_and_fwd_flag",
    "pu_location_id", "do_location_id", "payment_type",
    *MONEY_COLUMNS,
    PROCESSED,
]

ENRICHED_NAMES = [c for c in CLEANSED_NAMES if c not in ("pu_location_id", "do_location_id")] + [
    "pu_zone", "pu_borough", "do_zone", "do_borough",
]

# Export rows: enriched without vendor, then the two partition columns.
EXPORT_NAMES = [c for c in ENRICHED_NAMES if c != "vendor"] + ["vendor", YEAR_MONTH]

ZONE_NAMES = ["location_id", "borough", "zone", "service_zone", "effective_date", "end_date"]
ZONE_TRACKED = ["borough", "zone", "service_zone"]

DAILY_NAMES = [
    "pickup_date", "total_trips", "avg_passenger_per_trip", "avg_distance_by_trip",
    "avg_fare_per_trip", "max_fare", "min_fare", "total_revenue",
]

_SQL_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
}

_CLEANSED_TYPES = dict(RAW_COLUMNS) | {
    "vendor": "string", "trip_duration_mins": "bigint", "rate_type": "string",
    "pu_location_id": "int", "do_location_id": "int", "payment_type": "string",
    PROCESSED: "timestamp", "pu_zone": "string", "pu_borough": "string",
    "do_zone": "string", "do_borough": "string",
    YEAR_MONTH: "string",
}


def struct_of(names: list[str], types: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(n, _SQL_TYPES[types[n]], True) for n in names])


def export_schema() -> T.StructType:
    """Schema of the JSON export as read back, partition columns last."""
    return struct_of(EXPORT_NAMES, _CLEANSED_TYPES)


def enriched_schema() -> T.StructType:
    return struct_of(ENRICHED_NAMES, _CLEANSED_TYPES)


def raw_schema(with_processed: bool = True) -> T.StructType:
    types = dict(RAW_COLUMNS) | {PROCESSED: "timestamp", LANDING_MONTH: "string"}
    names = BRONZE_NAMES if with_processed else RAW_NAMES + [LANDING_MONTH]
    return struct_of(names, types)
