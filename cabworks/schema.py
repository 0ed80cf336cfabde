"""Dataset schemas and column orders of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Provider column names and the conformed names they take.
RENAME_MAP = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# The 20 trip columns of bronze, in table order, with their types.
TRIP_FIELDS = [
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("rate_code_id", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

LINEAGE_FIELDS = [
    ("source_file", T.StringType()),
    ("source_year_month", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
BRONZE_FIELDS = TRIP_FIELDS + LINEAGE_FIELDS
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]

# Columns silver adds after the 20 trip columns, in order.
SILVER_EXTRA_FIELDS = [
    ("pickup_date", T.DateType()),
    ("pickup_year_month", T.StringType()),
    ("trip_duration_minutes", T.DoubleType()),
    ("is_valid_payment", T.BooleanType()),
    ("valid_revenue", T.DoubleType()),
    ("is_valid_trip", T.BooleanType()),
    ("invalid_reason", T.StringType()),
    ("is_anomaly", T.BooleanType()),
    ("anomaly_reason", T.StringType()),
]
SILVER_FIELDS = TRIP_FIELDS + SILVER_EXTRA_FIELDS
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]

# The nine trip fields that identify repeated trips, in key order.
TRIP_KEY_COLUMNS = [
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "pu_location_id", "do_location_id", "payment_type",
    "passenger_count", "trip_distance", "total_amount",
]

FACT_COLUMNS = [
    "trip_sk", "date_id", "pickup_year_month", "vendor_id", "payment_type_id",
    "pu_location_id", "do_location_id", "passenger_count", "trip_distance",
    "trip_duration_minutes", "fare_amount", "tip_amount", "tolls_amount",
    "total_amount", "valid_revenue", "is_valid_trip", "invalid_reason",
    "is_anomaly", "anomaly_reason",
]

INDICATOR_COLUMNS = [
    "vendor_id", "year_month", "total_trips", "total_valid_revenue",
    "avg_ticket", "avg_distance",
]

PAYMENT_FIELDS = [
    ("payment_type", T.IntegerType()),
    ("payment_description", T.StringType()),
    ("is_valid_payment", T.BooleanType()),
]
PAYMENT_COLUMNS = [name for name, _ in PAYMENT_FIELDS]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_SCHEMA = struct(BRONZE_FIELDS)
SILVER_SCHEMA = struct(SILVER_FIELDS)
PAYMENT_SCHEMA = struct(PAYMENT_FIELDS)

FACT_FIELDS = [
    ("trip_sk", T.StringType()),
    ("date_id", T.IntegerType()),
    ("pickup_year_month", T.StringType()),
    ("vendor_id", T.IntegerType()),
    ("payment_type_id", T.IntegerType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("trip_duration_minutes", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("valid_revenue", T.DoubleType()),
    ("is_valid_trip", T.BooleanType()),
    ("invalid_reason", T.StringType()),
    ("is_anomaly", T.BooleanType()),
    ("anomaly_reason", T.StringType()),
]
FACT_SCHEMA = struct(FACT_FIELDS)

INDICATOR_FIELDS = [
    ("vendor_id", T.IntegerType()),
    ("year_month", T.IntegerType()),
    ("total_trips", T.LongType()),
    ("total_valid_revenue", T.DoubleType()),
    ("avg_ticket", T.DoubleType()),
    ("avg_distance", T.DoubleType()),
]
INDICATOR_SCHEMA = struct(INDICATOR_FIELDS)

# Columns each write requires to be present.
BRONZE_REQUIRED = ("source_file", "source_year_month", "ingested_at")
SILVER_REQUIRED = ("pickup_year_month", "is_valid_trip", "is_anomaly")
