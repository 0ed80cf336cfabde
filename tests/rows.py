"""Building small trip frames for tests: a baseline trip and changed copies."""

from __future__ import annotations

import datetime as dt

from cabworks.schema import TRIP_FIELDS, struct
from pyspark.sql import types as T

# A clean trip: valid, not anomalous. Values are made up for the tests.
BASELINE = {
    "vendor_id": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 2, 1, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 5.0,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "pu_location_id": 100,
    "do_location_id": 200,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.8,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}

TRIP_SCHEMA = struct(TRIP_FIELDS)
RAW_NAMES = {"vendor_id": "VendorID", "rate_code_id": "RatecodeID",
             "pu_location_id": "PULocationID", "do_location_id": "DOLocationID",
             "airport_fee": "Airport_fee"}


def trip(**changes) -> dict:
    row = dict(BASELINE)
    row.update(changes)
    return row


def trips_df(spark, rows: list[dict], extra: dict[str, T.DataType] | None = None):
    fields = list(TRIP_SCHEMA.fields) + [T.StructField(k, v) for k, v in (extra or {}).items()]
    schema = T.StructType(fields)
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schema)


def raw_df(spark, rows: list[dict], source_file: str):
    """Rows as delivered: provider column names and the file name."""
    df = trips_df(spark, [dict(r, source_file=r.get("source_file", source_file)) for r in rows],
                  {"source_file": T.StringType()})
    return df.withColumnsRenamed(RAW_NAMES)
