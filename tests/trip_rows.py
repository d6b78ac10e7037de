"""Small hand-built trips, code lists and landed files for unit tests.

All values are made up for the tests: one valid card trip and variations of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import CODE_LIST_SCHEMA, CURRENT_LAYOUT, RAW_SCHEMA, ZONE_LIST_SCHEMA

T = dt.datetime

BASE_TRIP = {
    "vendorid": 1,
    "tpep_pickup_datetime": T(2024, 1, 7, 10, 0, 59),
    "tpep_dropoff_datetime": T(2024, 1, 7, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "pulocationid": 1,
    "dolocationid": 2,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "improvement_surcharge": 1.0,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 13.5,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "load_timestamp": T(2024, 2, 1, 4, 0, 0),
}


def trip(**changes) -> tuple:
    row = dict(BASE_TRIP, **changes)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def payment_types(spark: SparkSession, cash_label: str = "Cash") -> DataFrame:
    names = ["Credit card", cash_label, "No charge", "Dispute", "Unknown", "Voided trip"]
    return spark.createDataFrame(list(enumerate(names, start=1)), CODE_LIST_SCHEMA)


def rate_codes(spark: SparkSession) -> DataFrame:
    names = ["Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare", "Group ride"]
    return spark.createDataFrame(list(enumerate(names, start=1)), CODE_LIST_SCHEMA)


def taxi_zones(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "Airport Borough", "Field", "Airports"),
        (2, "North", "Hill / Park", "Core Zone"),
        (3, "North", "Hill / Park", "Core Zone"),
        (4, "Unknown", "N/A", "N/A"),
    ]
    return spark.createDataFrame(rows, ZONE_LIST_SCHEMA)


def landed_row(source_file: str, **changes) -> tuple:
    """A current-layout landed row (file field names and types)."""
    row = dict(BASE_TRIP, **changes)
    return (
        row["vendorid"],
        row["tpep_pickup_datetime"],
        row["tpep_dropoff_datetime"],
        row["passenger_count"],
        row["trip_distance"],
        row["ratecodeid"],
        row["store_and_fwd_flag"],
        row["pulocationid"],
        row["dolocationid"],
        row["payment_type"],
        row["fare_amount"],
        row["extra"],
        row["mta_tax"],
        row["tip_amount"],
        row["tolls_amount"],
        row["improvement_surcharge"],
        row["total_amount"],
        row["congestion_surcharge"],
        row["airport_fee"],
        source_file,
    )


def landed_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CURRENT_LAYOUT)
