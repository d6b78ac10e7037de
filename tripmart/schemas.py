"""Declared schemas, column lists and fixed label lists of the trip mart.

Every table the mart reads or writes has its schema stated here, so readers never
infer types from the data and every layer agrees on names and column order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine money columns of a trip, in the order the fact stores them.
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]

# Raw trip fields: lower-case name and the type every landed layout is cast to.
RAW_FIELDS = [
    ("vendorid", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("pulocationid", IntegerType()),
    ("dolocationid", IntegerType()),
    ("ratecodeid", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
]
TRIP_FIELD_NAMES = [name for name, _ in RAW_FIELDS]
RAW_COLUMNS = TRIP_FIELD_NAMES + ["load_timestamp"]

RAW_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in RAW_FIELDS]
    + [StructField("load_timestamp", TimestampNTZType(), True)]
)

# Physical layout of landed files since 2023: the meter feed as published.
CURRENT_LAYOUT = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("source_file", StringType()),
    ]
)

# Older physical layout (2022 files): wider integers, counts stored as doubles and
# stamps stored as microseconds since 1970-01-01 00:00:00 on the wall clock.
LEGACY_LAYOUT = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("tpep_pickup_datetime", LongType()),
        StructField("tpep_dropoff_datetime", LongType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
        StructField("source_file", StringType()),
    ]
)

FILE_LOADS_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("source_file", StringType()),
        StructField("load_timestamp", TimestampNTZType()),
    ]
)

CODE_LIST_SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType())])

ZONE_LIST_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

DIM_ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]

DATE_DIM_SCHEMA = StructType(
    [
        StructField("datetime_id", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("weekday", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("second", IntegerType()),
    ]
)
DATE_DIM_COLUMNS = DATE_DIM_SCHEMA.fieldNames()

FACT_FIELDS = [
    ("vendorid", IntegerType()),
    ("pickup_datetime_id", StringType()),
    ("dropoff_datetime_id", StringType()),
    ("pulocationid", IntegerType()),
    ("dolocationid", IntegerType()),
    ("payment_type", IntegerType()),
    ("ratecodeid", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("store_and_fwd_flag", StringType()),
] + [(c, DoubleType()) for c in AMOUNT_COLUMNS] + [("load_timestamp", TimestampNTZType())]
FACT_SCHEMA = StructType([StructField(n, t) for n, t in FACT_FIELDS])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
KEY_COLUMNS = ["pickup_datetime_id", "dropoff_datetime_id"]

QUALITY_SUMMARY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)

LOAD_CHECKS_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("load_timestamp", TimestampNTZType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("introduced", LongType()),
        StructField("passed", BooleanType()),
    ]
)

# Failures of a check that began at one load. `value` is the text of a flag that isn't accepted, so
# that a later load with it adds no failure.
FAILURES_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("value", StringType()),
        StructField("introduced", LongType()),
    ]
)

# Sums of one load for one report: `key` is a payment code, zone id, month or hour, `c` cents or
# minutes, `n` trips.
REPORT_PARTS_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("key", IntegerType()),
        StructField("c", LongType()),
        StructField("n", LongType()),
    ]
)

# Accepted payment method labels of the payment code list, in code order 1 to 6.
PAYMENT_TYPE_NAMES = ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip"]

# Accepted rate code labels of the rate code list, in code order 1 to 6.
RATE_CODE_NAMES = [
    "Standard rate",
    "JFK",
    "Newark",
    "Nassau or Westchester",
    "Negotiated fare",
    "Group ride",
]

# Accepted store-and-forward flag values.
STORE_AND_FORWARD_FLAGS = ["Y", "N"]

# Three-letter month labels of the monthly revenue report, January first.
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Upper-cased payment label that marks a cash trip.
CASH_LABEL = "CASH"
