"""Runs after each load against checks and reports worked out from the whole tables, on made-up loads."""

from __future__ import annotations

import datetime as dt

import pytest
from trip_rows import T, landed_frame, landed_row, payment_types, rate_codes, taxi_zones
from tripmart.plans import ingest, refresh
from tripmart.schemas import  FILE_LOADS_SCHEMA
from tripmart.session import new_run_dir
from tripmart.sources.trip_files import cast_trip_columns

JAN, FEB, MAR = (f"yellow_tripdata_2024-0{month}.parquet" for month in (1, 2, 3))
NOON = T(2024, 1, 5, 12, 0, 0, 100)


def _trip(name, pickup, hours=1, **changes):
    return landed_row(name, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup.replace(hour=pickup.hour + hours), **changes)


LANDED = [
    _trip(JAN, NOON, store_and_fwd_flag="?"),
    _trip(JAN, T(2002, 6, 1, 3), passenger_count=11),
    _trip(FEB, T(2024, 2, 5, 8), vendorid=None, store_and_fwd_flag="?"),
    _trip(FEB, NOON.replace(microsecond=900), payment_type=3),  # same millisecond as a trip of the first load
    _trip(MAR, T(2024, 3, 5, 8), payment_type=0, store_and_fwd_flag="x"),
    _trip(MAR, T(2024, 3, 5, 9), pulocationid=2, ratecodeid=99),
    _trip(MAR, T(2024, 3, 5, 10), pulocationid=3),
]
LOADS = [(1, JAN, T(2024, 2, 1)), (2, FEB, T(2024, 3, 1)), (3, JAN, T(2024, 3, 2)), (4, MAR, T(2024, 4, 1))]


def test_a_refresh_reads_new_loads_and_the_months_of_their_trips(spark):
    landed = cast_trip_columns(landed_frame(spark, LANDED))
    loads = spark.createDataFrame(LOADS, FILE_LOADS_SCHEMA)
    codes = refresh.code_lists(payment_types(spark), rate_codes(spark), taxi_zones(spark))
    paths = refresh.MartPaths(new_run_dir(spark, "test-pruning"))
    ingest.ingest_trip_files(spark, landed, loads, paths.raw)
    refresh.refresh_star(spark, paths, codes, [1, 2])
    batch = refresh.refresh_batch(spark, paths, [4])
    assert batch.new_loads == [4]

    def plan_of(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "PartitionFilters: [isnotnull(refresh_id" in plan_of(batch.rows) and "(refresh_id" in plan_of(batch.rows)
    months = refresh.months_of(landed.where("source_file like '%2024-01%'"), "tpep_pickup_datetime")[0]
    assert months == [200206, 202401]
    dim = refresh.read_date_dim(spark, paths.pickup_dim, months=months)
    assert "PartitionFilters: [calendar_month" in plan_of(dim)
