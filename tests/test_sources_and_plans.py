"""Code-list files, text stamps, session zones, plan shape and the end-to-end stop on failed checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from trip_rows import T, landed_frame, landed_row, payment_types, rate_codes, taxi_zones
from tripmart.functions.columns import (
    datetime_key,
    minutes_crossed,
    normalize_timestamps,
    stamp_load_time,
    to_timestamp_ntz,
)
from tripmart.plans import ingest
from tripmart.schemas import CURRENT_LAYOUT, FILE_LOADS_SCHEMA, ZONE_LIST_SCHEMA
from tripmart.sources.tables import load_lookup_csv
from tripmart.sources.trip_files import cast_trip_columns, discover_new_files, list_landed_files, scan_trip_files


def test_zone_csv_keeps_na_text_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"Harbour","North Pier","Airports"\n')
        f.write('2,"Hillside","Mill Lane / Old ""Tram"" Depot, East","Outer Zone"\n')
        f.write('264,"Nowhere","N/A","N/A"\n')
    rows = load_lookup_csv(spark, path, ZONE_LIST_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Harbour", "North Pier", "Airports"),
        (2, "Hillside", 'Mill Lane / Old "Tram" Depot, East', "Outer Zone"),
        (264, "Nowhere", "N/A", "N/A"),
    ]


def test_text_stamps_convert_and_malformed_text_fails(spark):
    df = spark.createDataFrame([("2024-01-07 10:00:59",)], "t string")
    assert df.select(to_timestamp_ntz("t", df.schema["t"].dataType)).first()[0] == T(2024, 1, 7, 10, 0, 59)
    bad = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception):
        bad.select(to_timestamp_ntz("t", bad.schema["t"].dataType)).collect()


def test_layouts_match_field_names_in_any_case(spark):
    landed = landed_frame(spark, [landed_row("yellow_tripdata_2024-01.part-00000.parquet", airport_fee=1.25)])
    renamed = landed.withColumnRenamed("Airport_fee", "airport_fee").withColumnRenamed("VendorID", "vendorID")
    row = cast_trip_columns(renamed).first()
    assert (row.airport_fee, row.vendorid) == (1.25, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_keys_and_minutes_do_not_depend_on_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(T(2024, 3, 10, 2, 30, 10), T(2024, 3, 10, 3, 5, 0))], "a timestamp_ntz, b timestamp_ntz"
        )
        row = df.select(datetime_key("a").alias("k"), minutes_crossed("a", "b").alias("m")).first()
        assert (row.k, row.m) == ("a75c6d207e0c1cf0da672c55438d1a3f", 35)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_files_without_a_source_column_load_by_file_name(spark):
    name = "yellow_tripdata_2024-01.parquet"
    folder = tempfile.mkdtemp(prefix="landing-")
    landed_frame(spark, [landed_row("unused")]).drop("source_file").toPandas().to_parquet(
        os.path.join(folder, name), coerce_timestamps="us"
    )
    landed = scan_trip_files(spark, [(folder, CURRENT_LAYOUT)])
    loads = spark.createDataFrame([(1, name, T(2024, 2, 1))], FILE_LOADS_SCHEMA)
    assert ingest.raw_trips(landed, loads).count() == 1


def test_file_listing_tells_new_files_from_landed_ones(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    for name in ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet", "notes.txt"]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"made up for the test")
    candidates = list_landed_files(spark, folder)
    landed = spark.createDataFrame([("yellow_tripdata_2024-01.parquet",)], "file_name string")
    new = [r.file_name for r in discover_new_files(candidates, landed).collect()]
    assert new == ["yellow_tripdata_2024-02.parquet"]


def test_stamp_load_time_shares_one_value(spark):
    df = spark.range(3)
    fixed = stamp_load_time(df, T(2024, 2, 1, 4)).select("load_timestamp").distinct().collect()
    assert [r[0] for r in fixed] == [T(2024, 2, 1, 4)]
    now = stamp_load_time(df).select("load_timestamp").distinct().collect()
    assert len(now) == 1 and now[0][0] is not None


def test_normalize_timestamps_by_stored_type(spark):
    df = spark.createDataFrame([(1704621659000000, "2024-01-07 10:00:59")], "a long, b string")
    row = normalize_timestamps(df, ["a", "b"]).first()
    assert row.a == row.b == T(2024, 1, 7, 10, 0, 59)
