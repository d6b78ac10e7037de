"""Edge rows for the column functions, the cleaning rules, the reports and the checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trip_rows import T, payment_types, raw_frame, rate_codes, taxi_zones, trip
from tripmart.functions.columns import (
    calendar_parts,
    datetime_key,
    epoch_to_timestamp_ntz,
    minutes_crossed,
    to_int_code,
)
from tripmart.operators import quality, star
from tripmart.operators.cleaning import flag_rule_failures
from tripmart.schemas import AMOUNT_COLUMNS
from tripmart.sources.trip_files import lagged_month, select_lagged_month_files


def _codes(spark, cash_label="Cash"):
    return (
        star.dim_payment_type(payment_types(spark, cash_label)),
        star.dim_rate_code(rate_codes(spark)),
        star.dim_taxi_zone(taxi_zones(spark)),
    )


def _fact(spark, rows, cash_label="Cash"):
    return star.fct_trips(raw_frame(spark, rows), *_codes(spark, cash_label))


def test_epoch_micros_are_wall_clock(spark):
    df = spark.createDataFrame([(1704621659000000,)], "t long")
    assert df.select(epoch_to_timestamp_ntz("t")).first()[0] == T(2024, 1, 7, 10, 0, 59)


def test_integer_codes_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.49,), (None,)], "x double")
    got = [r[0] for r in df.select(to_int_code("x", df.schema["x"].dataType)).collect()]
    assert got == [3, -3, 1, None]


def test_key_and_weekday_of_a_sunday(spark):
    df = spark.createDataFrame([(T(2024, 1, 7, 10, 0, 59),)], "t timestamp_ntz")
    row = df.select(datetime_key("t").alias("k"), *calendar_parts("t")).first()
    assert row.k == "763508a6d773b4dacd69d30226124394"
    assert (row.weekday, row.hour, row.minute, row.second) == (0, 10, 0, 59)


def test_stamps_inside_one_millisecond_share_a_key(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 7, 10, 0, 59, 123100),), (T(2024, 1, 7, 10, 0, 59, 123900),), (T(2024, 1, 7, 10, 0, 59, 124000),)],
        "t timestamp_ntz",
    )
    keys = [r[0] for r in df.select(datetime_key("t")).collect()]
    assert keys[0] == keys[1] != keys[2]


def test_daylight_saving_gap_does_not_move_times(spark):
    # 02:30 does not exist on the wall clock in New York that day; the session runs there.
    df = spark.createDataFrame(
        [(T(2024, 3, 10, 2, 30, 10), T(2024, 3, 10, 3, 5, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        minutes_crossed("a", "b").alias("m"), F.hour("a").alias("h"), datetime_key("a").alias("k")
    ).first()
    assert (row.m, row.h, row.k) == (35, 2, "a75c6d207e0c1cf0da672c55438d1a3f")


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        (T(2024, 1, 7, 10, 0, 59), T(2024, 1, 7, 10, 1, 1), 1),
        (T(2024, 1, 7, 10, 5, 0), T(2024, 1, 7, 10, 5, 59), 0),
        (T(2024, 1, 31, 23, 50), T(2024, 2, 1, 0, 20), 30),
    ],
)
def test_minutes_count_boundaries_crossed(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_crossed("a", "b")).first()[0] == minutes


def test_each_cleaning_rule_drops_its_row(spark):
    dropped = [
        trip(trip_distance=0.0),
        trip(trip_distance=-1.0),
        trip(trip_distance=None),
        trip(tpep_dropoff_datetime=BASE_PICKUP),
        trip(tpep_dropoff_datetime=BASE_PICKUP - dt.timedelta(minutes=1)),
        trip(tpep_pickup_datetime=None),
        trip(payment_type=0),
        trip(ratecodeid=99),
        trip(ratecodeid=None),
        trip(pulocationid=999),
        trip(dolocationid=999),
        trip(payment_type=2, tip_amount=1.0),
    ]
    for c in AMOUNT_COLUMNS:
        dropped.append(trip(**{c: -0.01}))
        dropped.append(trip(**{c: None}))
    assert _fact(spark, dropped).count() == 0


def test_rows_that_stay(spark):
    kept = [
        trip(**{c: 0.0 for c in AMOUNT_COLUMNS}),
        trip(payment_type=2, tip_amount=0.0, fare_amount=11.0),
        trip(passenger_count=11, fare_amount=12.0),
        trip(vendorid=None, fare_amount=13.0),
        trip(store_and_fwd_flag="X", fare_amount=14.0),
        trip(store_and_fwd_flag=None, fare_amount=15.0),
    ]
    assert _fact(spark, kept).count() == len(kept)


def test_cash_is_found_by_label_in_any_case(spark):
    rows = [trip(payment_type=2, tip_amount=1.0), trip(payment_type=2, tip_amount=0.0)]
    assert _fact(spark, rows, cash_label="cAsH").count() == 1


def test_repeats_collapse_within_a_load_but_not_across_loads(spark):
    later = T(2024, 3, 1)
    rows = [trip(), trip(), trip(load_timestamp=later)]
    fact = _fact(spark, rows)
    assert fact.count() == 2
    assert {r.load_timestamp for r in fact.collect()} == {BASE_LOAD, later}


def test_rule_flags_match_the_fact(spark):
    rows = [
        trip(),
        trip(payment_type=0),
        trip(payment_type=2, tip_amount=None),
        trip(payment_type=None, tip_amount=None),
        trip(trip_distance=None, ratecodeid=None),
    ]
    flagged = flag_rule_failures(raw_frame(spark, rows), *_codes(spark)).collect()
    fails = [sorted(k[5:] for k, v in r.asDict().items() if k.startswith("fail_") and v) for r in flagged]
    assert sorted(fails) == sorted(
        [[], ["payment"], ["amounts", "cash_tip"], ["amounts", "payment"], ["distance", "rate"]]
    )


def test_checks_find_planted_violations(spark):
    rows = [
        trip(vendorid=None),
        trip(ratecodeid=99),
        trip(payment_type=0),
        trip(pulocationid=999),
        trip(dolocationid=999),
        trip(store_and_fwd_flag=" N"),
        trip(store_and_fwd_flag="n"),
        trip(tpep_dropoff_datetime=BASE_PICKUP),
        trip(payment_type=2, tip_amount=1.0),
        trip(passenger_count=11),
        trip(passenger_count=10, fare_amount=11.0),
    ]
    raw = raw_frame(spark, rows)
    pay, rate, zone = _codes(spark)
    assert quality.check_not_null(raw, "vendorid").count() == 1
    assert quality.check_relationships(raw, "ratecodeid", rate, "id").count() == 1
    assert quality.check_relationships(raw, "payment_type", pay, "id").count() == 1
    assert quality.check_relationships(raw, "pulocationid", zone, "location_id").count() == 1
    flags = quality.check_accepted_values(raw, "store_and_fwd_flag", ["Y", "N"]).collect()
    assert sorted(r.value_field for r in flags) == [" N", "n"]
    assert quality.check_pickup_before_dropoff(raw).count() == 1
    assert quality.check_no_cash_tips(raw, pay).count() == 1
    fact = star.fct_trips(raw, pay, rate, zone)
    assert quality.check_passenger_limit(fact).count() == 1
    assert quality.check_no_cash_tips(fact, pay).count() == 0
    summary = {
        (r.table_name, r.column_name, r.check_name): r.failures
        for r in quality.quality_summary(
            raw, star.dim_pickup_date(raw), star.dim_dropoff_date(raw), zone, rate, pay, fact
        ).collect()
    }
    assert len(summary) == 27
    assert summary[("raw_trips", "store_and_fwd_flag", "accepted_values")] == 2
    assert summary[("raw_trips", "tpep_pickup_datetime", "pickup_before_dropoff")] == 1
    assert summary[("fct_trips", "passenger_count", "passenger_count_limit")] == 1
    assert summary[("fct_trips", "tip_amount", "tip_not_for_cash_payment")] == 0


def test_unique_check_reports_repeated_keys(spark):
    zones = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "location_id int, zone string")
    assert [tuple(r) for r in quality.check_unique(zones, "location_id").collect()] == [(1, 2)]


def test_several_cash_labels_fail_the_cash_check(spark):
    raw = raw_frame(spark, [trip(payment_type=2, tip_amount=1.0)])
    two_cash = spark.createDataFrame([(2, "Cash"), (7, "CASH")], "id int, name string")
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        quality.check_no_cash_tips(raw, two_cash).collect()
    no_cash = spark.createDataFrame([(1, "Credit card")], "id int, name string")
    assert quality.check_no_cash_tips(raw, no_cash).count() == 0


@pytest.mark.parametrize(
    "as_of,month",
    [(dt.date(2025, 3, 20), "2024-10"), (dt.date(2024, 5, 1), "2023-12"), (dt.date(2024, 6, 30), "2024-01")],
)
def test_lagged_month_wraps_years(as_of, month):
    assert lagged_month(as_of) == month


def test_lagged_month_selection_by_file_name(spark):
    files = spark.createDataFrame(
        [("yellow_tripdata_2024-01.part-00000.parquet",), ("yellow_tripdata_2024-01.part-00001.parquet",), ("yellow_tripdata_2024-02.part-00000.parquet",)],
        "source_file string",
    )
    got = select_lagged_month_files(files, dt.date(2024, 6, 30)).collect()
    assert sorted(r.source_file for r in got) == [
        "yellow_tripdata_2024-01.part-00000.parquet",
        "yellow_tripdata_2024-01.part-00001.parquet",
    ]
    with pytest.raises(FileNotFoundError, match="2023-12"):
        select_lagged_month_files(files, dt.date(2024, 5, 1))


BASE_PICKUP = T(2024, 1, 7, 10, 0, 59)
BASE_LOAD = T(2024, 2, 1, 4, 0, 0)
