"""Fare percentiles of spans against exact ranks, the monthly run and the profile of landed months."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir, normalized
from trip_rows import T, landed_frame, landed_row, payment_types, rate_codes, taxi_zones
from tripmart import expected_sql as sql
from tripmart import jobs
from tripmart.operators.profile import profile_landed_months
from tripmart.sources.trip_files import cast_trip_columns

FARES_SQL = sql.FCT_TRIPS_SQL.replace(
    "SELECT * FROM fct_trips",
    """SELECT z.Borough, CAST(date_trunc('month', d.datetime) AS DATE), f.fare_amount
    FROM fct_trips f
    JOIN taxi_zones z ON z.LocationID = f.pulocationid
    JOIN (SELECT datetime_id, min(datetime) AS datetime FROM dim_pickup_date GROUP BY datetime_id) d
      ON d.datetime_id = f.pickup_datetime_id""",
)


def test_the_monthly_run_adds_the_trips_of_files_not_loaded_before(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.load_lagged_month(spark, folder).drop("load_timestamp"), sql.LAGGED_MONTH_TRIPS_SQL, folder)


def test_profile_tells_new_values_and_missing_fields(spark):
    first, second = "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-03.parquet"
    rows = [landed_row(first, extra=0.0), landed_row(first, extra=None), landed_row(second, extra=-0.0)]
    rows += [landed_row(second, extra=2.5), landed_row("unnamed.parquet", extra=7.0)]
    profile = profile_landed_months(cast_trip_columns(landed_frame(spark, rows))).where("field = 'extra'")
    assert normalized(profile.collect()) == [
        ("2024-01", "extra", 2, 0.5, None, 1, 1),
        ("2024-03", "extra", 2, 0.0, 0.5, 2, 1),
    ]
    empty = cast_trip_columns(landed_frame(spark, []))
    assert profile_landed_months(empty).count() == 0
