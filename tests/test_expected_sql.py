"""Every declarative job returns exactly the rows its DuckDB statement states."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from tripmart import expected_sql as sql
from tripmart import jobs

CASES = {
    "scan_trip_files": (jobs.scan_trip_files, sql.SCAN_TRIP_FILES_SQL),
    "ingest_trip_files": (jobs.ingest_trip_files, sql.RAW_TRIPS_SQL),
    "discover_new_trip_files": (jobs.discover_new_trip_files, sql.DISCOVER_NEW_TRIP_FILES_SQL),
    "profile_landed_months": (jobs.profile_landed_months, sql.PROFILE_LANDED_MONTHS_SQL),
    "load_audit": (jobs.load_audit, sql.LOAD_AUDIT_SQL),
    "dim_payment_type": (jobs.dim_payment_type, sql.DIM_PAYMENT_TYPE_SQL),
    "dim_rate_code": (jobs.dim_rate_code, sql.DIM_RATE_CODE_SQL),
    "dim_taxi_zone": (jobs.dim_taxi_zone, sql.DIM_TAXI_ZONE_SQL),
    "dim_pickup_date": (jobs.dim_pickup_date, sql.DIM_PICKUP_DATE_SQL),
    "dim_dropoff_date": (jobs.dim_dropoff_date, sql.DIM_DROPOFF_DATE_SQL),
    "fct_trips": (jobs.fct_trips, sql.FCT_TRIPS_SQL),
    "trips_per_payment_method": (jobs.trips_per_payment_method, sql.TRIPS_PER_PAYMENT_METHOD_SQL),
    "total_amount_per_zone": (jobs.total_amount_per_zone, sql.TOTAL_AMOUNT_PER_ZONE_SQL),
    "total_amount_per_month": (jobs.total_amount_per_month, sql.TOTAL_AMOUNT_PER_MONTH_SQL),
    "average_trip_duration_per_hour": (
        jobs.average_trip_duration_per_hour,
        sql.AVERAGE_TRIP_DURATION_PER_HOUR_SQL,
    ),
    "zone_revenue_by_month": (jobs.zone_revenue_by_month, sql.ZONE_REVENUE_BY_MONTH_SQL),
    "zone_travel_times": (jobs.zone_travel_times, sql.ZONE_TRAVEL_TIMES_SQL),
    "reload_corrected_files": (jobs.reload_corrected_files, sql.RELOADED_FACT_SQL),
    "fact_trip_durations": (jobs.fact_trip_durations, sql.FACT_TRIP_DURATIONS_SQL),
    "fact_trips_labeled": (jobs.fact_trips_labeled, sql.FACT_TRIPS_LABELED_SQL),
    "redelivered_trips": (jobs.redelivered_trips, sql.REDELIVERED_TRIPS_SQL),
    "trip_rejection_counts": (jobs.trip_rejection_counts, sql.TRIP_REJECTION_COUNTS_SQL),
    "rejected_trip_rows": (jobs.rejected_trip_rows, sql.REJECTED_TRIP_ROWS_SQL),
    "quality_summary": (jobs.quality_summary, sql.QUALITY_SUMMARY_SQL),
}

CHECKS = [
    "check_raw_vendorid_not_null",
    "check_raw_ratecodeid_relationship",
    "check_raw_payment_type_relationship",
    "check_raw_pulocationid_relationship",
    "check_raw_dolocationid_relationship",
    "check_raw_flag_accepted_values",
    "check_raw_pickup_before_dropoff",
    "check_raw_cash_tips",
    "check_fct_vendorid_not_null",
    "check_fct_flag_accepted_values",
    "check_fct_passenger_count_limit",
    "check_fct_cash_tips",
    "check_dim_pickup_date_datetime_id_unique",
    "check_dim_pickup_date_datetime_id_not_null",
    "check_dim_dropoff_date_datetime_id_unique",
    "check_dim_dropoff_date_datetime_id_not_null",
    "check_dim_taxi_zone_location_id_unique",
    "check_dim_taxi_zone_location_id_not_null",
    "check_dim_taxi_zone_borough_not_null",
    "check_dim_taxi_zone_zone_not_null",
    "check_dim_rate_code_id_unique",
    "check_dim_rate_code_id_not_null",
    "check_dim_rate_code_name_not_null",
    "check_dim_rate_code_name_accepted_values",
    "check_dim_payment_type_id_unique",
    "check_dim_payment_type_id_not_null",
    "check_dim_payment_type_name_not_null",
    "check_dim_payment_type_name_accepted_values",
]
for _name in CHECKS:
    CASES[_name] = (getattr(jobs, _name), getattr(sql, _name.upper() + "_SQL"))

# The small copy with NULLs, repeated rows and repeated keys runs the jobs whose
# logic those rows stress; the smallest scale runs them all.
ODD_CASES = [
    "profile_landed_months",
    "ingest_trip_files",
    "dim_pickup_date",
    "fct_trips",
    "total_amount_per_zone",
    "total_amount_per_month",
    "average_trip_duration_per_hour",
    "zone_revenue_by_month",
    "zone_travel_times",
    "reload_corrected_files",
    "trip_rejection_counts",
    "rejected_trip_rows",
    "quality_summary",
    "redelivered_trips",
    "check_raw_flag_accepted_values",
    "check_dim_pickup_date_datetime_id_unique",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_scale(spark, name):
    job, statement = CASES[name]
    folder = data_dir("sf0.001")
    assert_same_rows(job(spark, folder), statement, folder)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, name):
    job, statement = CASES[name]
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), statement, folder)
