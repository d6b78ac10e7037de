"""Late-trip warnings, check results per load, reloaded files and landing folders, on made-up loads."""

from __future__ import annotations
from trip_rows import T, landed_frame, landed_row, payment_types, rate_codes, taxi_zones
from tripmart.plans import ingest, refresh, reload
from tripmart.schemas import FILE_LOADS_SCHEMA
from tripmart.session import new_run_dir
from tripmart.sources.trip_files import cast_trip_columns

JAN, FEB = "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet"
LATE = T(2024, 1, 2, 7)
LANDED = [
    landed_row(JAN, tpep_pickup_datetime=T(2024, 1, 5, 8), tpep_dropoff_datetime=T(2024, 1, 5, 9)),
    landed_row(FEB, tpep_pickup_datetime=T(2024, 2, 5, 8), tpep_dropoff_datetime=T(2024, 2, 5, 9), vendorid=None),
    landed_row(FEB, tpep_pickup_datetime=LATE, tpep_dropoff_datetime=T(2024, 1, 2, 8)),
]
LOADS = [(1, JAN, T(2024, 2, 1)), (2, FEB, T(2024, 3, 1)), (3, JAN, T(2024, 4, 1))]


def _inputs(spark, name):
    codes = refresh.code_lists(payment_types(spark), rate_codes(spark), taxi_zones(spark))
    landed = cast_trip_columns(landed_frame(spark, LANDED))
    return landed, spark.createDataFrame(LOADS, FILE_LOADS_SCHEMA), codes, refresh.MartPaths(new_run_dir(spark, name))


def test_a_later_load_replaces_the_rows_of_its_file(spark):
    landed, loads, codes, paths = _inputs(spark, "test-reload")
    assert reload.reload_trip_files(spark, landed, loads.where("load_id < 3"), codes, paths) == 2
    assert reload.reload_trip_files(spark, landed.where("fare_amount < 0"), loads, codes, paths) == 1
    # The new delivery of the first file is empty, so none of its old rows stay.
    stamps = {r.load_timestamp for r in reload.read_reloaded_fact(spark, paths).collect()}
    assert stamps == {T(2024, 3, 1)} and reload.read_reloaded_raw(spark, paths).count() == 2
    assert reload.reload_trip_files(spark, landed, loads, codes, paths) == 0


def test_trips_are_not_shuffled_to_find_late_ones(spark):
    landed, loads, codes, paths = _inputs(spark, "test-late-plan")
    ingest.ingest_trip_files(spark, landed, loads, paths.raw)
    late = refresh.late_trip_candidates(spark, paths, codes, [1, 2, 3])
    assert "Exchange hashpartitioning" not in late._jdf.queryExecution().executedPlan().toString()
