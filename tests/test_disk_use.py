"""What jobs over all trips send through a shuffle: times instead of keys, and no trips where times alone decide."""

from __future__ import annotations

import pytest
from conftest import data_dir
from trip_rows import T, payment_types, rate_codes, raw_frame, taxi_zones, trip
from tripmart import jobs
from tripmart.operators import star
from tripmart.operators.cleaning import clean_trips, join_dates_by_timestamp
from tripmart.plans import refresh
from tripmart.sources.tables import OPEN_FILES, write_loads, write_replace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trips_are_compared_before_their_keys_are_made(spark):
    # Made up for the test: the first two trips differ only within a millisecond, so they have the same key.
    began = [T(2024, 1, 7, 10, 0, 59, 1), T(2024, 1, 7, 10, 0, 59, 999), T(2024, 1, 7, 10, 0, 59, 1000)]
    raw = raw_frame(spark, [trip(tpep_pickup_datetime=at) for at in began])
    fact = star.fct_trips(raw, payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark)))
    assert fact.count() == 2
    text = plan(fact)
    assert text.count("Exchange hashpartitioning") == 1
    assert "md5" not in text[text.index("Exchange hashpartitioning"):]


def test_times_held_by_the_dimensions_need_no_shuffle_of_trips(spark):
    held, late = T(2024, 1, 7, 10, 0, 59), T(2023, 1, 7, 10, 0, 59)
    raw = raw_frame(spark, [trip(), trip(tpep_pickup_datetime=late), trip(tpep_pickup_datetime=None)])
    pickups = spark.createDataFrame([(held,), (held,)], "datetime timestamp_ntz")
    dropoffs = raw.selectExpr("tpep_dropoff_datetime AS datetime")
    kept = join_dates_by_timestamp(raw, pickups, dropoffs)
    assert [row.tpep_pickup_datetime for row in kept.collect()] == [held]
    assert "Exchange hashpartitioning" not in plan(kept)


@pytest.mark.parametrize(
    "job", ["fact_trip_durations", "zone_travel_times", "average_trip_duration_per_hour", "zone_revenue_by_month"]
)
def test_jobs_store_no_table_that_they_read_once(spark, monkeypatch, job):
    stored = []

    def store(df, path):
        stored.append(path.rsplit("/", 1)[-1])
        write_replace(df, path)

    monkeypatch.setattr(jobs, "write_replace", store)
    assert getattr(jobs, job)(spark, data_dir("sf0.001")).count() > 0
    assert set(stored) <= {job}


def test_trips_are_dealt_out_before_they_are_compared(spark):
    text = plan(jobs.peak_trips_under_way(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_COL" in text


def test_redelivered_trips_are_grouped_where_they_lie(spark):
    first, second = T(2024, 2, 1), T(2024, 3, 1)
    raw = raw_frame(spark, [trip(load_timestamp=at) for at in (first, second, second)] + [trip(vendorid=2, load_timestamp=first)])
    found = star.redelivered_trips(clean_trips(raw, payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark))))
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert [(row.loads, row.first_load, row.last_load) for row in found.collect()] == [(2, first, second)]


def test_kept_late_trips_are_not_looked_up(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(refresh, "dated_trips", None)
    inputs, paths = jobs.read_inputs(spark, data_dir("sf0.001")), refresh.MartPaths(str(tmp_path))
    refresh.run_incremental(spark, inputs.landed, inputs.file_loads, inputs.codes, paths, late="keep")
    assert refresh.read_fact(spark, paths.fact).count() == jobs.build_star(spark, data_dir("sf0.001")).fact_query.count()


def test_trips_without_repeats_are_not_shuffled(spark):
    raw = raw_frame(spark, [trip(), trip(vendorid=2), trip(vendorid=None)])
    fact = star.fct_trips(raw, payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark)))
    assert fact.count() == 3
    assert "Exchange hashpartitioning" not in plan(fact)


def test_repeated_trips_are_compared_whole_if_they_are_many(spark, monkeypatch):
    raw = raw_frame(spark, [trip(), trip(), trip(vendorid=2), trip(vendorid=None), trip(vendorid=None)])
    codes = payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark))
    few = star.fct_trips(raw, *codes).collect()
    monkeypatch.setattr(star, "small_or_none", lambda df: None)
    assert sorted(map(str, few)) == sorted(map(str, star.fct_trips(raw, *codes).collect()))
    assert len(few) == 3


def test_only_differing_facts_are_compared_whole(spark):
    raw = raw_frame(spark, [trip(vendorid=v) for v in (1, 2, None)])
    codes = payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark))
    full = star.fct_trips(raw, *codes)
    assert [row.vendorid for row in star.missing_facts(full, full.where("vendorid = 1 OR vendorid IS NULL")).collect()] == [2]
    assert "Exchange hashpartitioning" not in plan(star.missing_facts(full, full))


def test_tasks_that_compare_trips_grow_in_number(spark, monkeypatch):
    raw = raw_frame(spark, [trip(vendorid=v) for v in (1, 1, 2, 3, 4)])
    codes = payment_types(spark), rate_codes(spark), star.dim_taxi_zone(taxi_zones(spark))
    monkeypatch.setattr(star, "small_or_none", lambda df: None)
    monkeypatch.setattr(star, "TRIPS_PER_TASK", 1)
    fact = star.fct_trips(raw, *codes)
    assert "REPARTITION_BY_NUM" in plan(fact) and ", 6), REPARTITION" in plan(fact)
    assert fact.count() == 4


def test_folders_are_written_without_sorting_rows(spark, tmp_path):
    rows = spark.range(9).selectExpr("id", "id % 3 AS refresh_id")
    spark.conf.set(OPEN_FILES, "0")
    write_loads(rows, str(tmp_path / "loads"))
    assert int(spark.conf.get(OPEN_FILES)) > 0
    assert spark.read.parquet(str(tmp_path / "loads")).count() == 9
