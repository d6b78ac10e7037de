"""Runnable jobs of the trip mart, one per published table or check.

Each job takes a Spark session and the folder holding the landed trip tables
(`trip_records`, `trip_records_legacy`), the load log (`file_loads`) and the
three code lists (`payment_types`, `rate_codes`, `taxi_zones`), runs the work on
Spark and returns the resulting DataFrame. Jobs that maintain tables write them
below a fresh folder under `spark.checkpoint.dir` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import fleet, profile, quality, reports, star
from tripmart.operators.cleaning import RULES, clean_trips, flag_rule_failures
from tripmart.plans import fares, ingest, landing, load_checks, mart, refresh, reload
from tripmart.plans.refresh import CodeLists, MartPaths
from tripmart.schemas import (
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    FACT_COLUMNS,
    PAYMENT_TYPE_NAMES,
    RATE_CODE_NAMES,
    RAW_COLUMNS,
    STORE_AND_FORWARD_FLAGS,
)
from tripmart.session import new_run_dir
from tripmart.sources import trip_files
from tripmart.streaming import ingest_stream, zone_revenue
from tripmart.sources.tables import (
    REFRESH_COLUMN,
    read_code_list,
    read_file_loads,
    read_zone_list,
    write_replace,
)

# Month whose lagged file `select_lagged_month_files` picks when no date is given.
DEFAULT_AS_OF = dt.date(2025, 3, 20)
# Day of the monthly run that `load_lagged_month` makes when no date is given.
DEFAULT_RUN_DAY = dt.date(2025, 4, 20)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one folder, each opened when a job first asks for it."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def landed(self) -> DataFrame:
        return trip_files.scan_landed_tables(self.spark, self.path("trip_records"), self.path("trip_records_legacy"))

    @cached_property
    def file_loads(self) -> DataFrame:
        return read_file_loads(self.spark, self.path("file_loads"))

    @cached_property
    def payment_types(self) -> DataFrame:
        return read_code_list(self.spark, self.path("payment_types"))

    @cached_property
    def rate_codes(self) -> DataFrame:
        return read_code_list(self.spark, self.path("rate_codes"))

    @cached_property
    def taxi_zones(self) -> DataFrame:
        return read_zone_list(self.spark, self.path("taxi_zones"))

    @property
    def codes(self) -> CodeLists:
        return refresh.code_lists(self.payment_types, self.rate_codes, self.taxi_zones)


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


# ---------------------------------------------------------------- one-pass build


@dataclass(frozen=True)
class Star:
    """Tables of a one-pass build; each is made, written and read back when a job first asks for it.

    The raw table stays a query over the landed files, so no second copy of all trips is stored. A job
    that reads another table just once takes its query too, and stores nothing but its result.
    """

    inputs: Inputs
    paths: MartPaths

    @cached_property
    def raw(self) -> DataFrame:
        return ingest.raw_trips(self.inputs.landed, self.inputs.file_loads)

    @cached_property
    def codes(self) -> CodeLists:
        return self.inputs.codes

    @cached_property
    def pickup(self) -> DataFrame:
        return _replace_and_read(self.inputs.spark, self.pickup_query, self.paths.pickup_dim)

    @cached_property
    def dropoff(self) -> DataFrame:
        return _replace_and_read(self.inputs.spark, self.dropoff_query, self.paths.dropoff_dim)

    @property
    def pickup_query(self) -> DataFrame:
        return star.dim_pickup_date(self.raw)

    @property
    def dropoff_query(self) -> DataFrame:
        return star.dim_dropoff_date(self.raw)

    @property
    def valid_trips(self) -> DataFrame:
        return clean_trips(self.raw, self.codes.payment, self.codes.rate, self.codes.zone)

    @property
    def fact_query(self) -> DataFrame:
        return star.fct_trips(self.raw, self.codes.payment, self.codes.rate, self.codes.zone)

    @cached_property
    def fact(self) -> DataFrame:
        return _replace_and_read(self.inputs.spark, self.fact_query, self.paths.fact)


def build_star(spark: SparkSession, data_dir: str, name: str = "star") -> Star:
    return Star(read_inputs(spark, data_dir), MartPaths(new_run_dir(spark, name)))


def _replace_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_replace(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- sources


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row of both layouts, typed, with its source file."""
    return read_inputs(spark, data_dir).landed


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every load into a fresh raw table, run them again (a no-op) and read it back."""
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, "ingest"))
    ingest.ingest_trip_files(spark, inputs.landed, inputs.file_loads, paths.raw)
    ingest.ingest_trip_files(spark, inputs.landed, inputs.file_loads, paths.raw)
    return ingest.read_raw_table(spark, paths.raw)


def discover_new_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files no load run has loaded yet."""
    inputs = read_inputs(spark, data_dir)
    return trip_files.discover_new_trip_files(inputs.landed, inputs.file_loads)


def select_lagged_month_files(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed files of the month five months before `as_of`."""
    return trip_files.select_lagged_month_files(read_inputs(spark, data_dir).landed, as_of)


def profile_landed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct and new values of each trip field per landed month, loaded or not."""
    return profile.profile_landed_months(read_inputs(spark, data_dir).landed)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each load run appended; zero for reruns."""
    inputs = read_inputs(spark, data_dir)
    return ingest.load_audit(inputs.landed, inputs.file_loads)


# ---------------------------------------------------------------- dimensions and fact


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return _replace_and_read(
        spark, star.dim_payment_type(inputs.payment_types), new_run_dir(spark, "dim_payment_type")
    )


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return _replace_and_read(spark, star.dim_rate_code(inputs.rate_codes), new_run_dir(spark, "dim_rate_code"))


def dim_taxi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return _replace_and_read(spark, star.dim_taxi_zone(inputs.taxi_zones), new_run_dir(spark, "dim_taxi_zone"))


def dim_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star(spark, data_dir).pickup


def dim_dropoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star(spark, data_dir).dropoff


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass fact over the whole raw table, written and read back."""
    return build_star(spark, data_dir).fact


# ---------------------------------------------------------------- reports


def trips_per_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return _replace_and_read(
        spark, reports.trips_per_payment_method(s.fact, s.codes.payment), s.paths.table("trips_per_payment_method")
    )


def total_amount_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return _replace_and_read(
        spark, reports.total_amount_per_zone(s.fact, s.codes.zone), s.paths.table("total_amount_per_zone")
    )


def total_amount_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return _replace_and_read(
        spark, reports.total_amount_per_month(s.fact_query, s.pickup_query), s.paths.table("total_amount_per_month")
    )


def average_trip_duration_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return _replace_and_read(
        spark,
        reports.average_trip_duration_per_hour(s.fact_query, s.pickup_query, s.dropoff_query),
        s.paths.table("average_trip_duration_per_hour"),
    )


def zone_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per pickup zone label and calendar month, years kept apart."""
    s = build_star(spark, data_dir)
    return _replace_and_read(
        spark,
        reports.zone_revenue_by_month(s.fact_query, s.pickup_query, s.codes.zone),
        s.paths.table("zone_revenue_by_month"),
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and usual and worst minutes from each zone to each other."""
    s = build_star(spark, data_dir)
    return reports.zone_travel_times(s.fact_query, s.pickup_query, s.dropoff_query, s.codes.zone)


def fact_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return reports.fact_trip_durations(s.fact_query, s.pickup_query, s.dropoff_query)


def fact_trips_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    return reports.fact_trips_labeled(s.fact, s.codes.payment, s.codes.zone)


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each day per pickup zone; a trip that several loads brought counts once."""
    s = build_star(spark, data_dir)
    trips = s.valid_trips.select(*[c for c in RAW_COLUMNS if c != "load_timestamp"])
    return fleet.peak_trips_under_way(star.spread_trips(trips).distinct(), s.codes.zone)


# ---------------------------------------------------------------- reconciliation


def trip_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each cleaning rule, plus repeats the fact's DISTINCT merged."""
    s = build_star(spark, data_dir)
    flagged = flag_rule_failures(s.raw, s.codes.payment, s.codes.rate, s.codes.zone)
    passing = F.lit(True)
    for r in RULES:
        passing = passing & ~F.col(f"fail_{r}")
    counts = flagged.agg(
        *[F.count_if(F.col(f"fail_{r}")).alias(r) for r in RULES],
        F.count_if(passing).alias("_passing"),
    )
    fact_rows = s.fact.agg(F.count(F.lit(1)).alias("_fact"))
    rows = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rejected")) for r in RULES])
        ).alias("x")
    ).select("x.*")
    # Two one-row aggregates meet on a constant key.
    dup = (
        counts.select(F.lit(1).alias("_k"), "_passing")
        .join(fact_rows.select(F.lit(1).alias("_k"), "_fact"), "_k")
        .select(F.lit("duplicate").alias("rule"), (F.col("_passing") - F.col("_fact")).cast("long").alias("rejected"))
    )
    return rows.unionByName(dup)


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing at least one cleaning rule, with the sorted rules they fail."""
    s = build_star(spark, data_dir)
    codes = s.codes
    flagged = flag_rule_failures(s.raw, codes.payment, codes.rate, codes.zone)
    rules = F.array_compact(F.array(*[F.when(F.col(f"fail_{r}"), F.lit(r)) for r in RULES]))
    return flagged.select(*RAW_COLUMNS, rules.alias("failed_rules")).where(F.size("failed_rules") > 0)


def redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips the fact holds under more than one load stamp."""
    return star.redelivered_trips(build_star(spark, data_dir).valid_trips)


# ---------------------------------------------------------------- incremental refresh


def _incremental(spark: SparkSession, data_dir: str, late: str = "drop") -> tuple[Inputs, MartPaths]:
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, f"incremental-{late}"))
    refresh.run_incremental(spark, inputs.landed, inputs.file_loads, inputs.codes, paths, late)
    return inputs, paths


def refresh_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fact after refreshing once per load, late trips lost as the marks dictate."""
    _, paths = _incremental(spark, data_dir, "drop")
    return refresh.read_fact(spark, paths.fact)


def refresh_star_keep_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fact after refreshing once per load, keeping late trips."""
    _, paths = _incremental(spark, data_dir, "keep")
    return refresh.read_fact(spark, paths.fact)


def dim_pickup_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    _, paths = _incremental(spark, data_dir, "drop")
    return refresh.read_date_dim(spark, paths.pickup_dim)


def dim_dropoff_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    _, paths = _incremental(spark, data_dir, "drop")
    return refresh.read_date_dim(spark, paths.dropoff_dim)


def refresh_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, paths = _incremental(spark, data_dir, "drop")
    return refresh.refresh_marks(spark, paths)


def refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, paths = _incremental(spark, data_dir, "drop")
    return refresh.refresh_audit(spark, inputs.file_loads, paths)


def late_trips_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass fact rows missing from the incremental fact (NULLs compare equal)."""
    inputs, paths = _incremental(spark, data_dir, "drop")
    codes = inputs.codes
    # The one-pass fact over the same raw table the refreshes read.
    full = star.fct_trips(ingest.read_raw_table(spark, paths.raw), codes.payment, codes.rate, codes.zone)
    return star.missing_facts(full, refresh.read_fact(spark, paths.fact))


def late_trip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, report the trips that the refreshes would lose, and only then refresh."""
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, "late-candidates"))
    ingest.ingest_trip_files(spark, inputs.landed, inputs.file_loads, paths.raw)
    loads = [run.load_id for run in refresh.ordered_loads(inputs.file_loads)]
    report = _replace_and_read(
        spark,
        refresh.late_trip_candidates(spark, paths, inputs.codes, loads),
        paths.table("late_trip_candidates"),
    )
    refresh.refresh_star(spark, paths, inputs.codes, loads)
    return report


def refresh_star_per_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the 27 checks after every load of the incremental refresh."""
    inputs, paths = _incremental(spark, data_dir, "drop")
    load_checks.store_load_checks(spark, inputs.file_loads, inputs.codes, paths)
    return load_checks.read_load_checks(spark, paths)


def reload_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after every load, where a later load of a file replaces its earlier rows."""
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, "reload"))
    reload.reload_trip_files(spark, inputs.landed, inputs.file_loads, inputs.codes, paths)
    return reload.read_reloaded_fact(spark, paths)


def load_landing_folder(
    spark: SparkSession, current: str, legacy: str, payment_types: str, rate_codes: str, taxi_zones: str
) -> DataFrame:
    """Load two folders of plain monthly files, one per layout, with CSV code lists; account for each file."""
    paths = MartPaths(new_run_dir(spark, "landing"))
    codes = landing.read_csv_code_lists(spark, payment_types, rate_codes, taxi_zones)
    landing.load_landing_folder(spark, [(current, CURRENT_LAYOUT), (legacy, LEGACY_LAYOUT)], codes, paths)
    return landing.account_per_file(spark, paths)


def load_lagged_month(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    """The trips that the monthly run adds to the fact, after all logged loads; late trips are kept."""
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, "monthly"))
    ingest.ingest_trip_files(spark, inputs.landed, inputs.file_loads, paths.raw)
    landing.finish_open_loads(spark, inputs.codes, paths)
    loads = landing.load_lagged_month(spark, inputs.landed, inputs.codes, paths, as_of)
    fact = refresh.read_fact(spark, paths.fact, keep_refresh_id=True)
    return fact.where(F.col(REFRESH_COLUMN).isin(loads)).select(*FACT_COLUMNS)


def fare_percentiles_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare percentiles per pickup borough for every span of months, from what each load left."""
    inputs, paths = _incremental(spark, data_dir, "keep")
    fares.store_fare_sketches(spark, paths, inputs.codes.zone)
    return fares.fare_percentiles_by_span(spark, paths)


def refresh_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One end-to-end run after each load, in warn mode; returns the final revenue-per-zone report."""
    inputs = read_inputs(spark, data_dir)
    paths = MartPaths(new_run_dir(spark, "mart"))
    mart.refresh_trip_mart(
        spark,
        inputs.landed,
        inputs.file_loads,
        inputs.payment_types,
        inputs.rate_codes,
        inputs.taxi_zones,
        paths,
        on_failure="warn",
    )
    return spark.read.parquet(paths.table("total_amount_per_zone"))


# ---------------------------------------------------------------- data quality


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = build_star(spark, data_dir)
    summary = quality.quality_summary(
        s.raw, s.pickup, s.dropoff, s.codes.zone, s.codes.rate, s.codes.payment, s.fact
    )
    return _replace_and_read(spark, summary, s.paths.table("quality_summary"))


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Inputs]:
    """The raw table as a query over the landed files, so that a check reads only what it needs."""
    inputs = read_inputs(spark, data_dir)
    return ingest.raw_trips(inputs.landed, inputs.file_loads), inputs


def check_raw_vendorid_not_null(spark, data_dir):
    return quality.check_not_null(_raw(spark, data_dir)[0], "vendorid")


def check_raw_ratecodeid_relationship(spark, data_dir):
    raw, inputs = _raw(spark, data_dir)
    return quality.check_relationships(raw, "ratecodeid", star.dim_rate_code(inputs.rate_codes), "id")


def check_raw_payment_type_relationship(spark, data_dir):
    raw, inputs = _raw(spark, data_dir)
    return quality.check_relationships(raw, "payment_type", star.dim_payment_type(inputs.payment_types), "id")


def check_raw_pulocationid_relationship(spark, data_dir):
    raw, inputs = _raw(spark, data_dir)
    return quality.check_relationships(raw, "pulocationid", star.dim_taxi_zone(inputs.taxi_zones), "location_id")


def check_raw_dolocationid_relationship(spark, data_dir):
    raw, inputs = _raw(spark, data_dir)
    return quality.check_relationships(raw, "dolocationid", star.dim_taxi_zone(inputs.taxi_zones), "location_id")


def check_raw_flag_accepted_values(spark, data_dir):
    return quality.check_accepted_values(_raw(spark, data_dir)[0], "store_and_fwd_flag", STORE_AND_FORWARD_FLAGS)


def check_raw_pickup_before_dropoff(spark, data_dir):
    return quality.check_pickup_before_dropoff(_raw(spark, data_dir)[0])


def check_raw_cash_tips(spark, data_dir):
    raw, inputs = _raw(spark, data_dir)
    return quality.check_no_cash_tips(raw, star.dim_payment_type(inputs.payment_types))


def check_fct_vendorid_not_null(spark, data_dir):
    return quality.check_not_null(build_star(spark, data_dir).fact_query, "vendorid")


def check_fct_flag_accepted_values(spark, data_dir):
    return quality.check_accepted_values(build_star(spark, data_dir).fact_query, "store_and_fwd_flag", STORE_AND_FORWARD_FLAGS)


def check_fct_passenger_count_limit(spark, data_dir):
    return quality.check_passenger_limit(build_star(spark, data_dir).fact_query)


def check_fct_cash_tips(spark, data_dir):
    inputs = read_inputs(spark, data_dir)
    return quality.check_no_cash_tips(build_star(spark, data_dir).fact_query, star.dim_payment_type(inputs.payment_types))


def check_dim_pickup_date_datetime_id_unique(spark, data_dir):
    return quality.check_unique(star.dim_pickup_date(build_star(spark, data_dir).raw), "datetime_id")


def check_dim_pickup_date_datetime_id_not_null(spark, data_dir):
    return quality.check_not_null(star.dim_pickup_date(build_star(spark, data_dir).raw), "datetime_id")


def check_dim_dropoff_date_datetime_id_unique(spark, data_dir):
    return quality.check_unique(star.dim_dropoff_date(build_star(spark, data_dir).raw), "datetime_id")


def check_dim_dropoff_date_datetime_id_not_null(spark, data_dir):
    return quality.check_not_null(star.dim_dropoff_date(build_star(spark, data_dir).raw), "datetime_id")


def check_dim_taxi_zone_location_id_unique(spark, data_dir):
    return quality.check_unique(dim_taxi_zone(spark, data_dir), "location_id")


def check_dim_taxi_zone_location_id_not_null(spark, data_dir):
    return quality.check_not_null(dim_taxi_zone(spark, data_dir), "location_id")


def check_dim_taxi_zone_borough_not_null(spark, data_dir):
    return quality.check_not_null(dim_taxi_zone(spark, data_dir), "borough")


def check_dim_taxi_zone_zone_not_null(spark, data_dir):
    return quality.check_not_null(dim_taxi_zone(spark, data_dir), "zone")


def check_dim_rate_code_id_unique(spark, data_dir):
    return quality.check_unique(dim_rate_code(spark, data_dir), "id")


def check_dim_rate_code_id_not_null(spark, data_dir):
    return quality.check_not_null(dim_rate_code(spark, data_dir), "id")


def check_dim_rate_code_name_not_null(spark, data_dir):
    return quality.check_not_null(dim_rate_code(spark, data_dir), "name")


def check_dim_rate_code_name_accepted_values(spark, data_dir):
    return quality.check_accepted_values(dim_rate_code(spark, data_dir), "name", RATE_CODE_NAMES)


def check_dim_payment_type_id_unique(spark, data_dir):
    return quality.check_unique(dim_payment_type(spark, data_dir), "id")


def check_dim_payment_type_id_not_null(spark, data_dir):
    return quality.check_not_null(dim_payment_type(spark, data_dir), "id")


def check_dim_payment_type_name_not_null(spark, data_dir):
    return quality.check_not_null(dim_payment_type(spark, data_dir), "name")


def check_dim_payment_type_name_accepted_values(spark, data_dir):
    return quality.check_accepted_values(dim_payment_type(spark, data_dir), "name", PAYMENT_TYPE_NAMES)


# ---------------------------------------------------------------- streaming


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files of both layouts into a fresh raw table, twice.

    The second run finds no unread file and appends nothing; the result is the
    raw table with each file's rows exactly once.
    """
    run = new_run_dir(spark, "stream")
    layouts = [("trip_records.parquet", CURRENT_LAYOUT), ("trip_records_legacy.parquet", LEGACY_LAYOUT)]
    for _ in range(2):
        ingest_stream.stream_ingest_trip_files(spark, data_dir, f"{run}/raw", f"{run}/checkpoint", layouts)
    return ingest_stream.read_streamed_raw(spark, f"{run}/raw")


def stream_hourly_zone_revenue(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str) -> DataFrame:
    """Revenue per pickup zone and hour after all files landed in `trip_records` and `trip_records_legacy` are read.

    `data_dir` holds the code lists. Called again with the same `out_dir`, it goes on with the files landed since.
    """
    codes = read_inputs(spark, data_dir).codes
    layouts = [("trip_records", CURRENT_LAYOUT), ("trip_records_legacy", LEGACY_LAYOUT)]
    zone_revenue.stream_hourly_zone_revenue(spark, landing_dir, out_dir, layouts, codes)
    return zone_revenue.read_hourly_zone_revenue(spark, out_dir, codes.zone)
