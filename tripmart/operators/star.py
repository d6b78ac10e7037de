"""Star schema builders: code dimensions, date dimensions and the trip fact.

The raw table holds one row per landed record and load. From it the mart builds
two date dimensions (one row per distinct observed pickup or dropoff timestamp,
keyed by an MD5 of the millisecond text) and the trip fact: validated trips whose
two timestamps are replaced by their keys, deduplicated over all 20 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import add_calendar_parts, add_surrogate_key, datetime_key, whole_millisecond
from tripmart.operators.cleaning import clean_trips, filter_timestamp_present, join_dates_by_timestamp
from tripmart.schemas import DATE_DIM_COLUMNS, DIM_ZONE_COLUMNS, FACT_COLUMNS, KEY_COLUMNS
from tripmart.session import small_or_none

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def dim_payment_type(payment_types: DataFrame) -> DataFrame:
    """Payment code dimension: `(id, name)` passed through unchanged."""
    return payment_types.select("id", "name")


def dim_rate_code(rate_codes: DataFrame) -> DataFrame:
    """Rate code dimension: `(id, name)` passed through unchanged."""
    return rate_codes.select("id", "name")


def dim_taxi_zone(taxi_zones: DataFrame) -> DataFrame:
    """Zone dimension with lower-case names; 'N/A' stays text."""
    return taxi_zones.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    ).select(*DIM_ZONE_COLUMNS)


def distinct_timestamps(raw: DataFrame, col: str) -> DataFrame:
    """One row per distinct non-NULL value of `col`, named `datetime`."""
    return filter_timestamp_present(raw.select(F.col(col).alias("datetime")), "datetime").distinct()


# Tasks that look for equal hashes. Hashes are short, so a task has room for those of a billion trips in all.
HASH_TASKS = 200
# Trips that one task compares whole, about.
TRIPS_PER_TASK = 500_000


def spread_trips(trips: DataFrame, *by: str, tasks: int | None = None) -> DataFrame:
    """Deals trips out by their times and pickup zone, so equal trips meet in one task.

    What then groups or compares whole trips needs no further shuffle, and no task holds a table of
    all the trips that it reads. With `by`, trips that agree in these columns lie in few tasks.
    """
    columns = [*([tasks] if tasks else []), *by, PICKUP, DROPOFF, "pulocationid"]
    return trips.repartitionByRange(*columns) if by else trips.repartition(*columns)


def date_dimension_rows(stamps: DataFrame) -> DataFrame:
    """Key and calendar parts for each row of a one-column `datetime` table."""
    keyed = add_calendar_parts(add_surrogate_key(stamps, "datetime", "datetime_id"), "datetime")
    return keyed.select(*DATE_DIM_COLUMNS)


def dim_pickup_date(raw: DataFrame) -> DataFrame:
    """Pickup date dimension over every distinct pickup time, valid trip or not."""
    return date_dimension_rows(distinct_timestamps(raw, PICKUP))


def dim_dropoff_date(raw: DataFrame) -> DataFrame:
    """Dropoff date dimension over every distinct dropoff time, valid trip or not."""
    return date_dimension_rows(distinct_timestamps(raw, DROPOFF))


def distinct_facts(trips: DataFrame, *more: str, by_load: bool = False) -> DataFrame:
    """Fact rows, and `more` columns, of trips; rows equal in all of these appear once.

    `by_load` lays the rows out by the `more` columns, for a table with a folder for each load.
    """
    return project_fact_columns(distinct_trips(trips, *more, by_load=by_load), *more)


def distinct_trips(trips: DataFrame, *more: str, by_load: bool = False) -> DataFrame:
    """The rows of `distinct_facts` before their keys are made.

    Few trips repeat, so hashes tell which may, and only those are shuffled and compared. The others
    stay where they are read, however many there are. If too many may repeat, all are compared,
    and the number of tasks for that grows with the trips, not the memory of each.
    """
    trips = trips_by_millisecond(trips, *more)
    hashed = trips.withColumn("hash", F.xxhash64(*trips.columns))
    hashes = hashed.select("hash").repartition(HASH_TASKS, "hash")
    repeated = small_or_none(hashes.groupBy("hash").count().where("count > 1").select("hash"))
    if repeated is None:
        tasks = trips.count() // TRIPS_PER_TASK + 1
        return spread_trips(trips, *(more if by_load else ()), tasks=tasks).distinct()
    once, again = (hashed.join(F.broadcast(repeated), "hash", how).drop("hash") for how in ("left_anti", "left_semi"))
    return once.unionByName(spread_trips(again).distinct())


def trips_by_millisecond(trips: DataFrame, *more: str) -> DataFrame:
    """What makes a fact row, with times cut to the millisecond that a key stands for.

    Trips are compared by these, as keys take far more room in a shuffle.
    """
    trips = trips.withColumns({c: whole_millisecond(c) for c in (PICKUP, DROPOFF)})
    return trips.select(PICKUP, DROPOFF, *[c for c in FACT_COLUMNS if c not in KEY_COLUMNS], *more)


def project_fact_columns(trips: DataFrame, *more: str | Column) -> DataFrame:
    """The 20 fact columns, then `more`; the two trip timestamps are replaced by their keys."""
    return add_time_keys(trips).select(*FACT_COLUMNS, *more)


def add_time_keys(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        datetime_key(PICKUP).alias("pickup_datetime_id"),
        datetime_key(DROPOFF).alias("dropoff_datetime_id"),
    )


def missing_facts(full: DataFrame, part: DataFrame) -> DataFrame:
    """Rows of a fact that another one lacks, whose rows are all in the first. NULLs compare equal.

    Both hold distinct rows. So where they have equally many rows with one hash, these are the same, and
    only the rows of other hashes are shuffled and compared, unless they are too many.
    """
    hashes = [df.select(F.xxhash64(*FACT_COLUMNS).alias("hash"), F.lit(n).alias("n")) for df, n in ((full, 1), (part, -1))]
    surplus = hashes[0].union(hashes[1]).groupBy("hash").agg(F.sum("n").alias("n")).where("n > 0").select("hash")
    differing = small_or_none(surplus)
    if differing is None:
        return full.subtract(part)
    of_hash = F.xxhash64(*FACT_COLUMNS) == F.col("hash")
    full, part = (df.join(F.broadcast(differing), of_hash, "left_semi") for df in (full, part))
    return full.subtract(part)


def redelivered_trips(trips: DataFrame) -> DataFrame:
    """Valid trips that several loads brought: the fact columns but the load stamp, then `loads, first_load, last_load`.

    Distinct trips already lie together by their times, so they are grouped where they are.
    """
    shared = [c for c in FACT_COLUMNS if c != "load_timestamp"]
    distinct = spread_trips(trips_by_millisecond(trips)).distinct()
    repeated = (
        distinct.groupBy(*[c for c in distinct.columns if c != "load_timestamp"])
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
        .where(F.col("loads") >= 2)
    )
    return add_time_keys(repeated).select(*shared, "loads", "first_load", "last_load")


def fct_trips(
    raw: DataFrame,
    payment_dim: DataFrame,
    rate_dim: DataFrame,
    zone_dim: DataFrame,
    pickup_dim: DataFrame | None = None,
    dropoff_dim: DataFrame | None = None,
) -> DataFrame:
    """Cleaned, deduplicated, keyed trips.

    With both date dimensions given, a trip is kept only if both its timestamps
    are in them (an incremental refresh, where a dimension may lack a late one).
    A one-pass build over the whole raw table passes none: its dimensions hold
    every non-NULL timestamp of the raw table, and the time-order rule already
    requires both timestamps, so those two large joins could never drop a row.
    """
    trips = clean_trips(raw, payment_dim, rate_dim, zone_dim)
    if pickup_dim is not None and dropoff_dim is not None:
        trips = join_dates_by_timestamp(trips, pickup_dim, dropoff_dim)
    return distinct_facts(trips)
