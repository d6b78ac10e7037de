"""Incremental refresh of the star schema.

After each load run the refresh brings the two date dimensions and the fact up to
date, in that order, appending only:

* A date dimension adds one row per distinct non-NULL timestamp of the raw table
  strictly above its own largest `datetime` (an empty dimension takes all). With
  `late="keep"` it instead adds every timestamp it does not hold yet, so late
  trips are not lost.
* The fact adds the trips the one-pass fact rule builds from raw rows loaded
  strictly after its own largest `load_timestamp`, keeping a trip only if both of
  its timestamps are by then in the dimensions.

Each mark is read from its own target table. Every refresh writes into its own
hidden `refresh_id` partition (the load id), so per-load audits are a group-by,
and nothing already stored is ever rewritten. A log names the loads whose refresh is
done. A refresh reads only the raw folders of the others: the marks have passed
whatever the earlier ones brought. A rerun with no new load therefore reads and
writes nothing.

The date dimensions are stored by calendar month as well, and a refresh of the fact
reads only the months in which its new trips begin or end.

Catching up several loads does not loop over them: the marks only ever rise to
the running maximum of what each refresh saw, so the refreshes after loads
p1 < p2 < ... are computed together, with a prefix maximum over one small row
per load deciding which timestamps and trips each refresh admits. A batch of one
load is exactly the single refresh described above.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripmart.functions.columns import calendar_parts, datetime_key, minute_index, ntz_literal
from tripmart.operators.cleaning import clean_trips, join_dates_by_timestamp
from tripmart.operators.quality import code_list_checks, found_marker
from tripmart.operators.star import DROPOFF, PICKUP, dim_payment_type, dim_rate_code, dim_taxi_zone, distinct_trips, project_fact_columns
from tripmart.plans.ingest import ingest_trip_files, read_load_log, read_raw_loads, read_raw_table
from tripmart.schemas import (
    DATE_DIM_COLUMNS,
    DATE_DIM_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    RAW_COLUMNS,
)
from tripmart.session import at_once, in_memory, small_frame, small_or_none
from tripmart.sources.tables import COMPRESSION, REFRESH_COLUMN, folder_writer, read_growing_table, read_or_empty


@dataclass(frozen=True)
class MartPaths:
    """Where each table of one mart lives, below one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def raw(self) -> str:
        return self.table("raw_trips")

    @property
    def pickup_dim(self) -> str:
        return self.table("dim_pickup_date")

    @property
    def dropoff_dim(self) -> str:
        return self.table("dim_dropoff_date")

    @property
    def fact(self) -> str:
        return self.table("fct_trips")


@dataclass(frozen=True)
class CodeLists:
    """The three code dimensions a refresh validates trips against."""

    payment: DataFrame
    rate: DataFrame
    zone: DataFrame

    @cached_property
    def found(self) -> dict[str, DataFrame]:
        """Listed codes for each coded column of the raw table, worked out once for all loads of a run."""
        zones = in_memory(found_marker(self.zone, "location_id", "pulocationid"))
        as_dropoff = {"pulocationid": "dolocationid", "_pulocationid_found": "_dolocationid_found"}
        return {
            "ratecodeid": in_memory(found_marker(self.rate, "id", "ratecodeid")),
            "payment_type": in_memory(found_marker(self.payment, "id", "payment_type")),
            "pulocationid": zones,
            "dolocationid": zones.withColumnsRenamed(as_dropoff),
        }

    @cached_property
    def failures(self) -> DataFrame:
        """Failures of the checks on the code dimensions themselves, also worked out once."""
        return in_memory(code_list_checks(self.zone, self.rate, self.payment))


def code_lists(payment_types: DataFrame, rate_codes: DataFrame, taxi_zones: DataFrame) -> CodeLists:
    return CodeLists(
        dim_payment_type(payment_types), dim_rate_code(rate_codes), dim_taxi_zone(taxi_zones)
    )


# Hidden partition column of the date dimensions: year * 100 + month of `datetime`.
MONTH_COLUMN = "calendar_month"
STORED_DATE_SCHEMA = StructType([*DATE_DIM_SCHEMA.fields, StructField(MONTH_COLUMN, IntegerType())])


def calendar_month(column: str) -> Column:
    return (F.year(column) * 100 + F.month(column)).cast("int")


def read_date_dim(
    spark: SparkSession, path: str, keep_refresh_id: bool = False, months: list[int] | None = None
) -> DataFrame:
    """A date dimension, or only its folders of some calendar months."""
    df = read_growing_table(spark, path, STORED_DATE_SCHEMA)
    df = df if months is None else df.where(F.col(MONTH_COLUMN).isin(months))
    return df.drop(MONTH_COLUMN) if keep_refresh_id else df.select(*DATE_DIM_COLUMNS)


# Hidden columns of the fact: what the reports need of a trip's times. Its keys can't tell them
# without a join of all trips with the date dimensions.
STORED_FACT_SCHEMA = StructType(
    [
        *FACT_SCHEMA.fields,
        StructField("pickup_month", IntegerType()),
        StructField("pickup_hour", IntegerType()),
        StructField("minutes", LongType()),
    ]
)


def stored_facts(trips: DataFrame) -> DataFrame:
    """Fact rows of trips with the hidden columns that the mart stores."""
    return project_fact_columns(
        trips,
        F.month(PICKUP).alias("pickup_month"),
        F.hour(PICKUP).alias("pickup_hour"),
        (minute_index(DROPOFF) - minute_index(PICKUP)).alias("minutes"),
        REFRESH_COLUMN,
    )


def read_fact(spark: SparkSession, path: str, keep_refresh_id: bool = False) -> DataFrame:
    """The fact; with `keep_refresh_id`, also its hidden columns."""
    df = read_growing_table(spark, path, STORED_FACT_SCHEMA)
    return df if keep_refresh_id else df.select(*FACT_COLUMNS)


def high_water_mark(df: DataFrame, col: str):
    """Largest value of `col` (NULL, i.e. None, for an empty table)."""
    return df.agg(F.max(col)).first()[0]


def filter_after_event_mark(df: DataFrame, mark, col: str) -> DataFrame:
    """Rows whose `col` is strictly above a dimension's mark; all rows when the mark is NULL."""
    return df if mark is None else df.where(F.col(col) > ntz_literal(mark))


def filter_after_load_mark(raw: DataFrame, mark) -> DataFrame:
    """Raw rows loaded strictly after the fact's mark; all rows when the mark is NULL."""
    return raw if mark is None else raw.where(F.col("load_timestamp") > ntz_literal(mark))


def append_by_refresh(df: DataFrame, path: str, refresh_ids: list[int], by: list[str]) -> int:
    """Append rows under the folders of `refresh_id` and then `by`; returns how many the refreshes have there.

    When one batch covers several loads, callers range-partition the rows on `refresh_id` and
    their times before they work out any long column. Each task then writes a few
    partition folders instead of every one, so a catch-up over many loads does not
    write tasks x loads small files, and a load holding many rows still spreads
    over several tasks. Range bounds come from a seeded sample, so a recomputed
    task writes the same rows.

    The rows are counted in the folders written, from the files' footers alone.
    """
    folder_writer(df, REFRESH_COLUMN, *by).mode("append").parquet(path, compression=COMPRESSION)
    written = read_growing_table(df.sparkSession, path, StructType([]))
    return written.where(F.col(REFRESH_COLUMN).isin(refresh_ids)).count()


def _prefix_thresholds(spark: SparkSession, maxima: dict[int, object], positions: list[int], start):
    """Mark in force before each refresh position: max(start, maxima of earlier positions).

    One row per refresh in the batch, so it is built on the driver and broadcast
    within the size bound.
    """
    rows, mark = [], start
    for pos in positions:
        rows.append((pos, mark))
        m = maxima.get(pos)
        if m is not None and (mark is None or m > mark):
            mark = m
    return small_frame(spark, rows, "refresh_pos int, threshold timestamp_ntz")


REFRESH_LOG_SCHEMA = StructType([StructField("load_id", LongType())])


@dataclass(frozen=True)
class RefreshBatch:
    """Refreshes to run, one after each listed load, and the raw rows each first sees.

    `rows` holds the raw columns plus `load_id` (the load that appended the row),
    `refresh_pos` (position of the refresh that first sees the row on the load
    timeline) and `refresh_id` (that refresh's load).
    `positions` are the batch's refresh positions in load order, `refresh_ids` their loads, and
    `new_loads` the loads whose rows it holds. `places` has each `refresh_pos` of the rows with its `refresh_id`. `shares_stamp` tells whether two of these carry one stamp.
    """

    rows: DataFrame
    positions: list[int]
    refresh_ids: list[int]
    new_loads: list[int]
    places: list[tuple[int, int]]
    shares_stamp: bool


def logged_loads(spark: SparkSession, log: str) -> set[int]:
    """Loads that a log names as done; control metadata, one small row per load."""
    return {row.load_id for row in read_or_empty(spark, log, REFRESH_LOG_SCHEMA).collect()}


def log_loads(spark: SparkSession, log: str, load_ids: list[int]) -> None:
    small_frame(spark, [(load_id,) for load_id in load_ids], "load_id long").write.mode("append").parquet(log)


def refresh_batch(spark: SparkSession, paths: MartPaths, load_ids: list[int]) -> RefreshBatch:
    """Place raw rows on the timeline of refreshes after each of `load_ids`.

    The refresh after load p sees the raw table as it stood then: rows of loads
    up to p in load order. A row of a load before the batch that no refresh has taken in yet is first
    seen by the batch's first refresh; rows of loads after its last refresh are not seen. Only the
    folders of these loads are read.
    """
    # The load log has one row per run: control metadata, bounded by the run count.
    runs = read_load_log(spark, paths.raw).select("load_id", "load_timestamp", "appended").collect()
    stamp = {r.load_id: r.load_timestamp for r in runs}
    missing = [i for i in load_ids if i not in stamp]
    if missing:
        raise ValueError(f"loads {missing} have not been ingested")
    order = sorted(stamp, key=lambda i: (stamp[i], i))
    pos = {load_id: k for k, load_id in enumerate(order)}
    batch = sorted(set(load_ids), key=lambda i: pos[i])
    first, last = pos[batch[0]], pos[batch[-1]]
    done, appended = logged_loads(spark, paths.table("refreshed_loads")), {r.load_id for r in runs if r.appended}
    new = [i for i in order[: last + 1] if i in appended and i not in done]
    placed = [(i, max(pos[i], first), order[max(pos[i], first)]) for i in new]
    placement = small_frame(spark, placed, f"{REFRESH_COLUMN} long, refresh_pos int, target long")
    rows = read_raw_loads(spark, paths.raw, new).join(placement, REFRESH_COLUMN, "inner").select(
        *RAW_COLUMNS,
        F.col(REFRESH_COLUMN).alias("load_id"),
        "refresh_pos",
        F.col("target").alias(REFRESH_COLUMN),
    )
    return RefreshBatch(rows, [pos[i] for i in batch], batch, new, sorted({place[1:] for place in placed}), len({stamp[i] for i in new}) < len(new))


def _first_seen(stamps: DataFrame, batch: RefreshBatch) -> DataFrame:
    """One row per distinct `datetime` with the earliest refresh that sees it."""
    ids = small_frame(stamps.sparkSession, batch.places, f"refresh_pos int, {REFRESH_COLUMN} long")
    return stamps.groupBy("datetime").agg(F.min("refresh_pos").alias("refresh_pos")).join(ids, "refresh_pos")


def refresh_date_dimension(
    spark: SparkSession,
    batch: RefreshBatch,
    dim_path: str,
    column: str,
    late: str = "drop",
) -> int:
    """Append to a date dimension what one refresh per load of the batch adds.

    late="drop": the refresh after load p adds the distinct timestamps above the
    dimension's largest datetime at that moment. That mark is the stored mark
    raised by every timestamp seen before p, since any timestamp above the running
    mark enters. So a timestamp enters at the earliest refresh that sees it if it
    lies above the mark in force before that refresh, and never later.

    late="keep": each refresh adds every timestamp the dimension lacks, so a
    timestamp enters at its earliest refresh unless already held. Only the months of the new
    timestamps are looked up.

    Returns the number of rows that the batch's refreshes have in the dimension.
    """
    stamps = batch.rows.select(F.col(column).alias("datetime"), "refresh_pos").where(F.col("datetime").isNotNull())
    if late == "drop":
        mark = high_water_mark(read_date_dim(spark, dim_path), "datetime")
        stamps = filter_after_event_mark(stamps, mark, "datetime")
        new = _first_seen(stamps, batch)
        if len(batch.positions) > 1:
            # Largest candidate timestamp per refresh: one small row per load.
            maxima = {
                r.refresh_pos: r.mx
                for r in stamps.groupBy("refresh_pos").agg(F.max("datetime").alias("mx")).collect()
            }
            thresholds = _prefix_thresholds(spark, maxima, batch.positions, mark)
            new = new.join(thresholds, "refresh_pos", "inner").where(
                F.col("threshold").isNull() | (F.col("datetime") > F.col("threshold"))
            )
    elif late == "keep":
        held = read_date_dim(spark, dim_path, months=months_of(stamps, "datetime")[0]).select("datetime")
        new = _first_seen(stamps, batch).join(held, "datetime", "left_anti")
    else:
        raise ValueError(f"late must be 'drop' or 'keep', not {late!r}")
    new = new.select("datetime", REFRESH_COLUMN)
    if len(batch.positions) > 1:
        new = new.repartitionByRange(REFRESH_COLUMN, "datetime")
    new = new.sortWithinPartitions("datetime")  # Parquet stores ordered times in far less room
    return append_by_refresh(date_dimension_rows_with_refresh(new), dim_path, batch.refresh_ids, [MONTH_COLUMN])


def months_of(rows: DataFrame, *columns: str) -> list[list[int]]:
    """The calendar months that occur in each column; however many rows, there are few months."""
    found = rows.agg(*[F.collect_set(calendar_month(column)).alias(column) for column in columns]).first()
    return [sorted(months) for months in found]


def date_dimension_rows_with_refresh(stamps: DataFrame) -> DataFrame:
    """Date dimension rows of `stamps.datetime` with both hidden partition columns."""
    return stamps.select(
        datetime_key("datetime").alias("datetime_id"),
        "datetime",
        *calendar_parts("datetime"),
        REFRESH_COLUMN,
        calendar_month("datetime").alias(MONTH_COLUMN),
    )


def refresh_fact(
    spark: SparkSession, batch: RefreshBatch, paths: MartPaths, codes: CodeLists, fact_mark, late: str = "drop"
) -> int:
    """Append to the fact what one refresh per load of the batch adds.

    The refresh after load p takes raw rows loaded strictly after the fact's
    largest load_timestamp at that moment, keeps valid trips whose timestamps are
    in the dimensions, and moves the mark to the largest stamp it appended. A
    timestamp's dimension membership is settled at the earliest refresh that sees
    it, so a row's validity does not depend on which refresh looks at it; the
    mark in force before refresh p is the stored mark raised by the largest valid
    stamp of every earlier refresh. A valid row is appended by the earliest
    refresh that sees it if its stamp lies above that mark, and never later. As loads come in the
    order of their stamps, only loads that share one can fall behind the mark.

    With late="keep" the dimensions have just taken in every timestamp of these rows, so none is looked up.
    """
    rows = filter_after_load_mark(batch.rows, fact_mark)
    if late == "keep":
        new = clean_trips(rows, codes.payment, codes.rate, codes.zone)
    else:
        new = dated_trips(spark, rows, paths, codes)
    if batch.shares_stamp:
        maxima = {
            r.refresh_pos: r.mx
            for r in new.groupBy("refresh_pos").agg(F.max("load_timestamp").alias("mx")).collect()
        }
        thresholds = _prefix_thresholds(spark, maxima, batch.positions, fact_mark)
        new = new.join(thresholds, "refresh_pos", "inner").where(
            F.col("threshold").isNull() | (F.col("load_timestamp") > F.col("threshold"))
        )
    new = distinct_trips(new, REFRESH_COLUMN, by_load=len(batch.positions) > 1)
    return append_by_refresh(stored_facts(new), paths.fact, batch.refresh_ids, [])


def dated_trips(spark: SparkSession, raw: DataFrame, paths: MartPaths, codes: CodeLists) -> DataFrame:
    """The valid trips whose timestamps the date dimensions hold."""
    valid = clean_trips(raw, codes.payment, codes.rate, codes.zone)
    pickup_months, dropoff_months = months_of(valid, PICKUP, DROPOFF)
    return join_dates_by_timestamp(
        valid,
        read_date_dim(spark, paths.pickup_dim, months=pickup_months),
        read_date_dim(spark, paths.dropoff_dim, months=dropoff_months),
    )


def refresh_star(
    spark: SparkSession,
    paths: MartPaths,
    codes: CodeLists,
    load_ids: list[int] | int,
    late: str = "drop",
) -> dict[str, int]:
    """Refresh both date dimensions, then the fact, as one refresh after each load.

    Given one load this is a single refresh; given several it is their sequence,
    computed in one pass per table (see the two steps above). Marks are read from
    the target tables, the dimensions are written before the fact, rows are only
    appended, and a rerun with nothing new appends nothing. Returns the rows that these
    refreshes have in each table, or zeros if there was nothing new.
    """
    ids = [load_ids] if isinstance(load_ids, int) else list(load_ids)
    batch = refresh_batch(spark, paths, ids)
    if not batch.new_loads:
        return {"pickup": 0, "dropoff": 0, "fact": 0}
    pickup, dropoff = at_once(
        lambda: refresh_date_dimension(spark, batch, paths.pickup_dim, PICKUP, late),
        lambda: refresh_date_dimension(spark, batch, paths.dropoff_dim, DROPOFF, late),
    )
    fact_mark = high_water_mark(read_fact(spark, paths.fact), "load_timestamp")
    added = {"pickup": pickup, "dropoff": dropoff, "fact": refresh_fact(spark, batch, paths, codes, fact_mark, late)}
    log_loads(spark, paths.table("refreshed_loads"), batch.new_loads)
    return added


def _with_late_flag(
    spark: SparkSession, trips: DataFrame, batch: RefreshBatch, dim_path: str, column: str, flag: str
) -> DataFrame:
    """Trips with `flag`: the dimension's mark has passed `column`, and the dimension lacks that time.

    Both are judged as the dimension stands right before the refresh that first sees the trip. The times
    alone are compared first; few are late, so the trips themselves need no shuffle.
    """
    held = read_date_dim(spark, dim_path).select("datetime")
    mark = high_water_mark(held, "datetime")
    stamps = batch.rows.select(F.col(column).alias("datetime"), "refresh_pos").where(F.col("datetime").isNotNull())
    # Largest timestamp per refresh: one small row per load.
    maxima = {
        r.refresh_pos: r.mx for r in stamps.groupBy("refresh_pos").agg(F.max("datetime").alias("mx")).collect()
    }
    thresholds = _prefix_thresholds(spark, maxima, batch.positions, mark)
    entering = (
        _first_seen(stamps, batch)
        .join(thresholds, "refresh_pos", "inner")
        .where(F.col("threshold").isNull() | (F.col("datetime") > F.col("threshold")))
        .select("datetime", F.col("refresh_pos").alias("entered"))
    )
    known = entering.unionByName(held.select("datetime", F.lit(-1).alias("entered")))
    lacking = F.col("entered").isNull() | (F.col("entered") >= F.col("refresh_pos"))
    passed = (
        trips.select(column, "refresh_pos")
        .join(thresholds, "refresh_pos", "inner")
        .where(F.col(column) < F.col("threshold"))
        .select(column, "refresh_pos")
        .distinct()
    )
    late = passed.join(known.withColumnRenamed("datetime", column), column, "left").where(lacking)
    late = late.select(column, "refresh_pos", F.lit(True).alias(flag))
    few = small_or_none(late)
    trips = trips.join(late if few is None else F.broadcast(few), [column, "refresh_pos"], "left")
    return trips.withColumn(flag, F.coalesce(flag, F.lit(False)))


def late_trip_candidates(
    spark: SparkSession, paths: MartPaths, codes: CodeLists, load_ids: list[int]
) -> DataFrame:
    """Valid trips that the coming refreshes after `load_ids` would lose, with the load that brought them.

    To be called when the loads are in the raw table and not yet refreshed; it changes no table.
    Several loads are judged as if each were refreshed before the next, like a batch refresh. Raw
    rows that repeat are all reported.
    """
    batch = refresh_batch(spark, paths, load_ids)
    brought = batch.rows.where(F.col("load_id") == F.col(REFRESH_COLUMN))
    trips = clean_trips(brought, codes.payment, codes.rate, codes.zone)
    trips = _with_late_flag(spark, trips, batch, paths.pickup_dim, PICKUP, "pickup_late")
    trips = _with_late_flag(spark, trips, batch, paths.dropoff_dim, DROPOFF, "dropoff_late")
    return trips.where(F.col("pickup_late") | F.col("dropoff_late")).select(
        "load_id", *RAW_COLUMNS, "pickup_late", "dropoff_late"
    )


def ordered_loads(file_loads: DataFrame) -> list:
    """Load runs in load order; control metadata, one small row per run."""
    return file_loads.select("load_id", "source_file", "load_timestamp").orderBy(
        "load_timestamp", "load_id"
    ).collect()


def run_incremental(
    spark: SparkSession,
    landed: DataFrame,
    file_loads: DataFrame,
    codes: CodeLists,
    paths: MartPaths,
    late: str = "drop",
    per_load: bool = False,
) -> None:
    """Run every pending load and a star refresh after each one, in load order.

    With `per_load` each load is ingested and refreshed in turn, as loads arrive
    in production. Otherwise all pending loads are ingested by one job and the
    refreshes after each of them are computed by one batch refresh, which gives
    the same tables.
    """
    runs = ordered_loads(file_loads)
    if per_load:
        for run in runs:
            ingest_trip_files(spark, landed, file_loads, paths.raw, load_ids=[run.load_id])
            refresh_star(spark, paths, codes, run.load_id, late)
        return
    ingest_trip_files(spark, landed, file_loads, paths.raw)
    refresh_star(spark, paths, codes, [r.load_id for r in runs], late)


def refresh_marks(spark: SparkSession, paths: MartPaths) -> DataFrame:
    """The three high-water marks that steer the next refresh, as one row."""
    p = read_date_dim(spark, paths.pickup_dim).agg(F.max("datetime").alias("pickup_mark"))
    d = read_date_dim(spark, paths.dropoff_dim).agg(F.max("datetime").alias("dropoff_mark"))
    f = read_fact(spark, paths.fact).agg(F.max("load_timestamp").alias("load_mark"))
    # Three one-row aggregates side by side on a constant key.
    k = F.lit(1).alias("_k")
    return (
        p.select(k, "pickup_mark")
        .join(d.select(k, "dropoff_mark"), "_k")
        .join(f.select(k, "load_mark"), "_k")
        .select("pickup_mark", "dropoff_mark", "load_mark")
    )


def refresh_audit(spark: SparkSession, file_loads: DataFrame, paths: MartPaths) -> DataFrame:
    """Per load run: rows added to the raw table, each date dimension and the fact."""

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col(REFRESH_COLUMN).alias("load_id")).agg(F.count(F.lit(1)).alias(name))

    raw = read_raw_table(spark, paths.raw, keep_refresh_id=True)
    out = file_loads.select("load_id", "load_timestamp")
    for df, name in [
        (raw, "raw_appended"),
        (read_date_dim(spark, paths.pickup_dim, True), "pickup_dim_appended"),
        (read_date_dim(spark, paths.dropoff_dim, True), "dropoff_dim_appended"),
        (read_fact(spark, paths.fact, True), "fact_appended"),
    ]:
        out = out.join(per_run(df, name), "load_id", "left")
    return out.select(
        "load_id",
        "load_timestamp",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["raw_appended", "pickup_dim_appended", "dropoff_dim_appended", "fact_appended"]
        ],
    )
