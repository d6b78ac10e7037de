"""Loading landed trip files into the append-only raw trips table.

Load runs come from a log of runs (`file_loads`: load_id, source_file,
load_timestamp) and are taken in order of load_timestamp, then load_id. The first
run that names a file appends all of that file's landed rows, repeats kept, each
stamped with the run's load_timestamp; a later run of the same file appends nothing.

Storage: the raw table is Parquet partitioned by a hidden `refresh_id` (the load
id), so each run owns one folder. A second small table, the load log, records each
finished run and how many rows it appended; it is the commit point. A run that
stopped before logging is redone by overwriting only its own folder, so a rerun or
a restart never appends a file twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripmart.functions.columns import ntz_literal
from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA
from tripmart.session import broadcast_if_small, in_memory, small_frame
from tripmart.sources.tables import REFRESH_COLUMN, read_growing_table, read_or_empty, write_loads

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("source_file", StringType()),
        StructField("load_timestamp", TimestampNTZType()),
        StructField("first_load", BooleanType()),
        StructField("appended", LongType()),
    ]
)


def load_log_path(raw_dir: str) -> str:
    return raw_dir.rstrip("/") + "_load_log"


def _load_order() -> Window:
    return Window.partitionBy("source_file").orderBy("load_timestamp", "load_id")


def first_loads(file_loads: DataFrame) -> DataFrame:
    """The earliest run of each file in load order: (source_file, load_id, load_timestamp)."""
    first = F.min(F.struct("load_timestamp", "load_id")).alias("first")
    return (
        file_loads.groupBy("source_file")
        .agg(first)
        .select("source_file", "first.load_id", "first.load_timestamp")
    )


def raw_trips(landed: DataFrame, file_loads: DataFrame) -> DataFrame:
    """The raw table as every run of `file_loads` leaves it, built in one pass.

    Landed rows join the first run of their file (one row per file, so the join
    side grows with the file count, never with trips, and is broadcast after a
    size check). Files without a run stay out.
    """
    runs = broadcast_if_small(first_loads(file_loads))
    return landed.join(runs, "source_file", "inner").select(*RAW_COLUMNS)


def load_audit(landed: DataFrame, file_loads: DataFrame) -> DataFrame:
    """Per run: whether it was its file's first, and how many raw rows it appended."""
    per_file = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    runs = file_loads.withColumn("first_load", F.row_number().over(_load_order()) == 1)
    return runs.join(broadcast_if_small(per_file), "source_file", "left").select(
        "load_id",
        "source_file",
        "load_timestamp",
        "first_load",
        F.when(F.col("first_load"), F.coalesce(F.col("landed_rows"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("appended"),
    )


def read_load_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_or_empty(spark, load_log_path(raw_dir), LOAD_LOG_SCHEMA)


def logged_runs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per logged load; a load of several files, which has a log row for each, names the first."""
    log = read_load_log(spark, raw_dir)
    return in_memory(log.groupBy("load_id", "load_timestamp").agg(F.min("source_file").alias("source_file")))


def ingest_trip_files(
    spark: SparkSession,
    landed: DataFrame,
    file_loads: DataFrame,
    raw_dir: str,
    load_ids: Iterable[int] | None = None,
) -> int:
    """Run every load of `file_loads` not yet in the load log (or only `load_ids`).

    All pending runs are written by one job: landed rows join the pending first
    runs and are written with dynamic partition overwrite, one folder per run.
    Returns the number of rows appended.
    """
    # One row per run of a file: control metadata, bounded by the number of runs.
    log = read_load_log(spark, raw_dir).select("load_id", "source_file").collect()
    logged, named = {r.load_id for r in log}, {r.source_file for r in log}
    wanted = None if load_ids is None else set(load_ids)
    runs = file_loads.select("load_id", "source_file", "load_timestamp").collect()
    runs = [r for r in runs if r.load_id not in logged and (wanted is None or r.load_id in wanted)]
    if not runs:
        return 0
    firsts = {}
    for r in sorted(runs, key=lambda r: (r.load_timestamp, r.load_id)):
        if r.source_file not in named:
            firsts.setdefault(r.source_file, r)
    counts: dict[int, int] = {}
    if firsts:
        stamps = [(r.source_file, r.load_id, r.load_timestamp) for r in firsts.values()]
        stamps = small_frame(spark, stamps, f"source_file string, {REFRESH_COLUMN} long, load_timestamp timestamp_ntz")
        # The named files, as a literal list the scan can use to skip other files' data.
        rows = (
            landed.where(F.col("source_file").isin([*firsts]))
            .join(stamps, "source_file", "inner")
            .select(*RAW_COLUMNS, REFRESH_COLUMN)
        )
        write_loads(rows, raw_dir)
        written = read_raw_loads(spark, raw_dir, [r.load_id for r in firsts.values()]).groupBy(REFRESH_COLUMN).count()
        counts = {r[REFRESH_COLUMN]: r["count"] for r in written.collect()}
    entries = [
        (r.load_id, r.source_file, r.load_timestamp, firsts.get(r.source_file) is r, counts.get(r.load_id, 0))
        for r in runs
    ]
    log = small_frame(spark, entries, "load_id long, source_file string, load_timestamp timestamp_ntz, first_load boolean, appended long")
    log.write.mode("append").parquet(load_log_path(raw_dir))
    return sum(counts.values())


def committed_load_ids(spark: SparkSession, raw_dir: str, after_stamp=None) -> list[int]:
    """Ids of logged runs that appended rows, optionally only those stamped after a mark."""
    log = read_load_log(spark, raw_dir).where(F.col("appended") > 0)
    if after_stamp is not None:
        log = log.where(F.col("load_timestamp") > ntz_literal(after_stamp))
    return [r.load_id for r in log.select("load_id").collect()]


def read_raw_loads(spark: SparkSession, raw_dir: str, load_ids: list[int]) -> DataFrame:
    """Raw rows that some loads brought, with their `refresh_id`; no other load's folder is read."""
    return read_growing_table(spark, raw_dir, RAW_SCHEMA).where(F.col(REFRESH_COLUMN).isin(load_ids))


def read_raw_table(
    spark: SparkSession, raw_dir: str, after_stamp=None, keep_refresh_id: bool = False
) -> DataFrame:
    """The raw table as the load log commits it.

    With `after_stamp`, only rows loaded strictly after that stamp: the log names
    the runs concerned, so the scan reads only their partition folders.
    """
    ids = committed_load_ids(spark, raw_dir, after_stamp)
    cols = [*RAW_COLUMNS, REFRESH_COLUMN] if keep_refresh_id else RAW_COLUMNS
    if not ids:
        return spark.createDataFrame([], read_growing_table(spark, raw_dir, RAW_SCHEMA).schema).select(
            *cols
        )
    df = read_growing_table(spark, raw_dir, RAW_SCHEMA).where(F.col(REFRESH_COLUMN).isin(ids))
    if after_stamp is not None:
        df = df.where(F.col("load_timestamp") > ntz_literal(after_stamp))
    return df.select(*cols)
