"""Reloading monthly files that were published again.

Here a later load of a file replaces the file's earlier rows, in the raw table and in
the fact. Each load writes into its own folder, and a log names the finished loads. The
last logged load of a file is the one that counts, so a replacement takes effect at once
when its log rows are written. A run that stopped before that is simply repeated: it
overwrites its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.star import distinct_facts
from tripmart.plans.ingest import first_loads, read_raw_loads
from tripmart.plans.refresh import CodeLists, MartPaths
from tripmart.schemas import FACT_COLUMNS, FACT_SCHEMA, FILE_LOADS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tripmart.session import broadcast_if_small, in_memory
from tripmart.sources.tables import REFRESH_COLUMN, read_growing_table, read_or_empty, write_loads


def last_loads(file_loads: DataFrame) -> DataFrame:
    """The latest run of each file in load order: (source_file, refresh_id, load_timestamp)."""
    last = F.max(F.struct("load_timestamp", "load_id")).alias("last")
    return file_loads.groupBy("source_file").agg(last).select(
        "source_file", F.col("last.load_id").alias(REFRESH_COLUMN), "last.load_timestamp"
    )


def _log_path(paths: MartPaths) -> str:
    return paths.table("reload_log")


def _read_log(spark: SparkSession, paths: MartPaths) -> DataFrame:
    return read_or_empty(spark, _log_path(paths), FILE_LOADS_SCHEMA)


def _of_last_loads(spark: SparkSession, paths: MartPaths, table: DataFrame) -> DataFrame:
    current = last_loads(_read_log(spark, paths)).select(REFRESH_COLUMN)
    return table.join(broadcast_if_small(current), REFRESH_COLUMN, "left_semi")


def read_reloaded_raw(spark: SparkSession, paths: MartPaths) -> DataFrame:
    """The raw table: each file's rows as its last load brought them."""
    return _of_last_loads(spark, paths, read_growing_table(spark, paths.raw, RAW_SCHEMA)).select(*RAW_COLUMNS)


def read_reloaded_fact(spark: SparkSession, paths: MartPaths) -> DataFrame:
    """The fact: valid trips of each file's last load; trips that two files share appear once per stamp."""
    fact = _of_last_loads(spark, paths, read_growing_table(spark, paths.fact, FACT_SCHEMA))
    return fact.select(*FACT_COLUMNS).distinct()


def reload_trip_files(
    spark: SparkSession, landed: DataFrame, file_loads: DataFrame, codes: CodeLists, paths: MartPaths
) -> int:
    """Run every load that the log does not name yet; returns how many there were.

    The open loads of one file run one after another, each replacing the rows of the one before; those
    of different files share a job. With no new load no table changes.
    """
    n_runs = 0
    while True:
        pending = file_loads.join(_read_log(spark, paths).select("load_id"), "load_id", "left_anti")
        runs = in_memory(first_loads(pending).select(*FILE_LOADS_SCHEMA.fieldNames()))
        load_ids = [run.load_id for run in runs.collect()]  # control metadata: one row per file
        if not load_ids:
            return n_runs
        stamps = runs.withColumnRenamed("load_id", REFRESH_COLUMN)
        rows = landed.join(broadcast_if_small(stamps), "source_file", "inner")
        write_loads(rows.select(*RAW_COLUMNS, REFRESH_COLUMN), paths.raw)
        trips = clean_trips(read_raw_loads(spark, paths.raw, load_ids), codes.payment, codes.rate, codes.zone)
        write_loads(distinct_facts(trips, REFRESH_COLUMN, by_load=True), paths.fact)
        runs.write.mode("append").parquet(_log_path(paths))
        n_runs += len(load_ids)
