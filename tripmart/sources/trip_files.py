"""Reading landed trip files.

Landed files come in two physical layouts (see `tripmart.schemas`). Each layout is
read with its own declared schema, then cast field by field to the raw types, and
the layouts are unioned by name. A landed row carries `source_file`, the name of the
monthly file it came from, e.g. `yellow_tripdata_2024-03.part-00000.parquet`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from tripmart.functions.columns import to_int_code, to_timestamp_ntz
from tripmart.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, RAW_FIELDS, TRIP_FIELD_NAMES
from tripmart.session import in_memory

FILE_PREFIX = "yellow_tripdata_"


def read_layout(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read one physical layout with its declared schema; other fields are ignored.

    Monthly files as published have no `source_file`; they get the name of their own file.
    """
    rows = spark.read.schema(layout).parquet(path)
    if "source_file" in spark.read.parquet(path).columns:
        return rows
    return rows.withColumn("source_file", F.col("_metadata.file_name"))


def cast_trip_columns(files: DataFrame, stamp_unit: str = "microseconds") -> DataFrame:
    """Rename and cast the 19 trip fields to their raw names and types.

    Field names match without regard to case (`Airport_fee` and `airport_fee` both
    fill `airport_fee`). Integer codes stored as doubles round half away from zero;
    integer stamps are epoch values in `stamp_unit`. A field the layout lacks is NULL.
    `source_file` passes through when present.
    """
    by_name = {f.name.lower(): f for f in files.schema.fields}
    cols: list[Column] = []
    for name, target in RAW_FIELDS:
        field = by_name.get(name)
        if field is None:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        src = F.col(f"`{field.name}`")
        if isinstance(target, TimestampNTZType):
            expr = to_timestamp_ntz(src, field.dataType, stamp_unit)
        elif isinstance(target, IntegerType):
            expr = to_int_code(src, field.dataType)
        else:
            expr = src.cast(target)
        cols.append(expr.alias(name))
    if "source_file" in by_name:
        cols.append(F.col(f"`{by_name['source_file'].name}`").alias("source_file"))
    return files.select(*cols)


def scan_trip_files(spark: SparkSession, sources: Iterable[tuple[str, StructType]]) -> DataFrame:
    """All landed rows of every (path, layout) pair as one typed table, repeats kept.

    Columns: the 19 raw trip fields, then `source_file`.
    """
    parts = [cast_trip_columns(read_layout(spark, path, layout)) for path, layout in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*TRIP_FIELD_NAMES, "source_file")


def scan_landed_tables(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """Landed rows of the current and the legacy layout, typed and unioned."""
    return scan_trip_files(spark, [(current_path, CURRENT_LAYOUT), (legacy_path, LEGACY_LAYOUT)])


def file_month(c: str | Column) -> Column:
    """'YYYY-MM': the seven characters after 'yellow_tripdata_' in a file name, else NULL."""
    name = F.col(c) if isinstance(c, str) else c
    pos = F.instr(name, FILE_PREFIX)
    return F.when(pos > 0, F.substr(name, pos + len(FILE_PREFIX), F.lit(7)))


def lagged_month(as_of: dt.date, lag: int = 5) -> str:
    """Calendar month `lag` months before `as_of`'s month as 'YYYY-MM', wrapping years."""
    index = as_of.year * 12 + (as_of.month - 1) - lag
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def list_landed_files(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """Names of the files in a landing folder, from a listing only.

    The binary-file source prunes the unused content column, so no file is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"))
    )


def discover_new_files(candidates: DataFrame, landed: DataFrame) -> DataFrame:
    """Candidate `file_name`s that are not among the already landed ones, by exact name."""
    return candidates.join(landed.select("file_name").distinct(), "file_name", "left_anti")


def discover_new_trip_files(landed: DataFrame, file_loads: DataFrame) -> DataFrame:
    """Landed files that no load run has loaded yet, with their month and row count.

    The per-file count is a partial aggregate, so a file holding most rows still
    crosses the shuffle as one row per task. Names compare as exact text.
    """
    per_file = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    loaded = file_loads.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    return per_file.join(loaded, "source_file", "left_anti").select(
        "source_file", file_month("source_file").alias("month"), "landed_rows"
    )


def select_lagged_month_files(landed: DataFrame, as_of: dt.date, lag: int = 5) -> DataFrame:
    """Distinct landed files of the month `lag` months before `as_of`, chosen by file name.

    Fails with the month named when no file landed for it.
    """
    month = lagged_month(as_of, lag)
    files = in_memory(
        landed.select("source_file")
        # Implied by the exact test below; lets the scan skip row groups by name.
        .where(F.col("source_file").contains(FILE_PREFIX + month))
        .where(file_month("source_file") == F.lit(month))
        .distinct()
        .select("source_file", F.lit(month).alias("target_month"))
    )
    if files.isEmpty():
        raise FileNotFoundError(f"no trip file has landed for month {month}")
    return files


def read_lagged_month(
    spark: SparkSession, landing_dir: str, layout: StructType, as_of: dt.date, lag: int = 5
) -> DataFrame:
    """Read only the landing folder's files of the lagged month, pruned by file name.

    Fails with the month named when no file landed for it.
    """
    month = lagged_month(as_of, lag)
    pattern = f"*{FILE_PREFIX}{month}*.parquet"
    if list_landed_files(spark, landing_dir, pattern).isEmpty():
        raise FileNotFoundError(f"no trip file has landed for month {month}")
    return (
        spark.read.schema(layout)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
