"""Reading and writing the mart's own Parquet tables.

Lookups and reports are replaced in full. The raw table, the date dimensions and
the fact only grow: each load or refresh appends its rows under its own hidden
partition folder, so a reader can prune by it and an audit can count by it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tripmart.schemas import CODE_LIST_SCHEMA, FILE_LOADS_SCHEMA, ZONE_LIST_SCHEMA

REFRESH_COLUMN = "refresh_id"

# Codec of the stored tables: the keys of times are hexadecimal text, which Parquet's default codec can't shorten.
COMPRESSION = "zstd"

OPEN_FILES, OPEN_FILES_MAX = "spark.sql.maxConcurrentOutputFileWriters", 100


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at `path` with `schema`, or an empty table if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def with_refresh_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(REFRESH_COLUMN, LongType())])


def read_growing_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An append-only table with one `refresh_id` folder per load, hidden column included."""
    return read_or_empty(spark, path, with_refresh_column(schema))


def folder_writer(df: DataFrame, *by: str) -> DataFrameWriter:
    """A writer of one folder for each value of `by`.

    A task may keep the files of many folders open at once. Otherwise Spark sorts all rows by folder
    first, which large tasks spill to disk. A session that sets its own number of files keeps it.
    """
    conf = df.sparkSession.conf
    if conf.get(OPEN_FILES) == "0":
        conf.set(OPEN_FILES, OPEN_FILES_MAX)
    return df.write.partitionBy(*by)


def write_loads(df: DataFrame, path: str) -> None:
    """Write the `refresh_id` folders of some loads, in place of what earlier runs left there."""
    writer = folder_writer(df, REFRESH_COLUMN).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, compression=COMPRESSION)


def write_replace(df: DataFrame, path: str) -> None:
    """Rebuild a table in full: code dimensions, check summary and reports."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """A six-row code list (`id int, name string`) stored as Parquet."""
    return spark.read.schema(CODE_LIST_SCHEMA).parquet(path)


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """The zone list (`LocationID, Borough, Zone, service_zone`) stored as Parquet."""
    return spark.read.schema(ZONE_LIST_SCHEMA).parquet(path)


def read_file_loads(spark: SparkSession, path: str) -> DataFrame:
    """The log of load runs: one row per run of one landed file."""
    return spark.read.schema(FILE_LOADS_SCHEMA).parquet(path)


def load_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A quoted, headed CSV lookup with a declared schema; the text 'N/A' stays text."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
