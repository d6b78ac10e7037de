"""Small input folders for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_tables(spark: SparkSession, folder, **tables: DataFrame) -> str:
    """Write each table as the Parquet table of its name, and return the folder."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
