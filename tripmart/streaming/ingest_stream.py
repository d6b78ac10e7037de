"""Structured Streaming ingest of landed trip files into the raw table.

The landing folder is read as a file stream, one stream per physical layout
(chosen by a file-name pattern and read with that layout's declared schema). The
streams are cast to the raw names and types, unioned, stamped with the time the
micro-batch is written (UTC wall clock, shared by every row of a file), and
appended to a Parquet sink.

Exactly once per file: the stream checkpoint records which files each batch
took and the file sink commits each batch through its metadata log, so a stop
at any point and a restart neither lose nor repeat a file, and a file seen once
is never read again. `availableNow` processes every unread file and then stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.columns import stamp_load_time
from tripmart.schemas import TRIP_FIELD_NAMES
from tripmart.sources.trip_files import cast_trip_columns

STREAM_COLUMNS = [*TRIP_FIELD_NAMES, "source_file", "load_timestamp"]


def landed_file_stream(
    spark: SparkSession,
    landing_dir: str,
    layouts: Sequence[tuple[str, StructType]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed stream of landed rows from every (name pattern, layout) pair.

    A pattern names files of the landing folder, or folders whose files belong to that layout.
    Rows without a `source_file` get the name of their own file.
    """
    parts = []
    for pattern, layout in layouts:
        reader = spark.readStream.schema(layout)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.parquet(f"{landing_dir.rstrip('/')}/{{{pattern},}}")
        name = F.coalesce("source_file", "_metadata.file_name")
        parts.append(cast_trip_columns(files.withColumn("source_file", name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_ingest_trip_files(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    layouts: Sequence[tuple[str, StructType]],
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Append every landed file not yet ingested to the raw table, then stop."""
    rows = stamp_load_time(
        landed_file_stream(spark, landing_dir, layouts, max_files_per_trigger)
    ).select(*STREAM_COLUMNS)
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(raw_dir)
    )
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_streamed_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table the stream wrote; the sink's metadata log hides uncommitted files."""
    return spark.read.parquet(raw_dir).select(*STREAM_COLUMNS)
