"""Revenue per pickup zone and hour, kept up to date while trip files land.

Files arrive month by month. A trip is on time if its pickup lies in the month of its file or the
month before. On-time trips are counted once, however many files repeat them; the others go to a
table of their own.

The stream remembers trips only as long as a file may repeat them on time. The two months that a
file covers never exceed 62 days, so a trip is forgotten once an on-time pickup came that much
later. Every batch appends the new totals of the hours it changed. A batch that is repeated after
a stop appends the same totals again, and readers take the latest of each hour, so nothing is ever
overwritten or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from tripmart.functions.columns import cents, dollars_from_cents, epoch_to_timestamp_ntz, minute_index
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.reports import join_report_labels
from tripmart.operators.star import PICKUP
from tripmart.plans.refresh import CodeLists
from tripmart.schemas import RAW_FIELDS, TRIP_FIELD_NAMES
from tripmart.sources.trip_files import file_month
from tripmart.streaming.ingest_stream import landed_file_stream

TWO_MONTHS = "62 days"
TOTALS_SCHEMA = "hour_start timestamp_ntz, pulocationid int, trips bigint, cents bigint, batch bigint"


def on_time() -> Column:
    """Whether a row's pickup lies in its file's month or the month before; false without a file month."""
    day, month = F.to_date(PICKUP), file_month("source_file")
    months = [F.date_format(day, "yyyy-MM"), F.date_format(F.add_months(day, 1), "yyyy-MM")]
    return F.coalesce(month.isin(*months), F.lit(False))


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Running `trips` and `cents` per hour and pickup zone id of a stream of on-time trips, repeats counted once."""
    # The stream compares the stored bytes of a trip, which differ between 0.0 and -0.0.
    amounts = {name: F.when(F.col(name) == 0, 0.0).otherwise(F.col(name)) for name, kind in RAW_FIELDS if isinstance(kind, DoubleType)}
    # Event times need a time zone, which wall-clock times lack: both ways, they are taken as UTC.
    hour = F.timestamp_seconds(F.floor(minute_index(PICKUP, "1970-01-01") / 60) * 3600)
    timed = trips.withColumns({**amounts, "hour": hour}).withWatermark("hour", TWO_MONTHS)
    return (
        timed.dropDuplicates([*TRIP_FIELD_NAMES, "hour"])
        .groupBy("hour", "pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("cents"))
        .select(epoch_to_timestamp_ntz(F.unix_micros("hour")).alias("hour_start"), "pulocationid", "trips", "cents")
    )


def stream_hourly_zone_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    layouts: Sequence[tuple[str, StructType]],
    codes: CodeLists,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take every landed file not yet read into `out_dir`, then stop.

    `out_dir` gets the tables `totals` and `late` and the progress of both streams. Use a RocksDB
    state store where two months of trips exceed the executors' memory.
    """

    def valid_trips() -> DataFrame:
        landed = landed_file_stream(spark, landing_dir, layouts, max_files_per_trigger)
        return clean_trips(landed, codes.payment, codes.rate, codes.zone).select(*TRIP_FIELD_NAMES, "source_file")

    def append_totals(totals: DataFrame, batch: int) -> None:
        totals.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(f"{out_dir}/totals")

    def start(rows: DataFrame, name: str) -> StreamingQuery:
        writer = rows.writeStream.option("checkpointLocation", f"{out_dir}/progress-{name}").trigger(availableNow=True)
        if name == "late":
            return writer.format("parquet").start(f"{out_dir}/late")
        return writer.outputMode("update").foreachBatch(append_totals).start()

    running = [start(hourly_totals(valid_trips().where(on_time())), "totals"), start(valid_trips().where(~on_time()), "late")]
    for query in running:
        query.awaitTermination()


def read_hourly_zone_revenue(spark: SparkSession, out_dir: str, zone_dim: DataFrame) -> DataFrame:
    """`hour_start, borough, zone, trips, total_amount` as of the last batch; zone ids with equal labels merge."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{out_dir}/totals")
    latest = totals.groupBy("hour_start", "pulocationid").agg(F.max_by(F.struct("trips", "cents"), "batch").alias("t"))
    labels = zone_dim.select("location_id", "borough", "zone")
    return (
        join_report_labels(latest, labels, "pulocationid", "location_id")
        .groupBy("hour_start", "borough", "zone")
        .agg(F.sum("t.trips").alias("trips"), dollars_from_cents(F.sum("t.cents")).alias("total_amount"))
    )
