"""Streaming ingest reads each landed file exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trip_rows import T, landed_row
from tripmart.schemas import CURRENT_LAYOUT
from tripmart.session import new_run_dir
from tripmart.sources.trip_files import read_lagged_month
from tripmart.streaming.ingest_stream import read_streamed_raw, stream_ingest_trip_files

_ARROW = pa.schema(
    [
        ("VendorID", pa.int32()),
        ("tpep_pickup_datetime", pa.timestamp("us")),
        ("tpep_dropoff_datetime", pa.timestamp("us")),
        ("passenger_count", pa.int64()),
        ("trip_distance", pa.float64()),
        ("RatecodeID", pa.int64()),
        ("store_and_fwd_flag", pa.string()),
        ("PULocationID", pa.int32()),
        ("DOLocationID", pa.int32()),
        ("payment_type", pa.int64()),
        ("fare_amount", pa.float64()),
        ("extra", pa.float64()),
        ("mta_tax", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("improvement_surcharge", pa.float64()),
        ("total_amount", pa.float64()),
        ("congestion_surcharge", pa.float64()),
        ("Airport_fee", pa.float64()),
        ("source_file", pa.string()),
    ]
)


def _land(folder: str, month: str, n: int) -> None:
    name = f"yellow_tripdata_{month}.part-00000.parquet"
    rows = [landed_row(name, fare_amount=float(i), tpep_pickup_datetime=T(2024, 1, 1, 0, i)) for i in range(n)]
    # Repeat one row inside the file: repeats are kept.
    rows.append(rows[0])
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(_ARROW, columns)}, schema=_ARROW)
    pq.write_table(table, os.path.join(folder, name))


def test_each_file_once_across_restarts(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    run = new_run_dir(spark, "test-stream")
    layouts = [("yellow_tripdata_*.parquet", CURRENT_LAYOUT)]

    def ingest():
        stream_ingest_trip_files(spark, landing, f"{run}/raw", f"{run}/checkpoint", layouts)

    _land(landing, "2024-01", 3)
    _land(landing, "2024-02", 2)
    ingest()
    assert read_streamed_raw(spark, f"{run}/raw").count() == 7
    ingest()  # nothing new
    assert read_streamed_raw(spark, f"{run}/raw").count() == 7
    _land(landing, "2024-03", 4)
    ingest()
    raw = read_streamed_raw(spark, f"{run}/raw")
    assert raw.count() == 12
    per_file = {
        r.source_file: (r.n, r.stamps)
        for r in raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("load_timestamp").alias("stamps"))
        .collect()
    }
    assert {k: v[0] for k, v in per_file.items()} == {
        "yellow_tripdata_2024-01.part-00000.parquet": 4,
        "yellow_tripdata_2024-02.part-00000.parquet": 3,
        "yellow_tripdata_2024-03.part-00000.parquet": 5,
    }
    assert all(v[1] == 1 for v in per_file.values())
    assert raw.where("load_timestamp IS NULL").count() == 0


def test_a_table_may_be_a_folder_of_files(spark):
    landing, run = tempfile.mkdtemp(prefix="landing-"), new_run_dir(spark, "test-stream-folder")
    os.mkdir(os.path.join(landing, "trips.parquet"))
    _land(os.path.join(landing, "trips.parquet"), "2024-01", 3)
    _land(os.path.join(landing, "trips.parquet"), "2024-02", 2)
    for _ in range(2):
        layouts = [("trips.parquet", CURRENT_LAYOUT)]
        stream_ingest_trip_files(spark, landing, f"{run}/raw", f"{run}/checkpoint", layouts)
    assert read_streamed_raw(spark, f"{run}/raw").count() == 7


def test_a_month_without_files_is_named(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(landing, "2023-12", 2)
    with pytest.raises(FileNotFoundError, match="2024-01"):
        read_lagged_month(spark, landing, CURRENT_LAYOUT, dt.date(2024, 6, 30))


def test_lagged_month_read_prunes_by_file_name(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(landing, "2023-12", 2)
    _land(landing, "2024-01", 3)
    rows = read_lagged_month(spark, landing, CURRENT_LAYOUT, dt.date(2024, 6, 30)).collect()
    assert {r.source_file for r in rows} == {"yellow_tripdata_2024-01.part-00000.parquet"}
    assert len(rows) == 4
