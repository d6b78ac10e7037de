"""Hourly zone revenue from a stream of landed files, across repeats, late rows and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from test_streaming import _ARROW
from trip_rows import T, landed_row, payment_types, rate_codes, taxi_zones
from tripmart.operators import star
from tripmart.plans.refresh import CodeLists
from tripmart.schemas import CURRENT_LAYOUT
from tripmart.session import new_run_dir
from tripmart.streaming.zone_revenue import read_hourly_zone_revenue, stream_hourly_zone_revenue


def trip_at(pickup, **changes) -> dict:
    return {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup.replace(second=59), **changes}


JANUARY = trip_at(T(2024, 1, 1, 0, 0), total_amount=10.1)
REPEATED = trip_at(T(2024, 1, 31, 23, 59), passenger_count=None, extra=0.0)
FILES = [
    ("2024-01.part-0", [JANUARY, JANUARY, REPEATED]),
    ("2024-01.part-1", [JANUARY, trip_at(T(2024, 1, 1, 0, 30), pulocationid=2, total_amount=0.2)]),
    # Equal labels of zones 2 and 3, a repeat of January, and rows of other months.
    ("2024-02.part-0", [{**REPEATED, "extra": -0.0}, trip_at(T(2024, 1, 1, 0, 40), pulocationid=3, total_amount=0.1)]),
    ("2024-02.part-1", [trip_at(T(2023, 12, 31, 23, 0))] * 2 + [trip_at(T(2099, 1, 1)), trip_at(T(2024, 2, 29), trip_distance=0.0)]),
    ("2024-03.part-0", [trip_at(T(2024, 3, 31, 23, 0)), trip_at(T(2024, 2, 1, 0, 0)), JANUARY]),
    ("2024-04.part-0", [trip_at(T(2024, 3, 1, 0, 0)), trip_at(T(2024, 3, 31, 23, 0))]),
]
HILL, FIELD = ("North", "Hill / Park"), ("Airport Borough", "Field")
TOTALS = {
    (T(2024, 1, 1, 0), *FIELD): (1, 10.1),
    (T(2024, 1, 1, 0), *HILL): (2, 0.3),
    (T(2024, 1, 31, 23), *FIELD): (1, 13.5),
    (T(2024, 2, 1, 0), *FIELD): (1, 13.5),
    (T(2024, 3, 1, 0), *FIELD): (1, 13.5),
    (T(2024, 3, 31, 23), *FIELD): (1, 13.5),
}


@pytest.mark.parametrize("waves", [[6], [1, 3, 6], [2, 5, 5, 6]])
def test_totals_do_not_depend_on_batches_and_restarts(spark, waves):
    landing, out = tempfile.mkdtemp(prefix="landing-"), new_run_dir(spark, "test-hourly")
    zones = star.dim_taxi_zone(taxi_zones(spark))
    codes = CodeLists(star.dim_payment_type(payment_types(spark)), star.dim_rate_code(rate_codes(spark)), zones)
    landed = 0
    for upto in waves:
        for number, (name, changes) in enumerate(FILES[landed:upto], landed):
            columns = zip(*[landed_row(None, **change) for change in changes])
            table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(_ARROW, columns)}, schema=_ARROW)
            path = os.path.join(landing, f"yellow_tripdata_{name}.parquet")
            pq.write_table(table.drop(["source_file"]), path)
            os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
        landed = upto
        one_by_one = 1 if len(waves) == 3 else None
        stream_hourly_zone_revenue(spark, landing, out, [("yellow_tripdata_*.parquet", CURRENT_LAYOUT)], codes, one_by_one)
    found = {tuple(row)[:3]: tuple(row)[3:] for row in read_hourly_zone_revenue(spark, out, zones).collect()}
    assert found == TOTALS
    late = spark.read.parquet(f"{out}/late").collect()
    assert sorted(row.tpep_pickup_datetime for row in late) == [T(2023, 12, 31, 23)] * 2 + [T(2024, 1, 1), T(2099, 1, 1)]
