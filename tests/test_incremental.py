"""The incremental refresh, per load and in batches, against a literal re-enactment.

The loads below are made up for the test. They hold a late trip whose stamp
lies below the marks, an invalid row dated 2099 that freezes the event-time
marks, a trip delivered again by a later file, a rerun of a loaded file, two
loads sharing one stamp and a landed file without a load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from conftest import normalized
from trip_rows import BASE_TRIP, T, landed_frame, landed_row, payment_types, rate_codes, taxi_zones
from tripmart.operators import star
from tripmart.plans import ingest, refresh
from tripmart.schemas import AMOUNT_COLUMNS, FILE_LOADS_SCHEMA
from tripmart.session import new_run_dir
from tripmart.sources.trip_files import cast_trip_columns


def _f(month: str) -> str:
    return f"yellow_tripdata_{month}.part-00000.parquet"


def _at(day: dt.datetime, minutes: int = 20, **changes) -> dict:
    return dict(tpep_pickup_datetime=day, tpep_dropoff_datetime=day + dt.timedelta(minutes=minutes), **changes)


LANDED = [
    landed_row(_f("2024-01"), **_at(T(2024, 1, 5, 8))),
    landed_row(_f("2024-01"), **_at(T(2024, 1, 6, 9))),
    landed_row(_f("2024-01"), **_at(T(2024, 1, 6, 9))),  # exact repeat inside one file
    landed_row(_f("2024-02"), **_at(T(2024, 2, 3, 7))),
    landed_row(_f("2024-02"), **_at(T(2024, 1, 2, 7))),  # late: below both marks, unseen
    landed_row(_f("2024-02"), **_at(T(2024, 1, 5, 8), fare_amount=11.0)),  # late, but stamps already held
    landed_row(_f("2024-03"), **_at(T(2024, 3, 1, 6))),
    landed_row(_f("2024-03"), **_at(T(2024, 2, 3, 7))),  # delivered again by a later file
    landed_row(_f("2024-04"), **_at(T(2099, 4, 1), trip_distance=0.0)),  # invalid, dated 2099
    landed_row(_f("2024-05"), **_at(T(2024, 5, 2, 5))),  # unseen stamp after 2099: lost
    landed_row(_f("2024-06"), **_at(T(2024, 6, 2, 5), payment_type=0)),  # invalid only
    landed_row(_f("2024-07"), **_at(T(2024, 1, 5, 8), fare_amount=12.0)),  # shares stamp of 2024-06 load
    landed_row(_f("2024-08"), **_at(T(2024, 8, 1, 1))),  # landed, never loaded
]

LOADS = [
    (1, _f("2024-01"), T(2024, 2, 1)),
    (2, _f("2024-02"), T(2024, 3, 1)),
    (3, _f("2024-01"), T(2024, 3, 2)),  # rerun: appends nothing
    (4, _f("2024-03"), T(2024, 4, 1)),
    (5, _f("2024-04"), T(2024, 5, 1)),
    (6, _f("2024-05"), T(2024, 6, 1)),
    (8, _f("2024-07"), T(2024, 7, 1)),
    (7, _f("2024-06"), T(2024, 7, 1)),  # same stamp as load 8, earlier by id
]


def _key(t: dt.datetime) -> str:
    text = t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    return hashlib.md5(text.encode()).hexdigest()


def _valid(r: dict) -> bool:
    amounts = [r[c] for c in AMOUNT_COLUMNS]
    return (
        r["trip_distance"] is not None
        and r["trip_distance"] > 0
        and r["tpep_pickup_datetime"] is not None
        and r["tpep_dropoff_datetime"] is not None
        and r["tpep_pickup_datetime"] < r["tpep_dropoff_datetime"]
        and all(a is not None and a >= 0 for a in amounts)
        and r["payment_type"] in range(1, 7)
        and r["ratecodeid"] in range(1, 7)
        and r["pulocationid"] in range(1, 5)
        and r["dolocationid"] in range(1, 5)
        and (r["payment_type"] != 2 or r["tip_amount"] == 0)
    )


def _fact_row(r: dict) -> tuple:
    return (
        r["vendorid"],
        _key(r["tpep_pickup_datetime"]),
        _key(r["tpep_dropoff_datetime"]),
        r["pulocationid"],
        r["dolocationid"],
        r["payment_type"],
        r["ratecodeid"],
        r["passenger_count"],
        r["trip_distance"],
        r["store_and_fwd_flag"],
        *[r[c] for c in AMOUNT_COLUMNS],
        r["load_timestamp"],
    )


def reenact(late: str, landed_rows=None, loads=None) -> tuple[list, set, set]:
    """One refresh after each load, literally, on Python lists."""
    landed_rows = LANDED if landed_rows is None else landed_rows
    loads = LOADS if loads is None else loads
    file_of = {}
    for row in landed_rows:
        file_of.setdefault(row[-1], []).append(row)
    names = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
             "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
             "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
             "congestion_surcharge", "airport_fee", "source_file"]
    raw, loaded, pick, drop, fact = [], set(), set(), set(), []
    for _id, name, stamp in sorted(loads, key=lambda x: (x[2], x[0])):
        if name not in loaded:
            loaded.add(name)
            raw += [dict(zip(names, row), load_timestamp=stamp) for row in file_of.get(name, [])]
        for dim, col in ((pick, "tpep_pickup_datetime"), (drop, "tpep_dropoff_datetime")):
            stamps = {r[col] for r in raw if r[col] is not None}
            if late == "drop":
                mark = max(dim) if dim else None
                dim |= {t for t in stamps if mark is None or t > mark}
            else:
                dim |= stamps
        mark = max((f[-1] for f in fact), default=None)
        delta = {
            _fact_row(r)
            for r in raw
            if (mark is None or r["load_timestamp"] > mark)
            and _valid(r)
            and r["tpep_pickup_datetime"] in pick
            and r["tpep_dropoff_datetime"] in drop
        }
        fact += sorted(delta, key=repr)
    return fact, pick, drop


@pytest.fixture(scope="module")
def inputs(spark):
    landed = cast_trip_columns(landed_frame(spark, LANDED))
    loads = spark.createDataFrame(LOADS, FILE_LOADS_SCHEMA)
    codes = refresh.code_lists(payment_types(spark), rate_codes(spark), taxi_zones(spark))
    return landed, loads, codes


def _run(spark, inputs, late, per_load):
    landed, loads, codes = inputs
    paths = refresh.MartPaths(new_run_dir(spark, "test-incremental"))
    refresh.run_incremental(spark, landed, loads, codes, paths, late, per_load=per_load)
    return paths


@pytest.mark.parametrize("late", ["drop", "keep"])
@pytest.mark.parametrize("per_load", [True, False])
def test_refresh_equals_reenactment(spark, inputs, late, per_load):
    fact, pick, drop = reenact(late)
    paths = _run(spark, inputs, late, per_load)
    assert normalized(refresh.read_fact(spark, paths.fact).collect()) == normalized(fact)
    assert {r.datetime for r in refresh.read_date_dim(spark, paths.pickup_dim).collect()} == pick
    assert {r.datetime for r in refresh.read_date_dim(spark, paths.dropoff_dim).collect()} == drop
    # A rerun with no new load changes no table.
    landed, loads, codes = inputs
    again = refresh.refresh_star(spark, paths, codes, [i for i, _, _ in LOADS], late)
    assert again == {"pickup": 0, "dropoff": 0, "fact": 0}


def test_scenario_is_not_trivial():
    lost = set(reenact("keep")[0]) - set(reenact("drop")[0])
    # The late unseen trip and the trip after the 2099 stamp are lost.
    assert len(lost) == 2
    redelivered = [r for r in reenact("drop")[0] if r[1] == _key(T(2024, 2, 3, 7))]
    assert len(redelivered) == 2


def test_batch_and_per_load_give_the_same_audit(spark, inputs):
    landed, loads, _ = inputs
    a = refresh.refresh_audit(spark, loads, _run(spark, inputs, "drop", True)).collect()
    b = refresh.refresh_audit(spark, loads, _run(spark, inputs, "drop", False)).collect()
    assert normalized(a) == normalized(b)
    by_id = {r.load_id: r for r in a}
    assert by_id[3].raw_appended == 0 and by_id[3].fact_appended == 0
    # Load 8 shares load 7's stamp and comes after it; load 7 brings only an
    # invalid row, so load 8's rows are still above the fact's mark.
    assert by_id[8].fact_appended == 1


def test_keep_late_equals_one_pass_build(spark, inputs):
    landed, loads, codes = inputs
    paths = _run(spark, inputs, "keep", False)
    one_pass = star.fct_trips(ingest.raw_trips(landed, loads), codes.payment, codes.rate, codes.zone)
    assert normalized(refresh.read_fact(spark, paths.fact).collect()) == normalized(one_pass.collect())


def test_ingest_rerun_and_restart_append_nothing_twice(spark, inputs):
    landed, loads, _ = inputs
    raw_dir = new_run_dir(spark, "test-ingest") + "/raw"
    first = ingest.ingest_trip_files(spark, landed, loads, raw_dir, load_ids=[1, 2])
    # A stop after writing load 4's rows but before logging it: the rows are on
    # disk, the log does not name the run.
    rows = landed.where("source_file = '" + _f("2024-03") + "'").select(
        *[c for c in ingest.RAW_COLUMNS if c != "load_timestamp"]
    )
    rows.selectExpr("*", "TIMESTAMP_NTZ'2024-04-01 00:00:00' AS load_timestamp").write.parquet(
        raw_dir + "/refresh_id=4"
    )
    rest = ingest.ingest_trip_files(spark, landed, loads, raw_dir)
    again = ingest.ingest_trip_files(spark, landed, loads, raw_dir)
    raw = ingest.read_raw_table(spark, raw_dir)
    expected = ingest.raw_trips(landed, loads)
    assert (first, again) == (6, 0)
    assert raw.count() == first + rest == expected.count()
    assert normalized(raw.collect()) == normalized(expected.collect())


def test_base_trip_is_valid():
    assert _valid(dict(BASE_TRIP))


SAME_STAMP_LANDED = [
    landed_row(_f("2024-01"), **_at(T(2024, 1, 5, 8))),
    landed_row(_f("2024-02"), **_at(T(2024, 2, 5, 8))),  # valid, but its load reuses the first stamp
    landed_row(_f("2024-03"), **_at(T(2024, 3, 5, 8))),
]
SAME_STAMP_LOADS = [
    (1, _f("2024-01"), T(2024, 2, 1)),
    (2, _f("2024-02"), T(2024, 2, 1)),
    (3, _f("2024-03"), T(2024, 4, 1)),
]


@pytest.mark.parametrize("per_load", [True, False])
def test_a_load_reusing_a_stamp_adds_no_trips(spark, per_load):
    landed = cast_trip_columns(landed_frame(spark, SAME_STAMP_LANDED))
    loads = spark.createDataFrame(SAME_STAMP_LOADS, FILE_LOADS_SCHEMA)
    codes = refresh.code_lists(payment_types(spark), rate_codes(spark), taxi_zones(spark))
    paths = refresh.MartPaths(new_run_dir(spark, "test-same-stamp"))
    # Existing but empty targets are refreshed as on a first run.
    for table in (paths.pickup_dim, paths.dropoff_dim, paths.fact):
        os.makedirs(table.removeprefix("file:"), exist_ok=True)
    refresh.run_incremental(spark, landed, loads, codes, paths, "drop", per_load=per_load)
    fact, _, _ = reenact("drop", SAME_STAMP_LANDED, SAME_STAMP_LOADS)
    got = normalized(refresh.read_fact(spark, paths.fact).collect())
    assert got == normalized(fact)
    assert len(got) == 2
    audit = {r.load_id: r.fact_appended for r in refresh.refresh_audit(spark, loads, paths).collect()}
    assert audit == {1: 1, 2: 0, 3: 1}
