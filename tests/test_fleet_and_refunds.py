"""Trips under way and matched refunds against plain Python, on made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from trip_rows import T, raw_frame, taxi_zones, trip
from tripmart.operators.fleet import peak_trips_under_way
from tripmart.operators.refunds import match_refunds
from tripmart.operators.star import dim_taxi_zone

LABELS = {1: ("Airport Borough", "Field"), 2: ("North", "Hill / Park"), 3: ("North", "Hill / Park"), 4: ("Unknown", "N/A")}
MICRO = dt.timedelta(microseconds=1)


def _made_up_trips() -> list[tuple]:
    pick = random.Random(2)
    trips = [(T(2024, 1, 1, 23), T(2024, 1, 2), 1), (T(2024, 1, 3), T(2024, 1, 3, 1), 1), (T(2001, 2, 27, 5), T(2001, 3, 3, 5), 4)]
    for _ in range(300):
        start = T(2024, 2, pick.randint(1, 9), pick.choice([0, 7, 23]), pick.choice([0, 0, 30, 59]))
        length = dt.timedelta(minutes=pick.choice([1, 10, 30, 61, 1440, 4000]), microseconds=pick.choice([0, 0, 7]))
        trips.append((start, start + length, pick.randint(1, 3)))
    return trips


def _peaks(trips: list[tuple]) -> dict:
    per_place = defaultdict(list)
    for start, end, zone in trips:
        per_place[LABELS[zone]].append((start, end))
    found = {}
    for place, spans in per_place.items():
        days = {start.date() + dt.timedelta(i) for start, end in spans for i in range(((end - MICRO).date() - start.date()).days + 1)}
        for day in days:
            midnight = dt.datetime.combine(day, dt.time())
            moments = {midnight, *(start for start, _ in spans if start.date() == day)}
            best = min((-sum(start <= at < end for start, end in spans), at) for at in moments)
            found[(*place, day)] = (-best[0], best[1])
    return found


def test_peaks_equal_a_count_at_every_moment(spark):
    trips = _made_up_trips()
    rows = [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b, pulocationid=zone) for a, b, zone in trips]
    found = peak_trips_under_way(raw_frame(spark, rows), dim_taxi_zone(taxi_zones(spark))).collect()
    assert {(r.borough, r.zone, r.day): (r.peak_trips, r.peak_start) for r in found} == _peaks(trips)
    assert len(found) == len(_peaks(trips))


def test_refunds_take_charges_in_load_order(spark):
    pick = random.Random(5)
    rows = []
    for _ in range(400):
        stamp = T(2024, 2, pick.randint(1, 6))
        amount = pick.choice([5.5, 9.0]) * pick.choice([-1, -1, 1])
        rows.append(trip(vendorid=pick.choice([1, None]), trip_distance=pick.choice([0.0, None, 2.5]), total_amount=amount, load_timestamp=stamp))
    rows += [trip(total_amount=-70.0), trip(total_amount=0.0), trip(total_amount=None)]
    refunds, charges = defaultdict(list), defaultdict(list)
    for row in raw_frame(spark, rows).collect():
        if row.total_amount:
            side = refunds if row.total_amount < 0 else charges
            side[row.vendorid, row.trip_distance, abs(row.total_amount)].append(row.load_timestamp)
    expected = []
    for key, stamps in refunds.items():
        left = sorted(charges[key])
        expected += [(key, stamp, left[i] if i < len(left) else None) for i, stamp in enumerate(sorted(stamps))]
    found = match_refunds(raw_frame(spark, rows)).collect()
    got = [((r.vendorid, r.trip_distance, -r.total_amount), r.load_timestamp, r.charge_load_timestamp) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
