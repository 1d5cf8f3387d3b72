"""Observed trips, their timetable files and reach times.  The arrivals of single cases are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from transitflow.operators import observed as O
from transitflow.plans import observed, observed_sql

ARRIVALS = "vehicle_id string, route_id bigint, trip_id string, stop_id bigint, stop_sequence bigint, arrival_timestamp timestamp"


def at(hour, minute=0, second=0, day=2):
    """An instant by service-local time."""
    return dt.datetime(2026, 2, day, hour, minute, second, tzinfo=dt.timezone(dt.timedelta(hours=2)))


CASES = [
    ("observed_timetable_export", observed.observed_timetable_export, observed_sql.OBSERVED_TIMETABLE_EXPORT),
    ("stop_reach_times", observed.stop_reach_times, observed_sql.STOP_REACH_TIMES),
    ("lost_arrival_recovery", observed.lost_arrival_recovery, observed_sql.LOST_ARRIVAL_RECOVERY),
    ("trip_shape_inference", observed.trip_shape_inference, observed_sql.TRIP_SHAPE_INFERENCE),
]


def test_clock_runs_past_midnight_and_drives_are_cut(spark):
    rows = [
        ("v", 1, "1_0", 10, 0, at(23, 50)), ("v", 1, "1_0", 11, 1, at(0, 10, day=3)),
        ("v", 1, "1_0", 10, 0, at(0, 20, day=3)), ("v", 1, "1_0", 12, 4, at(0, 50, day=3)),  # sequence fell; 30 minutes are not too long
        ("v", 1, "1_0", 13, 5, at(1, 20, 1, day=3)),  # more than 30 minutes, then alone
        ("v", 1, "1_1", 14, 6, at(1, 21, day=3)),
    ]
    found = O.observed_timetable(spark.createDataFrame(rows, ARRIVALS)).orderBy("arrival_timestamp").collect()
    assert [(r["stop_id"], r["service_date"].day, r["arrival_time"]) for r in found] == [
        (10, 2, "23:50:00"), (11, 2, "24:10:00"), (10, 2, "24:20:00"), (12, 2, "24:50:00"),
    ]


def test_times_never_fall_along_a_trip(spark, sf001):
    rows = observed.observed_timetable_export(spark, sf001).collect()
    trips = defaultdict(list)
    for r in rows:
        trips[r["vehicle_id"], r["trip_id"], r["trip_start"]].append((r["stop_sequence"], r["arrival_time"]))
    assert all(len(calls) > 1 and [t for _, t in sorted(calls)] == sorted(t for _, t in calls) for calls in trips.values())


def plain_search(calls, origin, start):
    """Earliest instant per stop: every arrival in order of time, carrying who can be aboard."""
    reached, rounds = {origin: start}, True
    trips = defaultdict(list)
    for vehicle, trip, first, stop, sequence, when in calls:
        trips[vehicle, trip, first].append((sequence, stop, when))
    while rounds:
        rounds = False
        for stops in trips.values():
            aboard = False
            for _, stop, when in sorted(stops):
                if aboard and when < reached.get(stop, dt.datetime.max.replace(tzinfo=dt.timezone.utc)):
                    reached[stop], rounds = when, True
                aboard = aboard or (stop in reached and reached[stop] <= when)
    return reached


def test_reach_times_equal_a_plain_search(spark):
    rng = random.Random(4)
    calls = []
    for number in range(60):  # few distinct minutes, so that many changes happen at one instant
        minute = rng.randint(0, 120)
        for sequence, stop in enumerate(rng.sample(range(25), rng.randint(2, 6))):
            calls.append((f"v{number}", "t", at(8, 0, number // 60), stop, sequence, at(6) + dt.timedelta(minutes=minute)))
            minute += rng.choice([0, 5, 10])
    schema = "vehicle_id string, trip_id string, trip_start timestamp, stop_id bigint, stop_sequence bigint, arrival_timestamp timestamp"
    trips, origin = spark.createDataFrame(calls, schema), spark.createDataFrame([(3,)], "stop_id bigint")
    end = at(7, 40)
    found = O.stop_reach_times(trips, origin, at(6), end).select("stop_id", F.unix_seconds("reached_at").alias("s")).collect()
    want = plain_search([c for c in calls if c[-1] < end], 3, at(6))
    assert {r["stop_id"]: r["s"] for r in found} == {stop: int(when.timestamp()) for stop, when in want.items()}
    assert len(want) > 10


def test_change_at_the_same_instant_and_no_way_out(spark):
    calls = [
        ("a", "t", at(8), 1, 0, at(8)), ("a", "t", at(8), 2, 1, at(8, 10)),
        ("b", "t", at(8), 2, 4, at(8, 10)), ("b", "t", at(8), 3, 5, at(8, 30)),
        ("c", "t", at(8), 3, 0, at(8, 29)), ("c", "t", at(8), 4, 1, at(8, 40)),  # left a minute too early
    ]
    schema = "vehicle_id string, trip_id string, trip_start timestamp, stop_id bigint, stop_sequence bigint, arrival_timestamp timestamp"
    rows = O.stop_reach_times(spark.createDataFrame(calls, schema), spark.createDataFrame([(1,)], "stop_id bigint"), *O.service_window(dt.date(2026, 2, 2)))
    assert {r["stop_id"]: r["minutes"] for r in rows.collect()} == {1: 0.0, 2: 130.0, 3: 150.0}
