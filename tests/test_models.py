"""Learned and statistical views: reference SQL where one exists, made-up cases elsewhere."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from transitflow.operators import models as M

FACT_SCHEMA = (
    "vehicle_id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, "
    "timestamp timestamp, hour int, date_key date"
)


def _ts(day, h, m=0, s=0):
    return dt.datetime(2026, 2, day, h, m, s, tzinfo=dt.timezone.utc)


def test_speed_anomaly_flags_slow_hour_and_bad_device(spark):
    # Made-up readings: route 1 runs at about 30 km/h at 08:00 on six weekdays and
    # crawls on the seventh; route 2 reports absurd speeds one morning.
    rows = []
    for day in (2, 3, 4, 5, 6, 9, 10):
        for i in range(12):
            speed = 5.0 if day == 10 else 30.0 + (i % 3) - day % 2
            rows.append(("v1", 1, "1_0", 46.4, 25.3, speed, _ts(day, 6, i), 8, dt.date(2026, 2, day)))
            rows.append(("v2", 2, "2_0", 46.4, 25.3, 999.0 if day == 3 else 25.0, _ts(day, 6, i), 8,
                         dt.date(2026, 2, day)))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    out = {(r["route_id"], r["date_key"].day, r["flag"]) for r in M.speed_anomaly_detection(fact).collect()}
    assert (1, 10, "slow") in out
    assert (2, 3, "invalid_readings") in out
    assert not any(r == 1 and d != 10 for r, d, _ in out)


def test_dwell_clusters_find_a_place_without_a_stop(spark):
    # Made-up pings: two vehicles stand at a known stop and at a depot 2 km away.
    rows = []
    for v in ("a", "b"):
        for i in range(15):
            rows.append((v, 1, "1_0", 46.40000, 25.30000, 0.0, _ts(2, 6, i), 8, dt.date(2026, 2, 2)))
            rows.append((v, 1, "1_0", 46.41800, 25.30000, 0.0, _ts(2, 7, i), 9, dt.date(2026, 2, 2)))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    stops = spark.createDataFrame([(7, 46.40001, 25.30001)], "stop_id bigint, stop_lat double, stop_lon double")
    got = {(r["status"], r["nearest_stop_id"]) for r in M.dwell_location_clusters(fact, stops).collect()}
    assert got == {("at_stop", 7), ("no_stop", None)}


def test_outlier_days_catch_a_late_start(spark):
    # Made-up arrivals: route 1 starts at 06:00 local on most weekdays, at 13:00 on one.
    rows = []
    for day in (2, 3, 4, 5, 6):
        start = 11 if day == 4 else 4
        for i in range(10):
            rows.append(("v", 1, "1_0", 5, "S", 0, _ts(day, start + i // 4, (i * 7) % 60), 0, dt.date(2026, 2, day),
                         1.0, None))
    schema = (
        "vehicle_id string, route_id bigint, trip_id string, stop_id bigint, stop_name string, stop_sequence bigint, "
        "arrival_timestamp timestamp, hour int, date_key date, distance_m double, prev_arrival timestamp"
    )
    out = M.schedule_outlier_days(spark.createDataFrame(rows, schema)).collect()
    assert [(r["date_key"].day, r["reason"]) for r in out] == [(4, "late_start")]


def test_a_place_across_cell_borders_is_one(spark):
    # Made-up pings: 24 around the corner of four cells, 6 in each, and 10 far off.
    corner, step = (92_800 * M.DWELL_CELL_DEGREES, 50_600 * M.DWELL_CELL_DEGREES), M.DWELL_CELL_DEGREES / 5
    spots = [(corner[0] + i * step, corner[1] + j * step) for i in (-1, 1) for j in (-1, 1)]
    rows = [("ab"[k % 2], 1, "1_0", *spots[k % 4 if k < 12 else (k + 1) % 4], 0.0, _ts(2, 6, k), 8, dt.date(2026, 2, 2)) for k in range(24)]
    rows += [("ab"[k % 2], 1, "1_0", 46.5, 25.5, 0.0, _ts(2, 7, k), 9, dt.date(2026, 2, 2)) for k in range(10)]
    stops = spark.createDataFrame([(7, *corner)], "stop_id bigint, stop_lat double, stop_lon double")
    found = M.dwell_location_clusters(spark.createDataFrame(rows, FACT_SCHEMA), stops).collect()
    assert [(r["cells"], r["stationary_pings"], r["vehicles"], r["status"]) for r in found] == [(4, 24, 2, "at_stop")]


def test_dwell_places_equal_plain_clustering(spark):
    rng, size = random.Random(3), M.DWELL_CELL_DEGREES
    rows = []
    for _ in range(40):  # made-up places of several sizes and densities
        lat, lon, spread = 46 + rng.random() / 50, 25 + rng.random() / 50, rng.choice([0.2, 1, 2]) * size
        for _ in range(rng.choice([3, 15, 40])):
            rows.append(("v", 1, "t", rng.gauss(lat, spread), rng.gauss(lon, spread), 0.0, _ts(2, 6), 8, dt.date(2026, 2, 2)))
    cells = Counter((math.floor(r[3] / size), math.floor(r[4] / size)) for r in rows)

    def around(c):
        return [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]

    dense = {c for c in cells if sum(cells[n] for n in around(c)) >= 20}
    want, left = [], set(dense)
    while left:
        place, todo = set(), [left.pop()]
        while todo:
            cell = todo.pop()
            place.add(cell)
            near = left.intersection(around(cell))
            left -= near
            todo += near
        want.append((len(place), sum(cells[c] for c in place)))
    places = M.dwell_places(spark.createDataFrame(rows, FACT_SCHEMA), 20, size).groupBy("place")
    found = places.agg(F.countDistinct("cell").alias("cells"), F.sum("n").alias("n")).collect()
    assert sorted((r["cells"], r["n"]) for r in found) == sorted(want)
    assert len(want) > 5 and max(want)[0] > 9
