"""Hand-worked cases on small made-up inputs: boundaries of each operator."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import pings as P
from transitflow.operators import reports as R
from transitflow.operators import serving as S
from transitflow.operators.ordered import day_bucket, hour_bucket, previous_values, running_count, running_max

UTC = dt.timezone.utc
POS = (
    "id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, timestamp string"
)
FACT = (
    "vehicle_id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, "
    "timestamp timestamp, hour int, date_key date"
)
ARR = (
    "vehicle_id string, route_id bigint, trip_id string, stop_id bigint, stop_name string, stop_sequence bigint, "
    "arrival_timestamp timestamp, hour int, date_key date, distance_m double, prev_arrival timestamp"
)


def t(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def test_ping_dedup_keeps_speed_variants(spark):
    rows = [("v", 1, "1_0", 1.0, 2.0, 5.0, "2024-01-01T08:00:00Z")] * 2 + [
        ("v", 1, "1_0", 1.0, 2.0, 6.0, "2024-01-01T08:00:00Z"),
        ("v", 1, None, 1.0, 2.0, 5.0, "2024-01-01T08:00:00Z"),
    ]
    assert P.ping_dedup(spark.createDataFrame(rows, POS)).count() == 2


def test_stop_pattern_keeps_lowest_sequence(spark):
    st = spark.createDataFrame([("t", 5, 0), ("t", 5, 6), ("t", 6, 1)], "trip_id string, stop_id long, stop_sequence long")
    assert sorted(tuple(r) for r in N.stop_pattern_dedup(st).collect()) == [("t", 5, 0), ("t", 6, 1)]


def _visits(spark, stops, trip="t"):
    return spark.createDataFrame(
        [(trip, sid, seq, f"S{sid}", lat, lon) for seq, (sid, lat, lon) in enumerate(stops)],
        "trip_id string, stop_id long, stop_sequence long, stop_name string, stop_lat double, stop_lon double",
    )


def _fact(spark, rows):
    return spark.createDataFrame(
        [(v, 1, trip, lat, lon, 0.0, ts, None, None) for v, trip, lat, lon, ts in rows], FACT
    )


def test_geofence_radius_is_strict_and_blocked_by_trip(spark):
    visits = _visits(spark, [(1, 47.0, 28.8)])
    fact = _fact(spark, [("a", "t", 47.000176, 28.8, t(1, 8)), ("b", "t", 47.000180, 28.8, t(1, 8)),
                         ("c", "other", 47.0, 28.8, t(1, 8))])
    hits = {r["vehicle_id"]: r["distance_m"] for r in A.geofence_hits(fact, visits).collect()}
    assert list(hits) == ["a"] and hits["a"] == pytest.approx(19.570, abs=1e-3)
    cand = {r["vehicle_id"]: r["distance_m"] for r in A.trip_stop_candidates(fact, visits).collect()}
    assert cand["b"] == pytest.approx(20.015, abs=1e-3) and "c" not in cand


def test_two_stops_in_range_are_two_hits(spark):
    visits = _visits(spark, [(1, 47.0, 28.8), (2, 47.0001, 28.8)])
    fact = _fact(spark, [("a", "t", 47.00005, 28.8, t(1, 8))])
    assert A.geofence_hits(fact, visits).count() == 2


def test_haversine_reference_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(
        geo.distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"),
        geo.distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"),
    ).collect()
    assert r[0]["m"] == pytest.approx(111194.927, abs=1e-3) and r[0]["km"] == pytest.approx(111.195, abs=1e-3)
    assert r[1]["m"] is None and r[1]["km"] is None


def _hits(spark, secs):
    base = t(1, 8)
    return spark.createDataFrame(
        [("v", 1, "t", 1, "S", 0, base + dt.timedelta(seconds=s), 1.0) for s in secs],
        "vehicle_id string, route_id long, trip_id string, stop_id long, stop_name string, stop_sequence long, "
        "timestamp timestamp, distance_m double",
    )


def test_debounce_gap_is_strict(spark):
    out = sorted(A.fact_stop_arrival(_hits(spark, [0, 1500, 3001])).collect(), key=lambda r: r["arrival_timestamp"])
    base = t(1, 8)
    got = [r["arrival_timestamp"].timestamp() for r in out]
    assert got == [base.timestamp(), base.timestamp() + 3001]
    assert out[1]["prev_arrival"].timestamp() == base.timestamp() + 1500


def test_parked_vehicle_arrives_once(spark):
    assert A.fact_stop_arrival(_hits(spark, range(0, 7201, 1200))).count() == 1


def test_dwell_of_visits(spark):
    out = sorted(A.stop_dwell_times(_hits(spark, [0, 60, 3000, 3030])).collect(), key=lambda r: r["arrival_timestamp"])
    assert [(r["hits"], r["dwell_seconds"]) for r in out] == [(2, 60), (2, 30)]


def test_position_change_filter(spark):
    rows = [("v", "t", lat, 1.0, t(1, 8, i)) for i, lat in enumerate([1.0, 1.0, 2.0, 1.0])]
    out = P.position_change_filter(_fact(spark, rows)).orderBy("timestamp").collect()
    assert [r["latitude"] for r in out] == [1.0, 2.0, 1.0]


def test_operating_hours_wrap_midnight(spark):
    # Local UTC+2: 00:59, 01:00, 05:59 and 06:00 local.
    texts = ["2024-01-01T22:59:00Z", "2024-01-01T23:00:00Z", "2024-01-02T03:59:00Z", "2024-01-02T04:00:00Z", None]
    df = spark.createDataFrame([(x,) for x in texts], "timestamp string")
    kept = [r["timestamp"] for r in P.operating_hours_filter(df).collect()]
    assert sorted(kept) == ["2024-01-01T22:59:00Z", "2024-01-02T04:00:00Z"]


def test_speed_validation_bounds(spark):
    speeds = spark.createDataFrame([(s,) for s in [-1.0, 0.0, 80.0, 81.0, None]], "speed double")
    kept = sorted(r["speed"] for r in P.speed_validation(speeds, 0, 80).collect())
    assert kept == [0.0, 80.0]


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [("2024-01-05T10:00:00Z",), ("2024-01-06T10:00:00Z",), ("2024-01-07T10:00:00Z",), ("2024-01-01T22:30:00Z",),
         ("2024-01-01T22:30:00+02:00",), ("junk",)],
        "timestamp string",
    )
    out = {r["timestamp"]: r for r in P.calendar_features(df).collect()}
    assert [out[f"2024-01-0{d}T10:00:00Z"]["day_of_week"] for d in (5, 6, 7)] == [6, 7, 1]
    assert [out[f"2024-01-0{d}T10:00:00Z"]["is_weekend"] for d in (5, 6, 7)] == [0, 1, 1]
    late = out["2024-01-01T22:30:00Z"]
    assert (late["hour"], late["date_key"]) == (0, dt.date(2024, 1, 2))
    assert out["2024-01-01T22:30:00+02:00"]["hour"] == 22
    assert out["junk"]["instant"] is None and out["junk"]["is_weekend"] == 0


def test_hourly_speed_mean_count_and_overflow(spark):
    speeds = spark.createDataFrame(
        [(1, s) for s in [0.0, 10.0, 15.0, None]] + [(2, 1000.0)], "route_id long, speed double"
    ).withColumn("date_key", F.lit(dt.date(2024, 1, 1))).withColumn("hour", F.lit(8)).withColumn("vehicle_id", F.lit("v"))
    out = {r["route_id"]: r for r in R.speed_range_hourly(speeds).collect()}
    assert float(out[1]["avg_speed"]) == 8.3 and out[1]["sample_count"] == 4
    assert (out[1]["min_speed"], out[1]["max_speed"], out[1]["reading_count"]) == (0.0, 15.0, 4)
    assert out[2]["avg_speed"] is None


def _arrivals(spark, rows):
    return spark.createDataFrame(
        [(v, route, "t", stop, name, 0, ts, None, tf_date(ts), 1.0, None) for v, route, stop, name, ts in rows], ARR
    )


def tf_date(ts):
    return (ts + dt.timedelta(hours=2)).date()


def test_daily_counts_and_headway(spark):
    arr = _arrivals(spark, [("a", 1, 5, "S", t(1, 8)), ("b", 1, 5, "S", t(1, 8, 10)), ("a", 1, 5, "S", t(1, 8, 40)),
                            ("c", 1, 6, "S", t(1, 8))])
    out = {r["stop_id"]: r for r in R.headway_daily(arr).collect()}
    assert (out[5]["actual_arrivals"], out[5]["vehicles_serving"], out[5]["avg_headway_minutes"]) == (3, 2, 20.0)
    assert out[6]["avg_headway_minutes"] is None


def test_inferred_schedule_mean_and_deviation(spark):
    # Local 06:00:59 on Monday 2024-01-01 and 06:05:00 on Tuesday; 10:00 on Saturday.
    arr = _arrivals(spark, [("a", 1, 5, "Old", t(1, 4, 0, 59)), ("b", 1, 5, "Old", t(2, 4, 5)),
                            ("c", 1, 5, "Old", t(6, 8)), ("d", 1, 9, "Gone", t(1, 9))])
    stops = spark.createDataFrame([(5, "New")], "stop_id long, stop_name string")
    out = {(r["is_weekend"], r["trip_sequence"]): r for r in R.inferred_schedule(A.trip_sequence(arr), stops).collect()}
    wk = out[(0, 1)]
    assert (wk["stop_name"], wk["avg_arrival_time"], wk["sample_count"], wk["stddev_minutes"]) == ("New", "06:02", 2, 3.5)
    assert out[(1, 1)]["stddev_minutes"] is None
    assert {r["stop_id"] for r in R.agg_arrivals_daily(arr).collect()} == {5, 9}
    assert all(k[0] in (0, 1) for k in out) and len(out) == 2


def test_route_timetable_interleaves_shared_names(spark):
    sched = spark.createDataFrame(
        [(22, 1, "Same", 1, 0, "06:00"), (22, 1, "Same", 2, 0, "06:30"), (22, 21, "Same", 1, 0, "05:50"),
         (22, 21, "Same", 2, 0, "06:20"), (22, 3, "Other", 1, 1, "07:00")],
        "route_id long, stop_id long, stop_name string, trip_sequence int, is_weekend int, avg_arrival_time string",
    )
    out = {r["stop_name"]: r["times"] for r in S.route_timetable(sched, 22, False).collect()}
    assert out == {"Same": ["06:00", "05:50", "06:30", "06:20"]}
    assert S.route_timetable(sched, 99, False).count() == 0


def test_route_date_bounds(spark):
    daily = spark.createDataFrame(
        [(1, 22, dt.date(2026, 2, d), 1, 1, None, None, None) for d in (8, 9, 10)],
        "stop_id long, route_id long, arrival_date date, actual_arrivals long, vehicles_serving long, "
        "first_arrival timestamp, last_arrival timestamp, avg_headway_minutes double",
    )
    one = [r["date_key"].day for r in S.route_arrivals(daily, 22, "2026-02-09", "2026-02-09").collect()]
    assert one == [9]
    assert [r["date_key"].day for r in S.route_arrivals(daily, 22, "", None).collect()] == [8, 9, 10]
    assert S.route_arrivals(daily, 7).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_scans_equal_plain_windows(spark, seed):
    # Made-up rows: a hot key, NULL keys, ties and NULL timestamps, over several days.
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        g = rnd.choice([1, 2, None])
        ts = None if rnd.random() < 0.02 else t(1, 0) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        rows.append((k, g, ts, rnd.randrange(5), i))
    df = spark.createDataFrame(rows, "k string, g long, ts timestamp, v long, uid long")
    keys, order = ["k", "g"], ["ts", "v", "uid"]
    w = Window.partitionBy(*keys).orderBy(*order)
    plain = df.select(
        "uid", F.lag("v").over(w).alias("pv"), F.row_number().over(w).alias("rn"),
        F.max(F.when(F.col("v") == 0, F.col("uid"))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mx"),
    )
    a = previous_values(df, keys, order, ["v"], day_bucket("ts")).select("uid", F.col("prev_v").alias("pv"))
    b = running_count(df, keys, order, hour_bucket("ts"), "rn").select("uid", "rn")
    c = running_max(df, keys, order, F.when(F.col("v") == 0, F.col("uid")), day_bucket("ts"), "mx").select("uid", "mx")
    got = a.join(b, "uid").join(c, "uid")
    assert got.count() == 3000
    assert got.exceptAll(plain.select("uid", "pv", "rn", "mx")).count() == 0


def test_dwell_summary_against_brute_force(spark, sf0001):
    from transitflow.plans import silver

    dwells = silver.stop_dwell_times(spark, sf0001).collect()
    summary = {(r["stop_id"], r["hour"]): r for r in silver.stop_dwell_summary(spark, sf0001).collect()}
    groups = {}
    for r in dwells:
        hour = (r["arrival_timestamp"].timestamp() // 3600 + 2) % 24
        groups.setdefault((r["stop_id"], int(hour)), []).append(r["dwell_seconds"])
    assert set(groups) == set(summary)
    for key, values in groups.items():
        s = summary[key]
        values.sort()
        assert s["visits"] == len(values) and s["max_seconds"] == values[-1]
        assert s["mean_seconds"] == pytest.approx(sum(values) / len(values))
        assert s["p50_seconds"] in values and s["p90_seconds"] in values


def test_distance_past_rounding_and_without_a_position(spark):
    rows = spark.createDataFrame([(1.0 + 1e-15,), (None,), (0.0,)], "a double").select(
        geo.distance_m_from_a(F.col("a")).alias("m"), geo.distance_km_from_a(F.col("a")).alias("km")
    ).collect()
    half_turn = math.pi * geo.EARTH_RADIUS_M
    assert [(r["m"], r["km"]) for r in rows[1:]] == [(None, None), (0.0, 0.0)]
    assert abs(rows[0]["m"] - half_turn) < 1 and abs(rows[0]["km"] * 1000 - half_turn) < 1


def test_pings_are_deduplicated_after_the_shuffle_only(spark, sf0001):
    # An aggregate before the shuffle holds nearly all of a task's pings in memory, and finds few repeats.
    plan = P.ping_dedup(spark.read.parquet(f"{sf0001}/vehicle_positions.parquet"))._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.index("Exchange hashpartitioning(id") :]
    assert "Exchange" not in plan[: -len(before)] and "Aggregate" not in before


def test_runs_are_found_in_one_shuffle_of_the_pings(spark, tmp_path):
    # Made-up pings of two vehicles over three days: runs go on past midnight, and trips change at any time.
    rng = random.Random(5)
    rows, at = [], t(1, 8)
    for i in range(2000):
        at += dt.timedelta(seconds=rng.choice([25, 25, 300, 1501]))
        rows.append((rng.choice(["a", "b", None]), rng.choice("xxxxy"), at, float(i), 0.0, None))
    schema = "vehicle_id string, trip_id string, timestamp timestamp, latitude double, longitude double, speed double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pings"))
    runs = R.run_pings(spark.read.parquet(str(tmp_path / "pings")))
    expected, last = set(), {}
    for vehicle, trip, at, number, *_ in rows:
        before = last.get(vehicle)
        new = before is None or before[0] != trip or at - before[1] > dt.timedelta(minutes=25)
        last[vehicle] = (trip, at, at if new else before[2])
        expected.add((number, int(last[vehicle][2].timestamp())))
    assert {tuple(r) for r in runs.select("latitude", F.unix_seconds("run_start")).collect()} == expected
    runs.collect()
    plan = runs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning(_seg_k0" in x and "_seg_bucket" in x and "Reused" not in x]
    assert len(shuffles) == 1


def test_off_route_cells_hide_no_ping(spark):
    # Made-up stops and pings around them, at distances close to the limit as well.
    rng = random.Random(4)
    stops = [("t", i, 45.0 + rng.random() / 50, 25.0 + rng.random() / 50) for i in range(3)] + [("t", 9, 0.0, 0.0)]
    visits = spark.createDataFrame(stops, "trip_id string, stop_id long, stop_lat double, stop_lon double")
    pings = [(str(i), "t", t(1, 8), 45.0 + rng.uniform(-0.02, 0.04), 25.0 + rng.uniform(-0.03, 0.05)) for i in range(3000)]
    fact = spark.createDataFrame(pings, "vehicle_id string, trip_id string, timestamp timestamp, latitude double, longitude double")
    d = geo.distance_m(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon"))
    nearest = fact.join(visits, "trip_id").groupBy("vehicle_id").agg(F.min(d).alias("nearest_m")).where("nearest_m > 1000")
    found = R.off_route_pings(fact, visits)
    assert {tuple(r) for r in found.select("vehicle_id", "nearest_m").collect()} == {tuple(r) for r in nearest.collect()}
    size = 1000 / R.CELLS_IN_RADIUS / 111_194.9
    near = R.cells_near_stops(visits, 1000.0, size)
    left = fact.withColumn("_cell", geo.grid_cells(F.col("latitude"), F.col("longitude"), size, size)).join(near, ["trip_id", "_cell"], "left_anti")
    assert left.count() < found.count() + 400  # few others need their distances
