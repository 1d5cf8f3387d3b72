"""Arrival predictions and their errors on made-up runs along one straight trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitflow.operators import eta
from transitflow.plans import models

FACT = (
    "vehicle_id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, "
    "timestamp timestamp, hour int, date_key date"
)
ARRIVALS = "vehicle_id string, route_id bigint, trip_id string, stop_id bigint, stop_sequence bigint, arrival_timestamp timestamp"
LAT, LON, STEP = 46.0, 25.0, 0.01


def at(day, minute, second=0):
    return dt.datetime(2026, 2, day, 8, minute, second, tzinfo=dt.timezone.utc)


def network(spark):
    stops = [(i, f"Stop {i}", LAT, LON + i * STEP) for i in range(1, 5)]
    return (
        spark.createDataFrame([("1_0", i, i - 1) for i in range(1, 5)], "trip_id string, stop_id bigint, stop_sequence bigint"),
        spark.createDataFrame(stops, "stop_id bigint, stop_name string, stop_lat double, stop_lon double"),
    )


def tables(spark, pings, arrivals):
    fact = [(v, 1, "1_0", LAT, LON + place * STEP, 20.0, when, when.hour + 2, when.date()) for v, place, when in pings]
    return spark.createDataFrame(fact, FACT), spark.createDataFrame([(v, 1, "1_0", s, s - 1, when) for v, s, when in arrivals], ARRIVALS)


# On Thursday the 12th every link took 100 seconds.
USUAL = [("x", s, at(12, 0) + dt.timedelta(seconds=100 * s)) for s in range(1, 5)]


def test_backtest_of_a_run_with_known_errors(spark):
    # On Friday the links took 120 seconds; the vehicle stops reporting at the third stop.
    arrivals = [("v", 1, at(13, 0)), ("v", 2, at(13, 2)), ("v", 3, at(13, 4))]
    pings = [("v", 1, at(13, 0)), ("v", 1.5, at(13, 1)), ("v", 2, at(13, 2)), ("v", 3, at(13, 4))]
    fact, reached = tables(spark, [*pings, pings[0]], [*USUAL, *arrivals])
    found = eta.arrival_eta_backtest(fact, reached, *network(spark), dates=[dt.date(2026, 2, 13)]).collect()
    errors = {r["stops_ahead"]: (r["predictions"], r["mean_abs_error_s"]) for r in found}
    # One stop ahead: 100 for 120 twice, 50 for 60 from the middle.  Two ahead: 200 for 240, 150 for 180.
    assert errors == {1: (3, pytest.approx(50 / 3, abs=0.01)), 2: (2, pytest.approx(35, abs=0.01))}


def test_prediction_starts_from_the_latest_ping_of_the_present_run(spark):
    # The vehicle drove the whole trip an hour ago and is half-way to the second stop again.
    fact, reached = tables(
        spark, [("v", s, at(13, s)) for s in range(1, 5)] + [("v", 1.5, at(13, 50))], [*USUAL, *[("v", s, at(13, s)) for s in range(1, 5)]]
    )
    rows = eta.arrival_eta_prediction(fact, reached.where(F.col("arrival_timestamp") < at(13, 30)), *network(spark)).orderBy("stops_ahead").collect()
    # The usual times are the means of 100 and 60 seconds.
    assert [(r["stops_ahead"], r["stop_id"], round(r["eta_seconds"])) for r in rows] == [(1, 2, 40), (2, 3, 120), (3, 4, 200)]
    assert {r["as_of"].minute for r in rows} == {50}


def test_distances_to_the_stops_are_computed_once_for_a_ping(spark):
    fact, reached = tables(spark, [("v", 1.5, at(13, 1))], USUAL)
    pings = fact.withColumn("run_start", F.col("timestamp")).select(*eta.RUN, "timestamp", "latitude", "longitude")
    none = spark.createDataFrame([], "vehicle_id string, trip_id string, run_start timestamp, reached array<struct<at timestamp, stop_sequence bigint, stop_id bigint>>")
    found = eta.predictions(pings, none, reached, eta.patterns(*network(spark)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # One for the ping, and one each for the lengths of links in the pattern and in the table of links.
    assert plan.count("ATAN2(") == 3


def test_nothing_is_predicted_before_the_latest_ping(spark, sf0001):
    rows = models.arrival_eta_prediction(spark, sf0001).collect()
    assert rows and all(r["predicted_arrival"] >= r["as_of"] and r["stops_ahead"] > 0 for r in rows)
    assert len({(r["vehicle_id"], r["stop_id"]) for r in rows}) == len(rows)


def test_other_days_predict_better_than_a_fixed_speed(spark, sf001):
    rows = models.arrival_eta_backtest(spark, sf001)
    near = rows.where("stops_ahead = 1").agg((F.sum(F.expr("predictions * mean_abs_error_s")) / F.sum("predictions")).alias("e"), F.sum("predictions").alias("n")).first()
    assert near["n"] > 100 and near["e"] < 30
