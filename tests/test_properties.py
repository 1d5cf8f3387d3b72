"""Laws of the arrival pipeline and shapes of its physical plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F
from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import pings as P
from transitflow.operators import reports as R
from transitflow.sources.tables import read_table


def _visits(spark, root):
    return N.trip_stop_visits(read_table(spark, root, "stop_times"), read_table(spark, root, "stops"))


def _arrivals(spark, positions, root):
    return A.fact_stop_arrival(A.geofence_hits(P.fact_vehicle_speed(P.active_pings(positions)), _visits(spark, root)))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_counts_sum_to_the_arrival_fact(spark, sf001):
    arrivals = _arrivals(spark, read_table(spark, sf001, "vehicle_positions"), sf001)
    daily = R.agg_arrivals_daily(arrivals)
    assert daily.agg(F.sum("actual_arrivals")).first()[0] == arrivals.count()


def test_geofence_join_is_broadcast(spark, sf001):
    plan = _plan(_arrivals(spark, read_table(spark, sf001, "vehicle_positions"), sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dimension_beyond_its_bound_is_not_broadcast(spark):
    big = spark.range(0, 50).withColumnRenamed("id", "k")
    facts = spark.range(0, 1000).withColumn("k", F.col("id") % 50)
    with_hint = facts.join(N.broadcast_if_small(big, max_rows=100), "k")
    without = facts.join(N.broadcast_if_small(big, max_rows=10), "k")
    too_wide = facts.join(N.broadcast_if_small(big, max_bytes=100), "k")
    assert "BroadcastHashJoin" in _plan(with_hint)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(without) and "BroadcastHashJoin" not in _plan(too_wide)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert with_hint.count() == without.count() == 1000
