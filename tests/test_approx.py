"""Approximate aggregates stay within their stated error of exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F
from transitflow.plans import gold, silver


def test_speed_quantiles_within_rank_tolerance(spark, sf001):
    q = {(r["route_id"], r["date_key"], r["hour"]): r for r in gold.approx_speed_quantiles_hourly(spark, sf001).collect()}
    rows = silver.fact_vehicle_speed(spark, sf001).where(
        F.col("speed").isNotNull() & F.col("route_id").isNotNull() & F.col("date_key").isNotNull()
        & F.col("hour").isNotNull()
    ).groupBy("route_id", "date_key", "hour").agg(F.sort_array(F.collect_list("speed")).alias("s")).collect()
    assert len(rows) == len(q)
    for r in rows:
        s, got = r["s"], q[(r["route_id"], r["date_key"], r["hour"])]
        n = len(s)
        assert got["readings"] == n
        for prob, value in ((0.5, got["p50"]), (0.9, got["p90"])):
            target = math.ceil(prob * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
