"""Learned and statistical views computed from the stored tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import eta
from transitflow.operators import models as M
from transitflow.plans.silver import facts
from transitflow.plans.workspace import checkpoint_root
from transitflow.sources.tables import read_table


def segment_time_regression(spark: SparkSession, root: str) -> DataFrame:
    _, arrivals = facts(spark, root)
    return M.segment_time_regression(arrivals, read_table(spark, root, "stops"))


def arrival_eta_prediction(spark: SparkSession, root: str) -> DataFrame:
    fact, arrivals = facts(spark, root, materialize=True)
    return eta.arrival_eta_prediction(fact, arrivals, read_table(spark, root, "stop_times"), read_table(spark, root, "stops"))


BACKTEST_DATES = (dt.date(2026, 2, 14),)


def arrival_eta_backtest(spark: SparkSession, root: str, dates: tuple[dt.date, ...] = BACKTEST_DATES) -> DataFrame:
    fact, arrivals = facts(spark, root, materialize=True)
    return eta.arrival_eta_backtest(fact, arrivals, read_table(spark, root, "stop_times"), read_table(spark, root, "stops"), list(dates))


def dwell_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    fact, _ = facts(spark, root)
    return M.dwell_location_clusters(fact, read_table(spark, root, "stops"))


def speed_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    fact, _ = facts(spark, root)
    return M.speed_anomaly_detection(fact)


def schedule_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """The inferred timetable with each route's outlier days left out."""
    _, arrivals = facts(spark, root, materialize=True)
    return M.inferred_schedule_without_outliers(arrivals, read_table(spark, root, "stops"))
