"""Gold reports and serving queries, computed from the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import reports as R
from transitflow.operators import serving as S
from transitflow.plans import silver
from transitflow.sources.tables import read_table

# Parameters of the serving queries when run as stored reports.
DEFAULT_ROUTE = 22
DEFAULT_DATE_FROM = "2026-02-09"
DEFAULT_DATE_TO = "2026-02-15"


def agg_speed_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.agg_speed_hourly(silver.fact_vehicle_speed(spark, root))


def speed_range_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.speed_range_hourly(silver.fact_vehicle_speed(spark, root))


def agg_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.agg_arrivals_daily(silver.fact_stop_arrival(spark, root))


def headway_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.headway_daily(silver.fact_stop_arrival(spark, root))


def approx_vehicles_serving_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_vehicles_serving_daily(silver.fact_stop_arrival(spark, root))


def approx_distinct_vehicles_route(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_vehicles_route(silver.fact_vehicle_speed(spark, root))


def approx_speed_quantiles_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_speed_quantiles_hourly(silver.fact_vehicle_speed(spark, root))


def _numbered_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_sequence(silver.fact_stop_arrival(spark, root))


def inferred_schedule(spark: SparkSession, root: str) -> DataFrame:
    return R.inferred_schedule(_numbered_arrivals(spark, root), read_table(spark, root, "stops"))


def schedule_deviation(spark: SparkSession, root: str) -> DataFrame:
    return R.schedule_deviation(_numbered_arrivals(spark, root), read_table(spark, root, "stops"))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root)
    return R.data_quality_summary(fact, arr)


def fleet_activity_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.fleet_activity_hourly(silver.fact_vehicle_speed(spark, root))


def route_daily_service(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root)
    return R.route_daily_service(fact, arr)


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root, materialize=True)
    return R.vehicle_daily_summary(fact, arr)


def hourly_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root)
    return R.hourly_arrival_profile(arr, fact)


def speed_profile_by_daytype(spark: SparkSession, root: str) -> DataFrame:
    return R.speed_profile_by_daytype(silver.fact_vehicle_speed(spark, root))


def speed_grid_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return R.speed_grid_heatmap(silver.fact_vehicle_speed(spark, root))


def stop_busiest_topk(spark: SparkSession, root: str) -> DataFrame:
    return R.stop_busiest_topk(silver.fact_stop_arrival(spark, root), read_table(spark, root, "stops"), k=10)


def stops_without_arrivals(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root)
    stops = read_table(spark, root, "stops")
    return R.stops_without_arrivals(fact, N.stop_pattern_dedup(read_table(spark, root, "stop_times")), stops, arr)


def route_trend_report(spark: SparkSession, root: str, period: str = "week") -> DataFrame:
    fact, arr = silver.facts(spark, root)
    return R.route_trend_report(fact, arr, period)


def trip_runs(spark: SparkSession, root: str) -> DataFrame:
    fact, arr = silver.facts(spark, root, materialize=True)
    visits = N.stop_pattern_dedup(read_table(spark, root, "stop_times"))
    return R.trip_runs(fact, arr, visits, read_table(spark, root, "stops"))


def route_timetable(spark: SparkSession, root: str) -> DataFrame:
    return S.route_timetable(inferred_schedule(spark, root), route_id=DEFAULT_ROUTE, is_weekend=False)


def route_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return S.route_arrivals(headway_daily(spark, root), DEFAULT_ROUTE, DEFAULT_DATE_FROM, DEFAULT_DATE_TO)


def route_speed(spark: SparkSession, root: str) -> DataFrame:
    return S.route_speed(speed_range_hourly(spark, root), DEFAULT_ROUTE, DEFAULT_DATE_FROM, DEFAULT_DATE_TO)


def stop_timetable(spark: SparkSession, root: str) -> DataFrame:
    arr = silver.fact_stop_arrival(spark, root)
    schedule = R.inferred_schedule(A.trip_sequence(arr), read_table(spark, root, "stops"))
    return S.stop_timetable(schedule, S.busiest_stop(arr))
