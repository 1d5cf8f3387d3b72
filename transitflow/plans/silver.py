"""Silver facts and their diagnostics, computed from the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import pings as P
from transitflow.plans.workspace import stored
from transitflow.sources.tables import read_table


def positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicle_positions")


def visits(spark: SparkSession, root: str) -> DataFrame:
    return N.trip_stop_visits(read_table(spark, root, "stop_times"), read_table(spark, root, "stops"))


def ping_dedup(spark: SparkSession, root: str) -> DataFrame:
    return P.ping_dedup(positions(spark, root))


def fact_vehicle_speed(spark: SparkSession, root: str) -> DataFrame:
    return P.fact_vehicle_speed(P.ping_dedup(positions(spark, root)))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return P.calendar_features(positions(spark, root))


def operating_hours_filter(spark: SparkSession, root: str) -> DataFrame:
    return P.operating_hours_filter(positions(spark, root), start=6, end=1)


def speed_validation(spark: SparkSession, root: str) -> DataFrame:
    return P.speed_validation(fact_vehicle_speed(spark, root), min_speed=0, max_speed=120)


def position_change_filter(spark: SparkSession, root: str) -> DataFrame:
    return P.position_change_filter(fact_vehicle_speed(spark, root))


def labeled_pings(spark: SparkSession, root: str) -> DataFrame:
    return P.ping_validation_labels(positions(spark, root), read_table(spark, root, "trips"))


def ping_validation(spark: SparkSession, root: str) -> DataFrame:
    return labeled_pings(spark, root).where(F.col("reason").isNotNull())


def vehicle_latest_position(spark: SparkSession, root: str) -> DataFrame:
    return P.vehicle_latest_position(positions(spark, root))


def vehicle_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return P.vehicle_reporting_gaps(positions(spark, root), min_gap_seconds=300)


def late_ping_report(spark: SparkSession, root: str) -> DataFrame:
    return P.late_ping_report(positions(spark, root))


def duplicate_ping_report(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_ping_report(positions(spark, root))


def stop_pattern_dedup(spark: SparkSession, root: str) -> DataFrame:
    return N.stop_pattern_dedup(read_table(spark, root, "stop_times"))


def trip_stop_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_stop_candidates(fact_vehicle_speed(spark, root), visits(spark, root))


def hits(spark: SparkSession, root: str) -> DataFrame:
    """Geofence hits of the distinct pings, each counted once.

    The geofence runs on every active feed row and the hits, a few per cent
    of the rows, are deduplicated by their ping's seven fields and stop, so
    the full feed is never shuffled for the dedup.
    """
    active = P.active_pings(positions(spark, root)).withColumn("_ping_time", F.col("timestamp"))
    fact = P.fact_vehicle_speed(active, keep=("_ping_time",))
    raw = A.geofence_hits(fact, visits(spark, root), keep=("latitude", "longitude", "speed", "_ping_time"))
    # Every hit column follows from the ping's seven fields and the stop, so a
    # distinct over all of them is that dedup, as a plain hash aggregate.
    return raw.distinct().drop("latitude", "longitude", "speed", "_ping_time")


def arrival_hits(spark: SparkSession, root: str) -> DataFrame:
    """Geofence hits of every active feed row: repeats give identical hits, which never arrive."""
    return A.geofence_hits(P.fact_vehicle_speed(P.active_pings(positions(spark, root))), visits(spark, root))


def geofence_hits(spark: SparkSession, root: str) -> DataFrame:
    return hits(spark, root).drop("stop_name")


def fact_stop_arrival(spark: SparkSession, root: str) -> DataFrame:
    return A.fact_stop_arrival(arrival_hits(spark, root))


def trip_sequence(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_sequence(fact_stop_arrival(spark, root)).select(
        "vehicle_id", "route_id", "stop_id", "date_key", "arrival_timestamp", "trip_sequence"
    )


def stop_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return A.stop_dwell_times(hits(spark, root))


def stop_dwell_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.stop_dwell_summary(A.stop_dwell_times(hits(spark, root)))


def segment_travel_times(spark: SparkSession, root: str) -> DataFrame:
    return A.segment_travel_times(fact_stop_arrival(spark, root))


def headway_regularity(spark: SparkSession, root: str) -> DataFrame:
    return A.headway_regularity(fact_stop_arrival(spark, root))


def off_route_pings(spark: SparkSession, root: str) -> DataFrame:
    from transitflow.operators.reports import off_route_pings as off_route

    return off_route(fact_vehicle_speed(spark, root), visits(spark, root), max_m=1000.0)


def facts(spark: SparkSession, root: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(speed fact, arrival fact) for reports that need both.

    With ``materialize`` both are stored first, so that reports which use them
    more than once neither repeat the dedup nor the geofence join.
    """
    fact = fact_vehicle_speed(spark, root)
    if materialize:
        fact = stored(fact, "speed-fact")
    arr = A.fact_stop_arrival(A.geofence_hits(fact, visits(spark, root)))
    return fact, stored(arr, "arrivals") if materialize else arr
