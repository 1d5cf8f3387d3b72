"""Observed service written as the text tables of a GTFS feed.

Each table is a folder of comma-separated parts, every one with the header line,
since a city's stop times over years don't fit through one writer.  Small tables
have a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = ("agency", "routes", "stops", "trips", "stop_times", "calendar_dates")
BUS = 3
RUNS_ON_DATE = 1  # calendar_dates: service added for the date


def _first_of_each(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key, should a snapshot repeat it."""
    row = F.min(F.struct(*[c for c in columns if c != key])).alias("r")
    return table.groupBy(key).agg(row).select(key, "r.*")


def _digits(day: Column | str) -> Column:
    return F.date_format(day, "yyyyMMdd")


def gtfs_tables(timetable: DataFrame, stops: DataFrame, trips: DataFrame, routes: DataFrame, agency: DataFrame) -> dict[str, DataFrame]:
    """The six tables, by file name, for the trips of ``operators.observed.observed_timetable``.

    Every drive is a trip of its own, and every day a service.  Stops, routes
    and agencies are those that the trips lead to.  One that the network tables
    lack is written with its id as its name, so that no reference is open; a
    trip without a known route has route 0, and a route without an agency that
    of the lowest number.
    """
    name = F.concat_ws("-", "trip_id", "vehicle_id", F.unix_millis("trip_start").cast("string"))
    calls = timetable.withColumn("gtfs_trip_id", name)
    patterns = _first_of_each(trips, "trip_id", ["trip_id", "route_id", "direction_id", "trip_headsign"])
    runs = calls.groupBy("gtfs_trip_id", "trip_id", "service_date").agg(F.max("route_id").alias("reported_route"))
    runs = runs.join(patterns, "trip_id", "left").withColumn("route_id", F.coalesce("route_id", "reported_route", F.lit(0)))

    route_columns = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_color"]
    agency_columns = ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang"]
    lowest = F.broadcast(agency.agg(F.coalesce(F.min("agency_id"), F.lit(0)).alias("lowest")))  # one row
    served = runs.select("route_id").distinct().join(_first_of_each(routes, "route_id", route_columns), "route_id", "left")
    served = served.join(lowest).withColumn("agency_id", F.coalesce("agency_id", "lowest")).drop("lowest")
    agencies = served.select("agency_id").distinct().join(_first_of_each(agency, "agency_id", agency_columns), "agency_id", "left")
    called = calls.select("stop_id").distinct().join(_first_of_each(stops, "stop_id", ["stop_id", "stop_name", "stop_lat", "stop_lon"]), "stop_id", "left")

    def named(column: str, key: str) -> Column:
        text = F.trim(column)
        return F.when(F.length(text) > 0, text).otherwise(F.col(key).cast("string")).alias(column)

    return {
        "agency": agencies.select(
            "agency_id", named("agency_name", "agency_id"), F.coalesce("agency_url", F.lit("https://transport.example")).alias("agency_url"),
            F.coalesce("agency_timezone", F.lit("Etc/GMT-2")).alias("agency_timezone"), "agency_lang",
        ),
        "routes": served.select(
            "route_id", "agency_id", named("route_short_name", "route_id"), F.trim("route_long_name").alias("route_long_name"),
            F.coalesce("route_type", F.lit(BUS)).alias("route_type"), "route_color",
        ),
        "stops": called.select("stop_id", named("stop_name", "stop_id"), "stop_lat", "stop_lon"),
        "trips": runs.select("route_id", _digits("service_date").alias("service_id"), F.col("gtfs_trip_id").alias("trip_id"), "trip_headsign", "direction_id"),
        "stop_times": calls.select(
            F.col("gtfs_trip_id").alias("trip_id"), "arrival_time", F.col("arrival_time").alias("departure_time"), "stop_id", "stop_sequence"
        ),
        "calendar_dates": calls.select("service_date").distinct().select(
            _digits("service_date").alias("service_id"), _digits("service_date").alias("date"), F.lit(RUNS_ON_DATE).alias("exception_type")
        ),
    }


def write_gtfs(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<name>.txt``, replacing what is there."""
    for name, table in tables.items():
        parts = table if name in ("trips", "stop_times") else table.coalesce(1)
        parts.write.mode("overwrite").option("header", True).csv(f"{folder.rstrip('/')}/{name}.txt")


def read_gtfs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A written table, all columns as text."""
    return spark.read.option("header", True).csv(f"{folder.rstrip('/')}/{name}.txt")


def write_shapes(points: DataFrame, folder: str) -> None:
    """Write ``shapes.txt`` from ``operators.observed.trip_shapes``: one shape per trip pattern, named like it."""
    shapes = points.select(F.col("trip_id").alias("shape_id"), "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence")
    write_gtfs({"shapes": shapes}, folder)
