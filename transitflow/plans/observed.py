"""Service as it ran, computed from the stored tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import observed as O
from transitflow.operators import serving as S
from transitflow.plans import silver
from transitflow.plans.workspace import checkpoint_root, fresh_dir
from transitflow.sources import gtfs
from transitflow.sources.tables import read_table

REACH_DAY = dt.date(2026, 2, 13)


def observed_timetable_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write observed service as a GTFS feed to ``folder`` (a fresh one if not given); returns the trips' stop times.

    The feed's source publishes trip patterns without times, so planners can't
    use it as it is.
    """
    kept = fresh_dir(spark, "observed-timetable")
    O.observed_timetable(silver.fact_stop_arrival(spark, root)).write.parquet(kept)
    timetable = spark.read.parquet(kept)
    network = [read_table(spark, root, name) for name in ("stops", "trips", "routes", "agency")]
    gtfs.write_gtfs(gtfs.gtfs_tables(timetable, *network), folder or fresh_dir(spark, "gtfs"))
    return timetable.select("vehicle_id", "trip_id", "trip_start", "stop_id", "stop_sequence", "service_date", "arrival_time")


def stop_reach_times(spark: SparkSession, root: str, day: dt.date = REACH_DAY, origin: int | None = None) -> DataFrame:
    """How soon each stop could be reached on a day from ``origin``, by default its busiest stop."""
    checkpoint_root(spark)
    arrivals = silver.fact_stop_arrival(spark, root).checkpoint(eager=True)
    if origin is None:
        start_at = S.busiest_stop(arrivals.where(F.col("date_key") == F.lit(day)))
    else:
        start_at = spark.createDataFrame([(origin,)], "stop_id bigint")
    return O.stop_reach_times(O.observed_trips(arrivals), start_at.where(F.col("stop_id").isNotNull()), *O.service_window(day))


def lost_arrival_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals that the arrival fact lacks because their vehicles named no trip or an unknown one."""
    return O.lost_arrival_recovery(
        read_table(spark, root, "vehicle_positions"), read_table(spark, root, "trips"), silver.visits(spark, root), silver.arrival_hits(spark, root),
        silver.fact_stop_arrival(spark, root),
    )


def trip_shape_inference(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write each trip pattern's path as a GTFS shapes file to ``folder`` (a fresh one if not given); returns its points."""
    fact, arrivals = silver.facts(spark, root)
    kept = fresh_dir(spark, "trip-shapes")
    O.trip_shapes(fact, arrivals, read_table(spark, root, "stop_times"), read_table(spark, root, "stops")).write.parquet(kept)
    points = spark.read.parquet(kept)
    gtfs.write_shapes(points, folder or fresh_dir(spark, "gtfs-shapes"))
    return points
