"""Learned and statistical views over the silver facts.

All of them are grouped aggregates, joins against small dimensions, or
windows over short per-vehicle sequences, so they scale with the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.functions import timefmt as tf
from transitflow.operators import arrivals as A
from transitflow.operators import reports as R
from transitflow.operators.components import connected_components
from transitflow.operators.network import broadcast_if_small
from transitflow.operators.ordered import day_bucket, previous_values

# ---------------------------------------------------------------------------
# Stop-to-stop travel time against distance.


def segment_distances(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Observed segments with the straight-line distance between their two stops."""
    seg = A.segments(arrivals)
    s = broadcast_if_small(stops.select("stop_id", "stop_lat", "stop_lon"))
    fa = s.select(F.col("stop_id").alias("from_stop_id"), F.col("stop_lat").alias("a_lat"), F.col("stop_lon").alias("a_lon"))
    fb = s.select(F.col("stop_id").alias("to_stop_id"), F.col("stop_lat").alias("b_lat"), F.col("stop_lon").alias("b_lon"))
    d = geo.distance_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return seg.join(fa, "from_stop_id").join(fb, "to_stop_id").withColumn("distance_m", d)


def segment_time_regression(arrivals: DataFrame, stops: DataFrame, min_segments: int = 3) -> DataFrame:
    """Per route, least squares of segment seconds on stop distance: intercept, slope, R²."""
    seg = segment_distances(arrivals, stops).where(F.col("distance_m").isNotNull())
    fit = seg.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("seconds", "distance_m").alias("intercept_s"),
        F.regr_slope("seconds", "distance_m").alias("seconds_per_m"),
        F.regr_r2("seconds", "distance_m").alias("r2"),
        F.var_pop("distance_m").alias("_var"),
    )
    return fit.where((F.col("n") >= min_segments) & (F.col("_var") > 0)).drop("_var")


# ---------------------------------------------------------------------------
# Places where vehicles stand still.

DWELL_CELL_DEGREES = 0.0005
STOP_SEARCH_M = 300.0


def stationary_pings(fact: DataFrame) -> DataFrame:
    """Pings of a vehicle standing still: speed 0, or the same position as its previous ping."""
    placed = fact.where(
        F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    prev = previous_values(
        placed, keys=["vehicle_id"], order=["timestamp", "latitude", "longitude", "speed", "route_id", "trip_id"],
        cols=["latitude", "longitude"], bucket=day_bucket("timestamp"),
    )
    still = (F.col("speed") == 0) | (
        (F.col("latitude") == F.col("prev_latitude")) & (F.col("longitude") == F.col("prev_longitude"))
    )
    return prev.where(still)


def _cell(lat: Column, lon: Column) -> Column:
    """A grid cell as one number: its row in the upper half, its column in the lower."""
    return F.shiftleft(lat.cast("long"), 32) + lon.cast("long")


def _around(rows: DataFrame) -> DataFrame:
    """Each cell nine times, with the number of a cell next to it, or of itself, as ``near``."""
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    return rows.withColumn("_s", steps).withColumn("near", _cell(F.col("row") + F.col("_s.i"), F.col("col") + F.col("_s.j"))).drop("_s")


def dwell_places(still: DataFrame, min_pings: int, cell_degrees: float) -> DataFrame:
    """Places where vehicles stand, as connected areas of a grid: stationary pings with their ``place``.

    A cell is dense if it and the eight around it hold ``min_pings`` together,
    so that a place on a cell's border counts like one in its middle.  Dense
    cells that touch, also by a corner, are one place.  Pings of one vehicle,
    cell and date come as one row with their number ``n`` and the sums of their
    coordinates.
    """
    seen = still.groupBy(
        F.floor(F.col("latitude") / cell_degrees).alias("row"), F.floor(F.col("longitude") / cell_degrees).alias("col"),
        "vehicle_id", "date_key",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lon_sum"))
    seen = seen.withColumn("cell", _cell(F.col("row"), F.col("col"))).checkpoint(eager=True)
    cells = seen.groupBy("cell", "row", "col").agg(F.sum("n").alias("n"))
    crowd = _around(cells).groupBy(F.col("near").alias("cell")).agg(F.sum("n").alias("pings"))
    dense = cells.join(crowd.where(F.col("pings") >= min_pings), "cell").select("cell", "row", "col")
    touching = _around(dense).join(dense.select(F.col("cell").alias("near")), "near")
    places = connected_components(touching.select(F.col("cell").alias("a"), F.col("near").alias("b")))
    return seen.join(places.select(F.col("node").alias("cell"), F.col("component").alias("place")), "cell")


def dwell_location_clusters(fact: DataFrame, stops: DataFrame, min_pings: int = 20, min_vehicles: int = 2,
                            cell_degrees: float = DWELL_CELL_DEGREES, at_stop_m: float = 30.0,
                            near_stop_m: float = 150.0) -> DataFrame:
    """Places where vehicles repeatedly stand still, with the nearest known stop.

    ``status`` is ``at_stop`` (nearest stop within ``at_stop_m``),
    ``near_stop`` (within ``near_stop_m``: a stop drawn in the wrong place?)
    or ``no_stop`` (a missing stop, a depot or a terminus layover).
    """
    places = dwell_places(stationary_pings(fact), min_pings, cell_degrees).groupBy("place").agg(
        F.countDistinct("cell").alias("cells"),
        F.sum("n").alias("stationary_pings"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.countDistinct("date_key").alias("days"),
        (F.sum("lat_sum") / F.sum("n")).alias("centroid_lat"),
        (F.sum("lon_sum") / F.sum("n")).alias("centroid_lon"),
    ).where(F.col("vehicles") >= min_vehicles)
    placed = stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
                         & ~((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0)))
    lat_deg = geo.latitude_band_degrees(STOP_SEARCH_M)
    lon_deg = geo.longitude_band_degrees(STOP_SEARCH_M, geo.max_abs_latitude(placed, "stop_lat"))
    stop_cells = placed.select(
        "stop_id", "stop_lat", "stop_lon",
        F.explode(geo.neighbour_cells(F.col("stop_lat"), F.col("stop_lon"), lat_deg, lon_deg)).alias("_cell"),
    )
    probes = places.withColumn("_cell", geo.grid_cells(F.col("centroid_lat"), F.col("centroid_lon"), lat_deg, lon_deg))
    d = geo.distance_m(F.col("centroid_lat"), F.col("centroid_lon"), F.col("stop_lat"), F.col("stop_lon"))
    near = (
        probes.join(broadcast_if_small(stop_cells), "_cell")
        .withColumn("_d", d).where(F.col("_d") <= STOP_SEARCH_M)
        .groupBy("place").agg(F.min(F.struct("_d", "stop_id")).alias("n"))
    )
    nearest_m = F.col("n._d")
    status = F.when(nearest_m <= at_stop_m, "at_stop").when(nearest_m <= near_stop_m, "near_stop").otherwise("no_stop")
    return places.join(near, "place", "left").select(
        "centroid_lat", "centroid_lon", "cells", "stationary_pings", "vehicles", "days",
        F.col("n.stop_id").alias("nearest_stop_id"), nearest_m.alias("nearest_m"), status.alias("status"),
    )


# ---------------------------------------------------------------------------
# Speeds that depart from their usual pattern.


def speed_anomaly_detection(fact: DataFrame, z_threshold: float = 3.0, min_readings: int = 10,
                            min_days: int = 3, invalid_share: float = 0.2) -> DataFrame:
    """Route-hours whose mean speed departs from the same hour on other days, or whose readings are bad.

    The baseline for a route, day type and hour is the mean and standard
    deviation of that hour's daily means on the *other* days (leave one out,
    from summed moments, so no day is compared with itself).  ``flag`` is
    ``slow``/``fast`` for |z| >= ``z_threshold`` and ``invalid_readings``
    when more than ``invalid_share`` of the hour's speeds are NULL, negative
    or above 150 km/h (a faulty device or feed).
    """
    rows = fact.where(F.col("route_id").isNotNull() & F.col("date_key").isNotNull() & F.col("hour").isNotNull())
    valid = F.col("speed").isNotNull() & (F.col("speed") >= 0) & (F.col("speed") <= 150)
    hourly = rows.groupBy("route_id", "date_key", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(valid, F.col("speed"))).alias("mean_speed"),
        F.count(F.when(valid, 1)).alias("valid_readings"),
    ).withColumn("is_weekend", tf.is_weekend("date_key"))
    usable = hourly.where(F.col("valid_readings") >= min_readings)
    moments = usable.groupBy("route_id", "is_weekend", "hour").agg(
        F.count(F.lit(1)).alias("k"), F.sum("mean_speed").alias("s1"), F.sum(F.col("mean_speed") ** 2).alias("s2")
    )
    j = hourly.join(moments, ["route_id", "is_weekend", "hour"], "left")
    own = F.col("valid_readings") >= min_readings
    k = F.col("k") - F.when(own, 1).otherwise(0)
    s1 = F.col("s1") - F.when(own, F.col("mean_speed")).otherwise(0.0)
    s2 = F.col("s2") - F.when(own, F.col("mean_speed") ** 2).otherwise(0.0)
    base_mean = s1 / k
    base_var = (s2 - s1 * s1 / k) / (k - 1)
    base_std = F.sqrt(F.greatest(base_var, F.lit(0.0)))
    z = (F.col("mean_speed") - F.col("baseline_mean")) / F.col("baseline_std")
    bad_share = 1 - F.col("valid_readings") / F.col("readings")
    scored = j.select(
        "route_id", "date_key", "hour", "is_weekend", "readings", "mean_speed",
        F.when(k >= min_days, base_mean).alias("baseline_mean"),
        F.when(k >= min_days, base_std).alias("baseline_std"),
        bad_share.alias("invalid_share"), "valid_readings",
    ).withColumn("z_score", F.when((F.col("baseline_std") > 0) & own, z))
    flag = (
        F.when(F.col("invalid_share") > invalid_share, "invalid_readings")
        .when(F.col("z_score") <= -z_threshold, "slow")
        .when(F.col("z_score") >= z_threshold, "fast")
    )
    return scored.withColumn("flag", flag).where(F.col("flag").isNotNull()).drop("valid_readings")


# ---------------------------------------------------------------------------
# Days to leave out of the inferred timetable.


def schedule_outlier_days(arrivals: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES,
                          low_share: float = 0.5, high_share: float = 1.5, start_shift_minutes: int = 60) -> DataFrame:
    """Route-days whose service differs from the typical day of the same day type.

    A day is an outlier when its arrival count is below ``low_share`` or above
    ``high_share`` of the median for the route and day type (holiday service,
    a disruption, a polling outage), or when its first arrival is more than
    ``start_shift_minutes`` from the median first arrival (polling started
    late, which shifts every daily sequence number).
    """
    days = arrivals.groupBy("route_id", "date_key").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min(tf.local_minutes_of_day("arrival_timestamp", offset_minutes)).alias("first_minute"),
    ).withColumn("is_weekend", tf.is_weekend("date_key"))
    typical = days.groupBy("route_id", "is_weekend").agg(
        F.median("arrivals").alias("median_arrivals"), F.median("first_minute").alias("median_first_minute"),
        F.count(F.lit(1)).alias("days_seen"),
    )
    j = days.join(typical, ["route_id", "is_weekend"])
    reason = (
        F.when(F.col("arrivals") < low_share * F.col("median_arrivals"), "low_service")
        .when(F.col("arrivals") > high_share * F.col("median_arrivals"), "high_service")
        .when(F.abs(F.col("first_minute") - F.col("median_first_minute")) > start_shift_minutes, "late_start")
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull() & (F.col("days_seen") >= 3)).select(
        "route_id", "date_key", "is_weekend", "arrivals", "median_arrivals", "first_minute", "median_first_minute",
        "reason",
    )


def inferred_schedule_without_outliers(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """The inferred timetable after leaving out each route's outlier days."""
    outliers = schedule_outlier_days(arrivals).select("route_id", "date_key")
    kept = arrivals.join(outliers, ["route_id", "date_key"], "left_anti")
    return R.inferred_schedule(A.trip_sequence(kept), stops)
