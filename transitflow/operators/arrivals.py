"""Stop arrivals detected from pings by geofence and debounce.

The spatial join is blocked by trip: a ping is compared only with the stops of
its own trip pattern, a small dimension that is broadcast.  For geofence hits
the join key also carries a latitude cell no narrower than the radius, with
each stop placed in its own and both neighbouring cells, so a ping meets only
the stops of its trip that lie in its latitude band.  The band is exact: no
stop within the radius can be outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.functions import timefmt as tf
from transitflow.operators.network import broadcast_if_small
from transitflow.operators.ordered import day_bucket, hour_bucket, previous_values, running_count, running_max

GEOFENCE_RADIUS_M = 20.0
DEBOUNCE_GAP_MINUTES = 25

ARRIVAL_COLUMNS = [
    "vehicle_id", "route_id", "trip_id", "stop_id", "stop_name", "stop_sequence",
    "arrival_timestamp", "hour", "date_key", "distance_m", "prev_arrival",
]

# Order of hits of one vehicle at one stop: time, then nearer, then trip and route.
HIT_ORDER = ["timestamp", "distance_m", "trip_id", "route_id"]


def trip_stop_candidates(fact: DataFrame, visits: DataFrame) -> DataFrame:
    """Every ping paired with every stop of its trip pattern, with distances.

    ``visits`` is ``network.trip_stop_visits``: deduplicated visits of known stops.
    """
    v = broadcast_if_small(visits.select("trip_id", "stop_id", "stop_sequence", "stop_lat", "stop_lon"))
    a = geo.haversine_a(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon"))
    return (
        fact.select("vehicle_id", "trip_id", "timestamp", "latitude", "longitude")
        .join(v, "trip_id")
        .withColumn("_a", a)
        .select(
            "vehicle_id", "trip_id", "timestamp", "stop_id", "stop_sequence",
            geo.distance_m_from_a(F.col("_a")).alias("distance_m"),
            geo.distance_km_from_a(F.col("_a")).alias("distance_km"),
        )
    )


def geofence_hits(fact: DataFrame, visits: DataFrame, radius_m: float = GEOFENCE_RADIUS_M,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Pings strictly within ``radius_m`` of a stop of their trip, with a timestamp.

    Every stop in range is a hit, not only the nearest.  Output also carries
    ``stop_name`` for the arrival fact, and the fact columns named in ``keep``.
    """
    band = geo.latitude_band_degrees(radius_m)
    cell = geo.latitude_cell(F.col("stop_lat"), band)
    stops_by_cell = visits.select(
        "trip_id", "stop_id", "stop_sequence", "stop_name", "stop_lat", "stop_lon",
        F.explode(F.array(cell - 1, cell, cell + 1)).alias("_cell"),
    ).where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    pings = fact.where(
        F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "vehicle_id", "route_id", "trip_id", "latitude", "longitude", "timestamp", *keep,
        geo.latitude_cell(F.col("latitude"), band).alias("_cell"),
    )
    d = geo.distance_m(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon"))
    return (
        pings.join(broadcast_if_small(stops_by_cell), ["trip_id", "_cell"])
        .withColumn("distance_m", d)
        .where(F.col("distance_m") < F.lit(radius_m))
        .select("vehicle_id", "route_id", "trip_id", "stop_id", "stop_name", "stop_sequence", "timestamp", "distance_m",
                *keep)
    )


def _with_previous_hit(hits: DataFrame) -> DataFrame:
    return previous_values(
        hits, keys=["vehicle_id", "stop_id"], order=HIT_ORDER, cols=["timestamp"], bucket=day_bucket("timestamp")
    )


def is_arrival(gap_minutes: int = DEBOUNCE_GAP_MINUTES):
    """Whether a hit comes strictly more than ``gap_minutes`` after the one before it, or has none before it."""
    return F.col("prev_timestamp").isNull() | (
        F.col("timestamp") > F.col("prev_timestamp") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    )


def fact_stop_arrival(
    hits: DataFrame,
    gap_minutes: int = DEBOUNCE_GAP_MINUTES,
    offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES,
) -> DataFrame:
    """Debounced arrivals: a hit strictly more than ``gap_minutes`` after the previous hit.

    The previous hit is per vehicle and stop, across routes and trips, kept or
    not, so a parked vehicle arrives once.
    """
    prev = _with_previous_hit(hits)
    return prev.where(is_arrival(gap_minutes)).select(
        "vehicle_id", "route_id", "trip_id", "stop_id", "stop_name", "stop_sequence",
        F.col("timestamp").alias("arrival_timestamp"),
        tf.local_hour("timestamp", offset_minutes).alias("hour"),
        tf.local_date("timestamp", offset_minutes).alias("date_key"),
        "distance_m",
        F.col("prev_timestamp").alias("prev_arrival"),
    )


def trip_sequence(arrivals: DataFrame) -> DataFrame:
    """Number each date's arrivals per route and stop by time (ties: vehicle_id).

    A busy stop-day is split by hour and stitched with carried counts.
    """
    return running_count(
        arrivals,
        keys=["route_id", "stop_id", "date_key"],
        order=["arrival_timestamp", "vehicle_id"],
        bucket=hour_bucket("arrival_timestamp"),
        name="trip_sequence",
    )


def stop_dwell_times(hits: DataFrame, gap_minutes: int = DEBOUNCE_GAP_MINUTES) -> DataFrame:
    """Each visit opened by an arrival: its last hit, hit count and dwell in whole seconds."""
    prev = (
        _with_previous_hit(hits)
        .withColumn("_arrival", is_arrival(gap_minutes))
        .withColumn("_follower", ~F.col("_arrival"))
    )
    # Identical hits tie in HIT_ORDER; the arrival among them sorts first.
    tagged = running_max(
        prev,
        keys=["vehicle_id", "stop_id"],
        order=[*HIT_ORDER, "_follower"],
        value=F.when(F.col("_arrival"), F.col("timestamp")),
        bucket=day_bucket("timestamp"),
        name="visit_start",
    )
    visits = tagged.groupBy("vehicle_id", "stop_id", "visit_start").agg(
        F.max("timestamp").alias("last_hit"),
        F.count(F.lit(1)).alias("hits"),
        F.max_by("route_id", F.col("_arrival").cast("int")).alias("route_id"),
    )
    return visits.select(
        "vehicle_id", "stop_id", "route_id",
        F.col("visit_start").alias("arrival_timestamp"), "last_hit", "hits",
        F.floor(tf.seconds_between("last_hit", "visit_start")).cast("long").alias("dwell_seconds"),
    )


SEGMENT_MAX_MINUTES = 30


def segments(arrivals: DataFrame, max_minutes: int = SEGMENT_MAX_MINUTES) -> DataFrame:
    """Consecutive arrivals of a vehicle on one trip at successive stop sequences."""
    prev = previous_values(
        arrivals,
        keys=["vehicle_id"],
        order=["arrival_timestamp", "stop_sequence", "stop_id"],
        cols=["arrival_timestamp", "stop_sequence", "stop_id", "trip_id", "route_id"],
        bucket=day_bucket("arrival_timestamp"),
    )
    secs = tf.seconds_between("arrival_timestamp", "prev_arrival_timestamp")
    return prev.where(
        (F.col("prev_trip_id") == F.col("trip_id"))
        & (F.col("stop_sequence") == F.col("prev_stop_sequence") + 1)
        & (secs <= max_minutes * 60)
    ).select(
        "vehicle_id", "trip_id",
        F.col("prev_route_id").alias("route_id"),
        F.col("prev_stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        F.col("prev_arrival_timestamp").alias("depart_timestamp"),
        secs.alias("seconds"),
    )


def segment_travel_times(arrivals: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES) -> DataFrame:
    """Mean, min and max stop-to-stop seconds per pair, day type and local hour."""
    seg = segments(arrivals)
    d = tf.local_date("depart_timestamp", offset_minutes)
    return (
        seg.select(
            "trip_id", "from_stop_id", "to_stop_id", "seconds",
            tf.is_weekend(d).alias("is_weekend"),
            tf.local_hour("depart_timestamp", offset_minutes).alias("hour"),
        )
        .groupBy("trip_id", "from_stop_id", "to_stop_id", "is_weekend", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("seconds").alias("mean_seconds"),
            F.min("seconds").cast("long").alias("min_seconds"),
            F.max("seconds").cast("long").alias("max_seconds"),
        )
    )


def headway_regularity(arrivals: DataFrame, bunched_minutes: float = 2.0) -> DataFrame:
    """Spread of gaps between consecutive arrivals per route, stop and date."""
    prev = previous_values(
        arrivals,
        keys=["route_id", "stop_id", "date_key"],
        order=["arrival_timestamp", "vehicle_id"],
        cols=["arrival_timestamp", "vehicle_id"],
        bucket=hour_bucket("arrival_timestamp"),
    )
    gaps = prev.where(F.col("prev_arrival_timestamp").isNotNull()).select(
        "route_id", "stop_id", "date_key",
        (tf.seconds_between("arrival_timestamp", "prev_arrival_timestamp") / 60.0).alias("h"),
        (F.col("vehicle_id") != F.col("prev_vehicle_id")).alias("other_vehicle"),
    )
    return gaps.groupBy("route_id", "stop_id", "date_key").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("h").alias("mean_minutes"),
        F.max("h").alias("max_minutes"),
        F.stddev_samp("h").alias("stddev_minutes"),
        F.count(F.when((F.col("h") < bunched_minutes) & F.col("other_vehicle"), 1)).alias("bunched"),
    )



def stop_dwell_summary(dwells: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES,
                       accuracy: int = 10000) -> DataFrame:
    """Typical dwell per stop and local hour: visits, mean, approximate median and 90th percentile seconds.

    ``dwells`` is ``stop_dwell_times`` output; the percentiles come from
    Spark's mergeable quantile sketch, so a busy stop costs one sketch per task.
    """
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9], accuracy)
    return dwells.groupBy("stop_id", tf.local_hour("arrival_timestamp", offset_minutes).alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("dwell_seconds").alias("mean_seconds"),
        q.alias("_q"),
        F.max("dwell_seconds").alias("max_seconds"),
    ).select("stop_id", "hour", "visits", "mean_seconds",
             F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"), "max_seconds")
