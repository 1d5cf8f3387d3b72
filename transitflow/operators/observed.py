"""Trips as they really ran, put together from stop arrivals.

The feed's trips are patterns without times.  Here each drive of a vehicle along
a pattern becomes a trip of its own with the times at which it reached its stops,
which is what trip planners and accessibility studies need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.functions import timefmt as tf
from transitflow.operators.arrivals import DEBOUNCE_GAP_MINUTES, geofence_hits, is_arrival, segments
from transitflow.operators.network import broadcast_if_small, stop_pattern_dedup
from transitflow.operators.ordered import day_bucket, hour_bucket, previous_values, running_max

TRIP_KEY = ["vehicle_id", "trip_id", "trip_start"]
CALL_ORDER = ["arrival_timestamp", "stop_sequence", "stop_id"]
LONGEST_STOP_GAP_MINUTES = 30
SERVICE_START_HOUR, SERVICE_HOURS = 6, 19  # 06:00 to 01:00 of the next day


def is_placed(lat: str, lon: str) -> Column:
    """Whether a position is there and not the (0, 0) of a device without a fix."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~((F.col(lat) == 0) & (F.col(lon) == 0))


def observed_trips(arrivals: DataFrame, max_minutes: int = LONGEST_STOP_GAP_MINUTES) -> DataFrame:
    """Arrivals that belong to a drive along a pattern, with the drive's first arrival as ``trip_start``.

    Of a vehicle's arrivals in order of time, a drive is as many in a row as
    have the same trip, rising stop sequences and at most ``max_minutes`` from
    one to the next.  An arrival that stands alone is no drive and left out.
    """
    drives = _drives(arrivals.select("vehicle_id", "route_id", "trip_id", *CALL_ORDER), ["vehicle_id"], max_minutes)
    return drives.where(F.col("_calls") > 1).select(
        "vehicle_id", "route_id", "trip_id", F.col("_first.arrival_timestamp").alias("trip_start"), "stop_id", "stop_sequence", "arrival_timestamp"
    )


def _drives(rows: DataFrame, keys: list[str], max_minutes: int) -> DataFrame:
    """Arrivals with the first one of their drive (``_first``) and how many it has (``_calls``), in order per ``keys``."""
    linked = previous_values(rows, keys, CALL_ORDER, ["trip_id", "stop_sequence", "arrival_timestamp"], day_bucket("arrival_timestamp"))
    goes_on = (
        (F.col("trip_id") == F.col("prev_trip_id"))
        & (F.col("stop_sequence") > F.col("prev_stop_sequence"))
        & (tf.seconds_between("arrival_timestamp", "prev_arrival_timestamp") <= max_minutes * 60)
    )
    first = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(*CALL_ORDER))
    drives = running_max(linked, keys, CALL_ORDER, first, day_bucket("arrival_timestamp"), "_first")
    return drives.withColumn("_calls", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_first")))


def service_date(trip_start: Column | str) -> Column:
    """The day a trip belongs to: that of its start, or the one before if it starts in the hour after midnight."""
    return F.date_sub(tf.local_date(trip_start), F.when(tf.local_hour(trip_start) == 0, 1).otherwise(0))


def clock_from(day: Column | str, instant: Column | str) -> Column:
    """Local time as HH:MM:SS, counted from midnight of ``day`` and so past 24:00 on the next one."""
    seconds = F.floor(tf.local_micros(instant) / F.lit(1_000_000)) - F.unix_date(day) * F.lit(86_400)
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return F.concat_ws(":", *[F.when(p < 10, F.concat(F.lit("0"), p.cast("string"))).otherwise(p.cast("string")) for p in parts])


def observed_timetable(arrivals: DataFrame) -> DataFrame:
    """Each observed trip's stops with its service date and clock times, as a published timetable has them."""
    trips = observed_trips(arrivals).withColumn("service_date", service_date("trip_start"))
    return trips.withColumn("arrival_time", clock_from("service_date", "arrival_timestamp"))


def service_window(day: dt.date, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a day's service and the first one after it."""
    start = dt.datetime(day.year, day.month, day.day, SERVICE_START_HOUR, tzinfo=dt.timezone(dt.timedelta(minutes=offset_minutes)))
    return start, start + dt.timedelta(hours=SERVICE_HOURS)


def stop_reach_times(trips: DataFrame, origin: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The earliest instant at which each stop can be reached by someone who waits at ``origin`` from ``start``.

    ``trips`` is :func:`observed_trips` and ``origin`` one row with a stop_id.
    At a stop any trip that arrives when they are there, or later, can be
    boarded, also one that arrives at the very instant they do.

    Every stop has a label, its earliest time so far.  A round takes the stops
    whose label fell, finds for each trip the first of them where it can still
    be caught, and offers its later stops their times.  Only stops that get a
    better one go into the next round, and there are as many rounds as the
    longest useful chain of trips.  Trips are read from a stored copy each time,
    so a lost executor costs no more than one round.
    """
    low, high = F.lit(start), F.lit(end)
    in_service = trips.where((F.col("arrival_timestamp") >= low) & (F.col("arrival_timestamp") < high))
    calls = in_service.select(*TRIP_KEY, "stop_id", "stop_sequence", F.col("arrival_timestamp").alias("at")).checkpoint(eager=True)
    labels = origin.select("stop_id", low.cast("timestamp").alias("reached_at")).checkpoint(eager=True)
    improved = labels
    while improved.limit(1).count():
        caught = calls.join(improved, "stop_id").where(F.col("at") >= F.col("reached_at"))
        boarded = caught.groupBy(*TRIP_KEY).agg(F.min("stop_sequence").alias("boarded"))
        offers = calls.join(boarded, TRIP_KEY).where(F.col("stop_sequence") > F.col("boarded")).groupBy("stop_id").agg(F.min("at").alias("offer"))
        better = offers.join(labels, "stop_id", "left").where(F.col("reached_at").isNull() | (F.col("offer") < F.col("reached_at")))
        improved = better.select("stop_id", F.col("offer").alias("reached_at")).checkpoint(eager=True)
        labels = labels.union(improved).groupBy("stop_id").agg(F.min("reached_at").alias("reached_at")).checkpoint(eager=True)
    minutes = (F.unix_micros("reached_at") - F.unix_micros(low.cast("timestamp"))) / F.lit(60_000_000.0)
    return labels.select("stop_id", "reached_at", minutes.alias("minutes"))


def _near_hits(candidates: DataFrame, hits: DataFrame, minutes: int) -> DataFrame:
    """The candidates that have a hit of their vehicle at their stop at most ``minutes`` before or after.

    Time is cut into slots of that length.  A hit in the same slot is near, and
    of the slots beside it only the last or first hit can matter, so a slot
    keeps two instants however many hits it has.
    """
    slot = F.floor(F.unix_micros("timestamp") / (minutes * 60_000_000))
    slots = hits.groupBy("vehicle_id", "stop_id", slot.alias("slot")).agg(
        F.unix_micros(F.min("timestamp")).alias("first"), F.unix_micros(F.max("timestamp")).alias("last")
    )
    around = candidates.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    at, reach = F.unix_micros("timestamp"), minutes * 60_000_000
    near = (F.abs(F.col("first") - at) <= reach) | (F.abs(F.col("last") - at) <= reach)
    return around.join(slots, ["vehicle_id", "stop_id", "slot"]).where(near).select("vehicle_id", "trip_id", "stop_id", "timestamp").distinct()


def lost_arrival_recovery(positions: DataFrame, trips: DataFrame, visits: DataFrame, hits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stop arrivals of vehicles that reported their route but no trip, or one that doesn't exist.

    Such pings are tried on every pattern of the route.  Arrivals found so are
    believed if they don't repeat a visit that the vehicle reported properly,
    and fit into a drive along the pattern with at least two more arrivals,
    found or reported.  ``hits`` and ``arrivals`` are the reported ones, and
    ``visits`` is ``network.trip_stop_visits``.
    """
    known = broadcast_if_small(trips.select("trip_id", F.col("route_id").alias("_of_route")))
    routed = positions.where(F.col("route_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lost = routed.join(known.select("trip_id"), "trip_id", "left_anti").select(
        F.col("id").alias("vehicle_id"), F.col("route_id").alias("_of_route"), "latitude", "longitude", tf.parse_instant("timestamp").alias("timestamp")
    )
    tried = lost.distinct().join(known, "_of_route").withColumnRenamed("_of_route", "route_id")
    found = geofence_hits(tried, visits)
    found = previous_values(found, ["vehicle_id", "trip_id", "stop_id"], ["timestamp", "distance_m"], ["timestamp"], day_bucket("timestamp"))
    candidates = found.where(is_arrival()).select("vehicle_id", "route_id", "trip_id", "stop_id", "stop_sequence", "timestamp")
    seen = _near_hits(candidates, hits, DEBOUNCE_GAP_MINUTES)
    fresh = candidates.join(seen, ["vehicle_id", "trip_id", "stop_id", "timestamp"], "left_anti").withColumnRenamed("timestamp", "arrival_timestamp")
    both = fresh.withColumn("_found", F.lit(True)).unionByName(arrivals.select(*fresh.columns).withColumn("_found", F.lit(False)))
    drives = _drives(both, ["vehicle_id", "trip_id"], LONGEST_STOP_GAP_MINUTES)
    return drives.where(F.col("_found") & (F.col("_calls") >= 3)).select(
        "vehicle_id", "route_id", "trip_id", "stop_id", "stop_sequence", "arrival_timestamp"
    )


def trip_shapes(fact: DataFrame, arrivals: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The path that each trip pattern drives, as up to ten points between neighbouring stops.

    Pings between a vehicle's arrivals at two neighbouring stops are sorted into
    tenths of the way by their distances to both, and each tenth's point is the
    median position.  A segment is at most half an hour long, so it meets its
    pings by vehicle, trip and the one or two hours it touches.
    """
    places = broadcast_if_small(stops.where(is_placed("stop_lat", "stop_lon")).select("stop_id", "stop_lat", "stop_lon"))
    end = F.timestamp_micros(F.unix_micros("depart_timestamp") + (F.col("seconds") * 1_000_000).cast("long"))
    ways = segments(arrivals).select("vehicle_id", "trip_id", "from_stop_id", "to_stop_id", "depart_timestamp", end.alias("end"))
    ways = ways.join(places.toDF("from_stop_id", "a_lat", "a_lon"), "from_stop_id").join(places.toDF("to_stop_id", "b_lat", "b_lon"), "to_stop_id")
    ways = ways.withColumn("_hour", F.explode(F.sequence(hour_bucket("depart_timestamp"), hour_bucket("end"))))
    pings = fact.where(F.col("timestamp").isNotNull() & is_placed("latitude", "longitude")).withColumn("_hour", hour_bucket("timestamp"))
    driven = ways.join(pings.select("vehicle_id", "trip_id", "_hour", "timestamp", "latitude", "longitude"), ["vehicle_id", "trip_id", "_hour"])
    driven = driven.where(F.col("timestamp").between(F.col("depart_timestamp"), F.col("end")))
    lat, lon = F.col("latitude"), F.col("longitude")
    done = geo.distance_m(F.col("a_lat"), F.col("a_lon"), lat, lon)
    whole = done + geo.distance_m(lat, lon, F.col("b_lat"), F.col("b_lon"))
    tenth = F.least(F.floor(F.when(whole > 0, 10 * (done / whole)).otherwise(0.0)), F.lit(9)).cast("int")
    points = driven.groupBy("trip_id", "from_stop_id", "to_stop_id", tenth.alias("tenth")).agg(
        F.median("latitude").alias("shape_pt_lat"), F.median("longitude").alias("shape_pt_lon"), F.count(F.lit(1)).alias("pings")
    )
    order = stop_pattern_dedup(stop_times).toDF("trip_id", "from_stop_id", "_sequence")
    along = Window.partitionBy("trip_id").orderBy("_sequence", "from_stop_id", "to_stop_id", "tenth")  # a pattern's few hundred points
    return points.join(order, ["trip_id", "from_stop_id"]).select(
        "trip_id", "from_stop_id", "to_stop_id", "tenth", F.row_number().over(along).alias("shape_pt_sequence"), "shape_pt_lat", "shape_pt_lon", "pings"
    )
