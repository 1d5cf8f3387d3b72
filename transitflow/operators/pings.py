"""Vehicle pings: deduplication, the speed fact, calendar fields and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions import timefmt as tf
from transitflow.operators.network import broadcast_if_small
from transitflow.operators.ordered import day_bucket, previous_values
from transitflow.sources.tables import VEHICLE_POSITION_COLUMNS

# The seven fields that identify a ping; everything else in a feed row is ignored.
PING_COLUMNS = ["id", "route_id", "trip_id", "latitude", "longitude", "speed", "timestamp"]

FACT_SPEED_COLUMNS = [
    "vehicle_id", "route_id", "trip_id", "latitude", "longitude", "speed", "timestamp", "hour", "date_key",
]


def ping_dedup(positions: DataFrame) -> DataFrame:
    """Active-trip pings, one row per distinct seven-field ping.

    NULLs compare equal and text compares exactly.  Repeats meet in the one
    shuffle, which keeps a vehicle's day together: neighbouring rows are alike
    and take less space, and no task holds a table of the pings that it reads,
    few of which are repeated there.
    """
    dated = active_pings(positions).withColumn("_day", F.substring("timestamp", 1, 10))
    return dated.repartition("id", "_day").distinct().drop("_day")


def active_pings(positions: DataFrame) -> DataFrame:
    """Feed rows on a trip, seven ping fields, repeats kept (no shuffle).

    Arrival detection can start from these instead of ``ping_dedup``: a
    repeated ping gives an identical geofence hit, and a hit identical to an
    earlier one is never an arrival, so the arrivals are the same while the
    full-data shuffle of the dedup is skipped.
    """
    return positions.where(F.col("trip_id").isNotNull()).select(*PING_COLUMNS)


def fact_vehicle_speed(pings: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver speed fact from distinct pings: instant, local hour and local date.

    Rows whose timestamp does not parse stay, with NULL time fields.
    ``keep`` names extra input columns to carry along unchanged.
    """
    instant = tf.parse_instant("timestamp")
    return pings.select(
        F.col("id").alias("vehicle_id"),
        "route_id", "trip_id", "latitude", "longitude", "speed",
        instant.alias("timestamp"), *keep,
    ).select(
        *FACT_SPEED_COLUMNS[:7],
        tf.local_hour("timestamp", offset_minutes).alias("hour"),
        tf.local_date("timestamp", offset_minutes).alias("date_key"),
        *keep,
    )


def calendar_features(positions: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES) -> DataFrame:
    """One row per distinct timestamp text with its instant and local calendar fields."""
    texts = positions.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    with_instant = texts.withColumn("instant", tf.parse_instant("timestamp"))
    cal = tf.calendar_columns("instant", offset_minutes)
    return with_instant.select(
        "timestamp", "instant",
        cal["hour"].alias("hour"),
        cal["date_key"].alias("date_key"),
        cal["day_of_week"].alias("day_of_week"),
        cal["month"].alias("month"),
        cal["minutes_of_day"].alias("minutes_of_day"),
        cal["is_weekend"].alias("is_weekend"),
    )


def operating_hours_filter(
    positions: DataFrame, start: int = 6, end: int = 1, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES
) -> DataFrame:
    """Keep rows reported in service hours [start, end) local; the range may wrap midnight."""
    h = tf.local_hour(tf.parse_instant("timestamp"), offset_minutes)
    keep = (h >= start) | (h < end) if start > end else (h >= start) & (h < end)
    return positions.where(keep)


def speed_validation(fact: DataFrame, min_speed: float | None = 0, max_speed: float | None = 120) -> DataFrame:
    """Rows with a present speed inside inclusive bounds; a None bound is open."""
    cond = F.col("speed").isNotNull()
    if min_speed is not None:
        cond = cond & (F.col("speed") >= F.lit(min_speed))
    if max_speed is not None:
        cond = cond & (F.col("speed") <= F.lit(max_speed))
    return fact.where(cond)


def position_change_filter(fact: DataFrame) -> DataFrame:
    """Drop a ping whose position equals the vehicle's previous ping (NULL-safe).

    Pings are ordered by time, then position and speed; route and trip break
    the remaining ties so the kept row is always the same one.
    """
    timed = fact.where(F.col("timestamp").isNotNull())
    with_prev = previous_values(
        timed,
        keys=["vehicle_id"],
        order=["timestamp", "latitude", "longitude", "speed", "route_id", "trip_id"],
        cols=["latitude", "longitude", "timestamp"],
        bucket=day_bucket("timestamp"),
    )
    moved = (
        F.col("prev_timestamp").isNull()
        | ~F.col("latitude").eqNullSafe(F.col("prev_latitude"))
        | ~F.col("longitude").eqNullSafe(F.col("prev_longitude"))
    )
    return with_prev.where(moved).select(*FACT_SPEED_COLUMNS)


# Checks in the order they are applied; the first failing one is the reason.
MAX_VALID_SPEED = 150.0


def ping_validation_labels(positions: DataFrame, trips: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: the first failed check, or NULL when clean.

    ``trips`` is a dimension (one row per trip pattern), broadcast if it is small.
    """
    known = trips.select(F.col("trip_id").alias("_known_trip")).distinct()
    joined = positions.join(broadcast_if_small(known), positions["trip_id"] == known["_known_trip"], "left")
    lat, lon, spd = F.col("latitude"), F.col("longitude"), F.col("speed")
    reason = (
        F.when(F.col("trip_id").isNull(), "no_trip")
        .when(F.col("_known_trip").isNull(), "unknown_trip")
        .when(tf.parse_instant("timestamp").isNull(), "no_time")
        .when(lat.isNull() | lon.isNull(), "no_position")
        .when((lat == 0) & (lon == 0), "zero_position")
        .when((lat < -90) | (lat > 90), "bad_latitude")
        .when((lon < -180) | (lon > 180), "bad_longitude")
        .when(spd.isNull() | (spd < 0) | (spd > MAX_VALID_SPEED), "bad_speed")
    )
    return joined.select(*VEHICLE_POSITION_COLUMNS, reason.alias("reason"))


def vehicle_latest_position(positions: DataFrame) -> DataFrame:
    """Each vehicle's most recent report by device time.

    Ties go to the latest ingest, then larger speed (NULL last), latitude,
    longitude.  A max over a struct is a map-side-combinable aggregate, so a
    vehicle with very many rows costs no more than any other.
    """
    instant = tf.parse_instant("timestamp")
    rows = positions.select(
        "id", instant.alias("instant"), "_ingest_ts", "speed", "latitude", "longitude", "route_id", "trip_id"
    ).where(F.col("instant").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = rows.groupBy("id").agg(
        F.max(F.struct("instant", "_ingest_ts", "speed", "latitude", "longitude", "route_id", "trip_id")).alias("b")
    )
    return best.select(
        F.col("id").alias("vehicle_id"),
        F.col("b.route_id").alias("route_id"),
        F.col("b.trip_id").alias("trip_id"),
        F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"),
        F.col("b.speed").alias("speed"),
        F.col("b.instant").alias("instant"),
        F.col("b._ingest_ts").alias("_ingest_ts"),
    )


def vehicle_reporting_gaps(positions: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between a vehicle's consecutive distinct instants."""
    instants = (
        positions.select("id", tf.parse_instant("timestamp").alias("instant"))
        .where(F.col("instant").isNotNull())
        .distinct()
    )
    with_prev = previous_values(
        instants, keys=["id"], order=["instant"], cols=["instant"], bucket=day_bucket("instant")
    )
    gap = tf.seconds_between("instant", "prev_instant")
    return with_prev.where(F.col("prev_instant").isNotNull() & (gap > min_gap_seconds)).select(
        F.col("id").alias("vehicle_id"),
        F.col("prev_instant").alias("gap_start"),
        F.col("instant").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def late_ping_report(positions: DataFrame, offset_minutes: int = tf.SERVICE_UTC_OFFSET_MINUTES) -> DataFrame:
    """Per ingest date: how long after the fix rows were ingested."""
    instant = tf.parse_instant("timestamp")
    rows = positions.select(
        "_ingest_date",
        tf.seconds_between("_ingest_ts", instant).alias("delay"),
        tf.local_date(instant, offset_minutes).alias("fix_date"),
    ).where(F.col("delay").isNotNull())
    d = F.col("delay")
    return rows.groupBy("_ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("fix_date") != F.col("_ingest_date"), 1)).alias("late_rows"),
        F.count(F.when(d > 3600, 1)).alias("over_1h"),
        F.count(F.when(d > 86400, 1)).alias("over_1d"),
        F.count(F.when(d < 0, 1)).alias("future_rows"),
        F.max(d).cast("double").alias("max_delay_s"),
        F.min("fix_date").alias("min_fix_date"),
    )


def duplicate_ping_report(positions: DataFrame) -> DataFrame:
    """Per vehicle and ingest date: rows, distinct reports, repeats and same-instant conflicts.

    Three partial aggregates, each combinable map-side: reports, then
    instants, then vehicle-days.
    """
    fields = ["route_id", "trip_id", "latitude", "longitude", "speed", "timestamp"]
    reports = positions.groupBy("id", "_ingest_date", *fields).agg(F.count(F.lit(1)).alias("n"))
    per_instant = reports.groupBy("id", "_ingest_date", "timestamp").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("n").alias("n")
    )
    out = per_instant.groupBy("id", "_ingest_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("reports").cast("long").alias("distinct_reports"),
        F.count(F.when(F.col("timestamp").isNotNull() & (F.col("reports") > 1), 1)).alias("conflicts"),
    )
    return out.select(
        "id", "_ingest_date", "rows", "distinct_reports",
        (F.col("rows") - F.col("distinct_reports")).alias("repeated"), "conflicts",
    )

