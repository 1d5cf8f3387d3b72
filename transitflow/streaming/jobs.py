"""Streaming jobs over landed feed files.

Each ``start_*`` function starts one query and returns it.  ``available_now``
processes every file present and stops (a catch-up run or a drain at
shutdown); otherwise the query keeps polling every ``trigger_interval``.
A stopped query resumes from its checkpoint.  The matching ``read_*``
function returns the current contents of the table the query maintains.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from transitflow.functions import timefmt as tf
from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import pings as P
from transitflow.operators import reports as R
from transitflow.sources import landed as L
from transitflow.streaming import arrival_state as S
from transitflow.streaming.tables import current_rows, latest_versions, write_update_log

DEFAULT_TRIGGER_INTERVAL = "25 seconds"


# A state store on disk: what a batch costs depends on its own rows, not on all that the state holds.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk, unless the session names a state store itself.

    A query takes these settings when it starts, so the session gets its own back.
    """
    unset = [k for k in DISK_STATE if spark.conf.get(k, None) is None]
    if STATE_STORE not in unset:
        yield
        return
    try:
        for k in unset:
            spark.conf.set(k, DISK_STATE[k])
        yield
    finally:
        for k in unset:
            spark.conf.unset(k)


def _trigger(writer, available_now: bool, trigger_interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)


def start_vehicle_ingest(landed: DataFrame, bronze: str, checkpoint: str, available_now: bool = False,
                         trigger_interval: str = "10 minutes") -> StreamingQuery:
    """Append landed vehicle files to bronze, a micro-batch of files at a time.

    ``landed`` is ``sources.landed_file_stream`` (its ``maxFilesPerTrigger``
    sets the batch size, 24 polls by default).  Each batch's rows share one
    ingest stamp.  The file sink commits each batch exactly once and keeps
    its own log, so this bronze folder is separate from batch-written bronze.
    """
    records = L.bronze_records(landed.where(F.col("feed") == "vehicles"))
    writer = (
        records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("_ingest_date").outputMode("append")
    )
    return _trigger(writer, available_now, trigger_interval).start(bronze)


def distinct_pings(positions: DataFrame) -> DataFrame:
    """Active-trip pings, each emitted once.

    The dedup state keeps every ping ever seen, so a repeat is recognised
    however late it is ingested; start the query with ``state_on_disk``.
    """
    return positions.where(F.col("trip_id").isNotNull()).select(*P.PING_COLUMNS).dropDuplicates(P.PING_COLUMNS)


def start_ping_dedup(positions: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                     trigger_interval: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
    """Emit each distinct active-trip ping the first time it is seen (see ``distinct_pings``)."""
    pings = distinct_pings(positions)
    writer = pings.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with state_on_disk(positions.sparkSession):
        return _trigger(writer, available_now, trigger_interval).start(sink)


LIVE_POSITION_COLUMNS = ["vehicle_id", "route_id", "trip_id", "latitude", "longitude", "speed", "instant", "_ingest_ts"]


def start_live_positions(positions: DataFrame, log: str, checkpoint: str, available_now: bool = False,
                         trigger_interval: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
    """Keep each vehicle's latest report; an older or equal report never replaces a newer one.

    The state is one struct per vehicle, combined with ``max`` in the order of
    ``vehicle_latest_position``.
    """
    instant = tf.parse_instant("timestamp")
    rows = positions.select(
        F.col("id").alias("vehicle_id"), instant.alias("instant"), "_ingest_ts", "speed", "latitude", "longitude",
        "route_id", "trip_id",
    ).where(F.col("instant").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = rows.groupBy("vehicle_id").agg(
        F.max(F.struct("instant", "_ingest_ts", "speed", "latitude", "longitude", "route_id", "trip_id")).alias("b")
    )
    flat = best.select("vehicle_id", *[F.col("b")[c].alias(c) for c in LIVE_POSITION_COLUMNS[1:]])
    writer = flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_update_log(log)
    )
    return _trigger(writer, available_now, trigger_interval).start()


def read_live_positions(spark: SparkSession, log: str) -> DataFrame:
    return current_rows(spark, log, ["vehicle_id"], LIVE_POSITION_COLUMNS)


SPEED_KEYS = ["route_id", "date_key", "hour"]


def start_speed_hourly(positions: DataFrame, log: str, checkpoint: str, available_now: bool = False,
                       trigger_interval: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
    """Hourly speed statistics per route, repeated pings counted once, late rows updating their hour."""
    fact = P.fact_vehicle_speed(distinct_pings(positions))
    groups = fact.groupBy(*SPEED_KEYS).agg(
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speed_n"),
        F.count(F.lit(1)).alias("sample_count"), F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"),
    )
    writer = groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_update_log(log)
    )
    with state_on_disk(positions.sparkSession):
        return _trigger(writer, available_now, trigger_interval).start()


def read_speed_hourly(spark: SparkSession, log: str) -> DataFrame:
    """The hourly speed report with ranges, from the live aggregate."""
    cols = [*SPEED_KEYS, "speed_sum", "speed_n", "sample_count", "min_speed", "max_speed"]
    g = current_rows(spark, log, SPEED_KEYS, cols)
    avg = F.col("speed_sum") / F.col("speed_n")
    return g.select(
        "route_id", "hour", "date_key",
        F.dayofweek("date_key").alias("day_of_week"), F.month("date_key").alias("month"),
        avg.try_cast("decimal(4,1)").alias("avg_speed"), tf.is_weekend("date_key").alias("is_weekend"),
        "sample_count", "min_speed", "max_speed", F.col("sample_count").alias("reading_count"),
    )


def start_arrival_detection(positions: DataFrame, stops: DataFrame, stop_times: DataFrame, changes: str,
                            checkpoint: str, available_now: bool = False,
                            trigger_interval: str = DEFAULT_TRIGGER_INTERVAL,
                            radius_m: float = A.GEOFENCE_RADIUS_M,
                            gap_minutes: int = A.DEBOUNCE_GAP_MINUTES) -> StreamingQuery:
    """Detect arrivals continuously: static geofence join, then state per vehicle and stop, by day.

    Writes a change log (upserts and withdrawals with versions) with the
    exactly-once file sink; ``read_arrivals`` gives the live arrival table.
    Late rows are never dropped: they update the arrivals of their day.  A hit
    within the gap before midnight (UTC) also goes to the next day's state,
    where it can only end the arrival status of later hits.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    fact = P.fact_vehicle_speed(P.active_pings(positions))
    hits = A.geofence_hits(fact, N.trip_stop_visits(stop_times, stops), radius_m).select(
        "vehicle_id", "stop_id", F.unix_micros("timestamp").alias("ts"), "distance_m", "trip_id", "route_id",
        "stop_sequence", "stop_name",
    )
    day, last_day = (F.floor(t / S.DAY_US) for t in (F.col("ts"), F.col("ts") + gap_us))
    dated = hits.withColumn("day", F.explode(F.sequence(day, last_day)))
    out = dated.groupBy("vehicle_id", "day").applyInPandasWithState(
        S.arrival_changes(gap_us), S.ARRIVAL_CHANGE_SCHEMA, S.HIT_STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout,
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with state_on_disk(positions.sparkSession):
        return _trigger(writer, available_now, trigger_interval).start(changes)


def _with_arrival_fields(df: DataFrame) -> DataFrame:
    ts = F.timestamp_micros("arrival_us")
    return df.withColumn("arrival_timestamp", ts).withColumn("hour", tf.local_hour(ts)).withColumn(
        "date_key", tf.local_date(ts)
    )


ARRIVAL_KEYS = ["vehicle_id", "stop_id", "arrival_us"]


def read_arrivals(spark: SparkSession, changes: str) -> DataFrame:
    """The live arrival table: each arrival's newest change, when it is an upsert."""
    log = spark.read.parquet(changes)
    live = latest_versions(log, ARRIVAL_KEYS, ["version", "seq"])
    return _with_arrival_fields(live).select(
        "vehicle_id", "route_id", "trip_id", "stop_id", "stop_name", "stop_sequence", "arrival_timestamp",
        "hour", "date_key", "distance_m",
    )


def start_arrivals_daily(spark: SparkSession, changes: str, log: str, checkpoint: str, available_now: bool = False,
                         trigger_interval: str = DEFAULT_TRIGGER_INTERVAL,
                         max_files_per_trigger: int = 100) -> StreamingQuery:
    """Daily arrivals per stop and route from the arrival change log, exact distinct vehicles.

    State per stop, date and route is its set of live arrivals, so withdrawn
    arrivals are removed and counts stay exact.
    """
    from transitflow.streaming.arrival_state import ARRIVAL_CHANGE_SCHEMA

    stream = (
        spark.readStream.schema(ARRIVAL_CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(changes)
    )
    dated = stream.withColumn("date_key", tf.local_date(F.timestamp_micros("arrival_us")))
    out = dated.groupBy("stop_id", "date_key").applyInPandasWithState(
        S.daily_changes, S.DAILY_CHANGE_SCHEMA, S.DAILY_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout,
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with state_on_disk(spark):
        return _trigger(writer, available_now, trigger_interval).start(log)


def read_arrivals_daily(spark: SparkSession, log: str) -> DataFrame:
    """The live daily arrivals report with headways."""
    live = latest_versions(spark.read.parquet(log), ["stop_id", "route_id", "arrival_date"], ["version"])
    daily = live.select(
        "stop_id", "route_id", "arrival_date", "actual_arrivals", "vehicles_serving",
        F.timestamp_micros("first_us").alias("first_arrival"), F.timestamp_micros("last_us").alias("last_arrival"),
    )
    return R.with_headway(daily)
