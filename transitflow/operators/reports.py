"""Gold reports and daily service statistics over the silver facts.

Every report is a grouped aggregate: Spark computes partial aggregates
map-side, so a hot route or stop costs one partial row per task, not a hot
reducer.  Exact distinct counts use Spark's distinct-aggregate rewrite, which
also combines map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions import geo
from transitflow.functions import timefmt as tf
from transitflow.operators.network import broadcast_if_small
from transitflow.operators.ordered import day_bucket, hour_bucket, latest_start, previous_values


def _speed_groups(fact: DataFrame, with_range: bool) -> DataFrame:
    aggs = [
        F.avg("speed").alias("_avg"),
        F.count(F.lit(1)).alias("sample_count"),
    ]
    if with_range:
        aggs += [F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed")]
    g = fact.groupBy("route_id", "date_key", "hour").agg(*aggs)
    cols = [
        "route_id", "hour", "date_key",
        F.dayofweek("date_key").alias("day_of_week"),
        F.month("date_key").alias("month"),
        F.col("_avg").try_cast("decimal(4,1)").alias("avg_speed"),
        tf.is_weekend("date_key").alias("is_weekend"),
        "sample_count",
    ]
    if with_range:
        cols += ["min_speed", "max_speed", F.col("sample_count").alias("reading_count")]
    return g.select(*cols)


def agg_speed_hourly(fact: DataFrame) -> DataFrame:
    """Mean speed (DECIMAL(4,1), NULL on overflow) and row count per route, date and hour."""
    return _speed_groups(fact, with_range=False)


def speed_range_hourly(fact: DataFrame) -> DataFrame:
    """The hourly speed report plus minimum, maximum and reading count."""
    return _speed_groups(fact, with_range=True)


def agg_arrivals_daily(arrivals: DataFrame) -> DataFrame:
    """Arrivals, exact distinct vehicles, first and last arrival per stop, route and date."""
    return arrivals.groupBy("stop_id", "route_id", F.col("date_key").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("actual_arrivals"),
        F.countDistinct("vehicle_id").alias("vehicles_serving"),
        F.min("arrival_timestamp").alias("first_arrival"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )


def with_headway(daily: DataFrame) -> DataFrame:
    """Add avg_headway_minutes = (last - first) / (arrivals - 1), one decimal; NULL for one arrival."""
    minutes = tf.seconds_between("last_arrival", "first_arrival") / 60.0
    h = F.when(F.col("actual_arrivals") > 1, F.round(minutes / (F.col("actual_arrivals") - 1), 1))
    return daily.withColumn("avg_headway_minutes", h)


def headway_daily(arrivals: DataFrame) -> DataFrame:
    return with_headway(agg_arrivals_daily(arrivals))


def approx_vehicles_serving_daily(arrivals: DataFrame, log_buckets: int = 14) -> DataFrame:
    """The daily arrivals report with a sketched vehicle count, exact for the few vehicles of one stop and day."""
    return arrivals.groupBy("stop_id", "route_id", F.col("date_key").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("actual_arrivals"),
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", log_buckets)).cast("double").alias("vehicles_est"),
        F.min("arrival_timestamp").alias("first_arrival"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )


def approx_distinct_vehicles_route(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    return fact.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles_est"),
    )


def approx_speed_quantiles_hourly(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile speed per route, date and hour."""
    rows = fact.where(
        F.col("speed").isNotNull() & F.col("route_id").isNotNull()
        & F.col("date_key").isNotNull() & F.col("hour").isNotNull()
    )
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return rows.groupBy("route_id", "date_key", "hour").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("route_id", "date_key", "hour", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def inferred_schedule_input(arrivals_seq: DataFrame, stops: DataFrame) -> DataFrame:
    """Numbered arrivals with the stop's current name and clock minute; unknown stops drop out."""
    s = broadcast_if_small(stops.select("stop_id", "stop_name"))
    return arrivals_seq.drop("stop_name").join(s, "stop_id").select(
        "vehicle_id", "route_id", "stop_id", "stop_name", "trip_sequence", "arrival_timestamp", "date_key",
        tf.is_weekend("date_key").alias("is_weekend"),
        tf.local_minutes_of_day("arrival_timestamp").alias("minutes_of_day"),
    )


def inferred_schedule(arrivals_seq: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean clock time of the nth daily arrival per route, stop and day type."""
    rows = inferred_schedule_input(arrivals_seq, stops)
    g = rows.groupBy("route_id", "stop_id", "stop_name", "trip_sequence", "is_weekend").agg(
        F.avg("minutes_of_day").alias("_mean"),
        F.count(F.lit(1)).alias("sample_count"),
        F.round(F.stddev_samp("minutes_of_day"), 1).alias("stddev_minutes"),
    )
    return g.select(
        "route_id", "stop_id", "stop_name", "trip_sequence", "is_weekend",
        tf.clock_text(F.col("_mean")).alias("avg_arrival_time"),
        "sample_count", "stddev_minutes",
    )


def schedule_deviation(arrivals_seq: DataFrame, stops: DataFrame) -> DataFrame:
    """Each arrival's distance in minutes from its timetable row's unrounded mean."""
    rows = inferred_schedule_input(arrivals_seq, stops)
    w = Window.partitionBy("route_id", "stop_id", "trip_sequence", "is_weekend")
    return rows.withColumn("mean_minutes", F.avg("minutes_of_day").over(w)).select(
        "vehicle_id", "stop_id", "arrival_timestamp", "route_id", "trip_sequence", "minutes_of_day",
        "mean_minutes", (F.col("minutes_of_day") - F.col("mean_minutes")).alias("deviation_minutes"),
    )


def data_quality_summary(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per date: vehicles tracked, stops with arrivals, arrivals and arrivals per vehicle."""
    v = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.countDistinct("vehicle_id").alias("vehicles")
    )
    a = arrivals.groupBy("date_key").agg(
        F.countDistinct("stop_id").alias("stops"), F.count(F.lit(1)).alias("arrivals")
    )
    out = v.join(a, "date_key", "left").select(
        "date_key", "vehicles",
        F.coalesce("stops", F.lit(0)).alias("stops"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )
    return out.withColumn("arrivals_per_vehicle", F.col("arrivals") / F.col("vehicles"))


def fleet_activity_hourly(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("date_key").isNotNull()).groupBy("route_id", "date_key", "hour").agg(
        F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("pings")
    )


def route_daily_service(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per route and date: vehicles, pings, mean speed, arrivals and stops served."""
    f = fact.where(F.col("route_id").isNotNull() & F.col("date_key").isNotNull()).groupBy("route_id", "date_key").agg(
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
        F.avg("speed").alias("avg_speed"),
    )
    a = arrivals.groupBy("route_id", "date_key").agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("stop_id").alias("stops_served")
    )
    return f.join(a, ["route_id", "date_key"], "left").select(
        "route_id", "date_key", "vehicles", "pings", "avg_speed",
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        F.coalesce("stops_served", F.lit(0)).alias("stops_served"),
    )


def vehicle_daily_summary(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per vehicle and date: pings, first and last report, mean speed, km driven, arrivals."""
    dated = fact.where(F.col("date_key").isNotNull())
    base = dated.groupBy("vehicle_id", "date_key").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.avg("speed").alias("avg_speed"),
    )
    placed = dated.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select("vehicle_id", "date_key", "timestamp", "latitude", "longitude")
    prev = previous_values(
        placed,
        keys=["vehicle_id", "date_key"],
        order=["timestamp", "latitude", "longitude"],
        cols=["latitude", "longitude"],
        bucket=hour_bucket("timestamp"),
    )
    step = geo.distance_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    dist = prev.groupBy("vehicle_id", "date_key").agg(F.sum(F.coalesce(step, F.lit(0.0))).alias("distance_km"))
    arr = arrivals.groupBy("vehicle_id", "date_key").agg(F.count(F.lit(1)).alias("arrivals"))
    return (
        base.join(dist, ["vehicle_id", "date_key"], "left")
        .join(arr, ["vehicle_id", "date_key"], "left")
        .select(
            "vehicle_id", "date_key", "pings", "first_seen", "last_seen", "avg_speed",
            F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
            F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        )
    )


def hourly_arrival_profile(arrivals: DataFrame, fact: DataFrame) -> DataFrame:
    """Arrivals per observed day, per route, stop, day type and local hour."""
    days = fact.select(tf.is_weekend("date_key").alias("is_weekend"), "date_key").groupBy("is_weekend").agg(
        F.countDistinct("date_key").alias("days")
    )
    counts = arrivals.groupBy(
        "route_id", "stop_id", tf.is_weekend("date_key").alias("is_weekend"), "hour"
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    # At most two rows, one per day type: safe to broadcast.
    return counts.join(F.broadcast(days), "is_weekend", "left").select(
        "route_id", "stop_id", "is_weekend", "hour", "arrivals",
        (F.col("arrivals") / F.col("days")).cast("double").alias("per_day"),
    )


def _valid_speed_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("speed").isNotNull() & (F.col("speed") >= 0) & (F.col("speed") <= 150))


def speed_profile_by_daytype(fact: DataFrame) -> DataFrame:
    rows = _valid_speed_rows(fact).where(F.col("route_id").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy("route_id", tf.is_weekend("date_key").alias("is_weekend"), "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("date_key").alias("days"),
        F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("stddev_speed"),
        F.avg((F.col("speed") > 0).cast("double")).alias("moving_share"),
    )


GRID_CELL_DEGREES = 0.005


def speed_grid_heatmap(fact: DataFrame, cell_degrees: float = GRID_CELL_DEGREES) -> DataFrame:
    rows = _valid_speed_rows(fact).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("hour").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return rows.groupBy(
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").alias("cell_lon"),
        "hour",
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.avg("speed").alias("mean_speed"),
    )


def stop_busiest_topk(arrivals: DataFrame, stops: DataFrame, k: int = 10) -> DataFrame:
    """The k stops with most arrivals on each date (ties: smaller stop_id)."""
    per_stop = arrivals.groupBy("date_key", "stop_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("route_id").alias("routes")
    )
    w = Window.partitionBy("date_key").orderBy(F.col("arrivals").desc(), F.col("stop_id").asc())
    top = per_stop.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    s = broadcast_if_small(stops.select("stop_id", "stop_name"))
    return top.join(s, "stop_id", "left").select("date_key", "rank", "stop_id", "stop_name", "arrivals", "routes")


def stops_without_arrivals(fact: DataFrame, visits: DataFrame, stops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stops of trips that ran on a date but were never reached on that trip that day.

    ``visits`` is ``network.stop_pattern_dedup`` output.
    """
    ran = fact.where(F.col("date_key").isNotNull()).select("trip_id", "date_key").distinct()
    placed = stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select("stop_id", "stop_name")
    pattern = visits.join(placed, "stop_id")
    expected = ran.join(broadcast_if_small(pattern), "trip_id")
    reached = arrivals.select("trip_id", "stop_id", "date_key").distinct()
    return expected.join(reached, ["trip_id", "stop_id", "date_key"], "left_anti").select(
        "trip_id", "date_key", "stop_id", "stop_sequence", "stop_name"
    )


RUN_GAP_MINUTES = 25


def run_pings(fact: DataFrame, gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """Each ping with the start of its run: ``run_start``.

    A run is as many of a vehicle's pings in a row as have the same trip and no
    gap over ``gap_minutes``.
    """
    timed = fact.where(F.col("timestamp").isNotNull()).select(
        "vehicle_id", "trip_id", "timestamp", "latitude", "longitude", "speed"
    )
    starts = ~F.col("trip_id").eqNullSafe(F.col("prev_trip_id")) | (
        F.col("timestamp") > F.col("prev_timestamp") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    )
    return latest_start(
        timed, keys=["vehicle_id"], order=["timestamp", "trip_id", "latitude", "longitude", "speed"],
        cols=["timestamp", "trip_id"], starts=starts, bucket=day_bucket("timestamp"), name="run_start",
    )


def arrivals_in_runs(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arrivals with the ``run_start`` of their vehicle's run on their trip that was under way then.

    ``runs`` has a row per run, with its ``run_end``.  Runs are listed under each
    day they touch, so arrivals meet a day's few runs and no pings.
    """

    def day(instant: str) -> Column:
        return F.floor(F.unix_seconds(instant) / 86400)

    by_day = runs.select("vehicle_id", "trip_id", "run_start", "run_end", F.explode(F.sequence(day("run_start"), day("run_end"))).alias("_day"))
    met = arrivals.withColumn("_day", day("arrival_timestamp")).join(by_day, ["vehicle_id", "trip_id", "_day"])
    return met.where(F.col("arrival_timestamp").between(F.col("run_start"), F.col("run_end"))).drop("_day", "run_end")


def trip_runs(fact: DataFrame, arrivals: DataFrame, visits: DataFrame, stops: DataFrame,
              gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """Maximal runs of a vehicle's pings on one trip without a gap over ``gap_minutes``."""
    runs = run_pings(fact, gap_minutes).groupBy("vehicle_id", "run_start", "trip_id").agg(
        F.max("timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("pings"),
    )

    reached = (
        arrivals_in_runs(runs, arrivals.select("vehicle_id", "trip_id", "arrival_timestamp", "stop_id"))
        .groupBy("vehicle_id", "run_start", "trip_id").agg(F.countDistinct("stop_id").alias("stops_reached"))
    )
    pattern = (
        visits.join(stops.select("stop_id"), "stop_id")
        .groupBy("trip_id").agg(F.count(F.lit(1)).alias("pattern_stops"))
    )
    return (
        runs.join(reached, ["vehicle_id", "run_start", "trip_id"], "left")
        .join(broadcast_if_small(pattern), "trip_id", "left")
        .select(
            "vehicle_id", "trip_id", "run_start", "run_end", "pings",
            F.coalesce("stops_reached", F.lit(0)).alias("stops_reached"),
            F.coalesce("pattern_stops", F.lit(0)).alias("pattern_stops"),
        )
    )


OFF_ROUTE_MAX_M = 1000.0


CELLS_IN_RADIUS = 8


def cells_near_stops(visits: DataFrame, max_m: float, degrees: float) -> DataFrame:
    """Grid cells of which every point lies within ``max_m`` of a stop of the trip: trip_id and _cell.

    A cell is at most an eighth of ``max_m`` high and wide, so no point of it is
    farther than that from its centre.
    """
    around = F.explode(F.sequence(F.lit(-2 * CELLS_IN_RADIUS), F.lit(2 * CELLS_IN_RADIUS)))
    home = visits.select("trip_id", "stop_lat", "stop_lon", geo.grid_cells(F.col("stop_lat"), F.col("stop_lon"), degrees, degrees).alias("_home"))
    cells = home.withColumn("_up", around).withColumn("_right", around).withColumn(
        "_cell", F.struct((F.col("_home.la") + F.col("_up")).alias("la"), (F.col("_home.lo") + F.col("_right")).alias("lo"))
    )
    lat, lon = ((F.col("_cell")[c] + 0.5) * degrees for c in ("la", "lo"))
    farthest = geo.distance_m(lat, lon, F.col("stop_lat"), F.col("stop_lon")) + max_m / CELLS_IN_RADIUS
    return cells.where(farthest < 0.999 * max_m).select("trip_id", "_cell").distinct()


def off_route_pings(fact: DataFrame, visits: DataFrame, max_m: float = OFF_ROUTE_MAX_M) -> DataFrame:
    """Pings farther than ``max_m`` from every stop of their trip pattern.

    The trip's stops are broadcast as one array per trip; the nearest stop is
    found per ping with higher-order functions, so each ping stays one row and
    nothing is exploded or regrouped.  Most pings lie in a grid cell that is
    near a stop as a whole and need no distances.  ``visits`` is ``network.trip_stop_visits``.
    """
    placed = visits.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    per_trip = placed.groupBy("trip_id").agg(
        F.collect_list(F.struct("stop_id", "stop_lat", "stop_lon")).alias("_stops")
    )
    pings = fact.where(
        F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("vehicle_id", "trip_id", "timestamp", "latitude", "longitude")
    lat, lon = F.col("latitude"), F.col("longitude")
    degrees = math.degrees(max_m / CELLS_IN_RADIUS / geo.EARTH_RADIUS_M)
    near = broadcast_if_small(cells_near_stops(placed, max_m, degrees))
    pings = pings.withColumn("_cell", geo.grid_cells(lat, lon, degrees, degrees)).join(near, ["trip_id", "_cell"], "left_anti")
    dists = F.transform(
        "_stops",
        lambda s: F.struct(geo.distance_m(lat, lon, s["stop_lat"], s["stop_lon"]).alias("d"), s["stop_id"].alias("id")),
    )
    nearest = F.array_min(F.filter(dists, lambda x: x["d"].isNotNull() & ~F.isnan(x["d"])))
    return (
        pings.join(broadcast_if_small(per_trip), "trip_id")
        .withColumn("_near", nearest)
        .where(F.col("_near").isNotNull() & (F.col("_near.d") > max_m))
        .select(
            "vehicle_id", "trip_id", "timestamp", "latitude", "longitude",
            F.col("_near.id").alias("nearest_stop_id"), F.col("_near.d").alias("nearest_m"),
        )
    )


def route_trend_report(fact: DataFrame, arrivals: DataFrame, period: str = "month") -> DataFrame:
    """Service and speed of each route per calendar ``period``, against the one directly before.

    ``period`` is ``month`` or ``week`` (from Monday).  Where the period before
    has no data the changes are NULL; an older one never stands in for it.
    Readings are summed per vehicle and date first, so the distinct counts work
    on that much smaller table.
    """
    if period not in ("month", "week"):
        raise ValueError(f"period is month or week, not {period!r}")
    start = F.trunc("date_key", period).alias("period_start")
    daily = fact.where(F.col("route_id").isNotNull() & F.col("date_key").isNotNull()).groupBy("route_id", "date_key", "vehicle_id").agg(
        F.sum("speed").alias("s"), F.count("speed").alias("n")
    )
    service = daily.groupBy("route_id", start).agg(
        F.countDistinct("date_key").alias("days"), F.countDistinct("vehicle_id").alias("vehicles"),
        (F.sum("s") / F.nullif(F.sum("n"), F.lit(0))).alias("avg_speed"),
    )
    reached = arrivals.groupBy("route_id", start).agg(F.count(F.lit(1)).alias("arrivals"))
    rows = service.join(reached, ["route_id", "period_start"], "left").withColumn("arrivals", F.coalesce("arrivals", F.lit(0)))
    rows = rows.withColumn("arrivals_per_day", F.col("arrivals") / F.col("days"))
    before = F.add_months("period_start", -1) if period == "month" else F.date_sub("period_start", 7)
    by_route = Window.partitionBy("route_id").orderBy("period_start")

    def earlier(name: str) -> Column:
        return F.when(F.lag("period_start").over(by_route) == before, F.lag(name).over(by_route))

    return rows.select(
        "route_id", "period_start", "days", "vehicles", "avg_speed", "arrivals", "arrivals_per_day",
        (100 * (F.col("arrivals_per_day") / F.nullif(earlier("arrivals_per_day"), F.lit(0.0)) - 1)).alias("arrivals_change_pct"),
        (F.col("avg_speed") - earlier("avg_speed")).alias("speed_change"),
    )
