"""Serving queries over the gold reports: a route's timetable, arrivals and speeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> dt.date | None:
    """A bound as a date; None or an empty string means unbounded."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def route_date_filter(route_col: str, date_col: str, route_id, date_from=None, date_to=None) -> Column:
    """Route equality with optional inclusive date bounds."""
    cond = F.col(route_col) == F.lit(route_id)
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None:
        cond = cond & (F.col(date_col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(date_col) <= F.lit(hi))
    return cond


def _ordered_times(order_fields: list[str]) -> Column:
    """avg_arrival_time values of a group, ordered by the given fields."""
    items = F.sort_array(F.collect_list(F.struct(*order_fields, "avg_arrival_time")))
    return F.transform(items, lambda x: x["avg_arrival_time"])


def route_timetable(schedule: DataFrame, route_id: int, is_weekend: bool = False) -> DataFrame:
    """Per stop name, the route's mean arrival times by daily sequence (ties: stop_id)."""
    rows = schedule.where((F.col("route_id") == route_id) & (F.col("is_weekend") == int(bool(is_weekend))))
    return rows.groupBy("stop_name").agg(_ordered_times(["trip_sequence", "stop_id"]).alias("times"))


def route_arrivals(headways: DataFrame, route_id: int, date_from=None, date_to=None) -> DataFrame:
    """A route's daily arrival statistics per stop, ordered by date then stop."""
    return (
        headways.where(route_date_filter("route_id", "arrival_date", route_id, date_from, date_to))
        .select(
            "stop_id", F.col("arrival_date").alias("date_key"), "actual_arrivals", "vehicles_serving",
            "first_arrival", "last_arrival", "avg_headway_minutes",
        )
        .orderBy("date_key", "stop_id")
    )


def route_speed(speed_range: DataFrame, route_id: int, date_from=None, date_to=None) -> DataFrame:
    """A route's hourly speed statistics, ordered by date then hour."""
    return (
        speed_range.where(route_date_filter("route_id", "date_key", route_id, date_from, date_to))
        .select("hour", "date_key", "avg_speed", "min_speed", "max_speed", "reading_count")
        .orderBy("date_key", "hour")
    )


def busiest_stop(arrivals: DataFrame) -> DataFrame:
    """One row: the stop_id with most arrivals (ties: smaller id)."""
    counts = arrivals.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("stop_id", F.struct(-F.col("n"), F.col("stop_id"))).alias("stop_id"))


def stop_timetable(schedule: DataFrame, stop: DataFrame | int) -> DataFrame:
    """Every route's mean arrival times at one stop, by day type.

    ``stop`` is a stop_id, or a one-row DataFrame holding one (joined, so the
    choice never passes through the driver).
    """
    if isinstance(stop, DataFrame):
        rows = schedule.join(F.broadcast(stop.select("stop_id").limit(1)), "stop_id")
    else:
        rows = schedule.where(F.col("stop_id") == F.lit(stop))
    return rows.groupBy("route_id", "is_weekend").agg(
        _ordered_times(["trip_sequence"]).alias("times"),
        F.sum("sample_count").alias("samples"),
    )
