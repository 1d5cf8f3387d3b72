"""The network snapshot: trip patterns, stops and their relations.

These tables are dimensions: their size is set by the city's network, not by
the volume of pings, so the operators here may broadcast them behind a size
check (``broadcast_if_small``).
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Python workers run this module's functions; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from transitflow.functions import geo
from transitflow.operators.components import connected_components

# Largest dimension that is shipped to every executor instead of shuffled: rows, and their size as JSON text.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 512 * 1024 * 1024


_SIZE_CHECKS: dict[tuple, bool] = {}
_SIZE_CHECKS_KEPT = 256


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for a dimension whose row count and size are checked first.

    The check reads at most ``max_rows + 1`` rows.  Beyond either bound the
    DataFrame is returned unhinted and Spark plans a shuffle join.  The
    outcome is remembered per plan and input files, so a dimension read by
    many queries is checked once until its files change.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows, max_bytes)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
        rows, written = df.limit(max_rows + 1).agg(F.count("*"), size).first()
        small = rows <= max_rows and written <= max_bytes
        if len(_SIZE_CHECKS) >= _SIZE_CHECKS_KEPT:
            _SIZE_CHECKS.pop(next(iter(_SIZE_CHECKS)))
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def stop_pattern_dedup(stop_times: DataFrame) -> DataFrame:
    """One visit per (trip_id, stop_id) at its lowest stop_sequence."""
    return stop_times.groupBy("trip_id", "stop_id").agg(F.min("stop_sequence").alias("stop_sequence"))


def trip_stop_visits(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Deduplicated visits joined to stop names and coordinates; unknown stops drop out."""
    s = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
    return stop_pattern_dedup(stop_times).join(s, "stop_id")


def route_stop_sequence(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Each known trip pattern's ordered stops with names and coordinates."""
    t = trips.select("trip_id", "route_id", "direction_id", "trip_headsign")
    r = routes.select("route_id", "route_short_name")
    s = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon")
    return (
        stop_pattern_dedup(stop_times)
        .join(t, "trip_id")
        .join(r, "route_id", "left")
        .join(s, "stop_id", "left")
        .select(
            "route_id", "route_short_name", "trip_id", "direction_id", "trip_headsign",
            "stop_sequence", "stop_id", "stop_name", "stop_lat", "stop_lon",
        )
    )


def _problem(df: DataFrame, table: str, problem: str, item) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(problem).alias("problem"), item.cast("string").alias("item"))


def network_integrity_check(stops: DataFrame, trips: DataFrame, stop_times: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per problem found in the snapshot, before dimensions are published."""
    st = stop_times.select("trip_id", "stop_id", "stop_sequence")
    stop_ids = stops.select("stop_id").distinct()
    trip_ids = trips.select("trip_id").distinct()
    route_ids = routes.select("route_id").distinct()
    missing_stop = st.select("stop_id").distinct().join(stop_ids, "stop_id", "left_anti")
    missing_trip = st.select("trip_id").distinct().join(trip_ids, "trip_id", "left_anti")
    repeated_row = st.groupBy("trip_id", "stop_id", "stop_sequence").count().where("count > 1")
    repeated_stop = st.groupBy("trip_id", "stop_id").agg(
        F.countDistinct("stop_sequence").alias("n")
    ).where("n > 1")
    missing_route = (
        trips.select("route_id").where(F.col("route_id").isNotNull()).distinct().join(route_ids, "route_id", "left_anti")
    )
    no_stop_times = trips.select("trip_id").distinct().join(st.select("trip_id").distinct(), "trip_id", "left_anti")
    bad_coords = stops.where(
        F.col("stop_lat").isNull() | F.col("stop_lon").isNull() | ((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0))
    )
    parts = [
        _problem(missing_stop, "stop_times", "missing_stop", F.col("stop_id")),
        _problem(missing_trip, "stop_times", "missing_trip", F.col("trip_id")),
        _problem(repeated_row, "stop_times", "repeated_row",
                 F.concat_ws("|", "trip_id", F.col("stop_id").cast("string"), F.col("stop_sequence").cast("string"))),
        _problem(repeated_stop, "stop_times", "repeated_stop", F.concat_ws("|", "trip_id", F.col("stop_id").cast("string"))),
        _problem(missing_route, "trips", "missing_route", F.col("route_id")),
        _problem(no_stop_times, "trips", "no_stop_times", F.col("trip_id")),
        _problem(bad_coords, "stops", "bad_coordinates", F.col("stop_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def route_stops(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct (route_id, stop_id): the stops a route serves in either direction."""
    return (
        stop_times.select("trip_id", "stop_id")
        .join(trips.select("trip_id", "route_id"), "trip_id")
        .select("route_id", "stop_id")
        .distinct()
    )


def route_overlap(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Pairs of routes sharing stops, with shared and per-route stop counts.

    The pairing is a self-join on stop_id of the network dimension; its size is
    the sum of shared stops over the output pairs, bounded by the network.
    """
    rs = route_stops(trips, stop_times)
    a = rs.select(F.col("route_id").alias("route_a"), "stop_id")
    b = rs.select(F.col("route_id").alias("route_b"), "stop_id")
    shared = (
        a.join(b, "stop_id").where(F.col("route_a") < F.col("route_b"))
        .groupBy("route_a", "route_b").agg(F.countDistinct("stop_id").alias("shared_stops"))
    )
    counts = rs.groupBy("route_id").agg(F.countDistinct("stop_id").alias("n"))
    ca = counts.select(F.col("route_id").alias("route_a"), F.col("n").alias("stops_a"))
    cb = counts.select(F.col("route_id").alias("route_b"), F.col("n").alias("stops_b"))
    return shared.join(ca, "route_a").join(cb, "route_b").select(
        "route_a", "route_b", "shared_stops", "stops_a", "stops_b"
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage in iterative plans: reliable checkpoint in the session's checkpoint folder."""
    return df.checkpoint(eager=True)


def stop_area_components(stops: DataFrame, link_m: float = 60.0) -> DataFrame:
    """Connected components of stops linked when within ``link_m`` metres.

    Candidate links come from an equi-join on grid cells no smaller than the
    link distance in latitude and longitude (exact: a stop is only compared
    with stops in its own and the eight neighbouring cells, and no true link
    crosses more than one cell).  An area is named by its smallest stop_id.
    """
    nodes = stops.where(
        F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
        & ~((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0))
    ).select("stop_id", "stop_lat", "stop_lon")
    lat_deg = geo.latitude_band_degrees(link_m)
    lon_deg = geo.longitude_band_degrees(link_m, geo.max_abs_latitude(nodes, "stop_lat"))
    left = nodes.withColumn("cell", geo.grid_cells(F.col("stop_lat"), F.col("stop_lon"), lat_deg, lon_deg))
    right = nodes.select(
        F.col("stop_id").alias("other_id"), F.col("stop_lat").alias("o_lat"), F.col("stop_lon").alias("o_lon"),
        F.explode(geo.neighbour_cells(F.col("stop_lat"), F.col("stop_lon"), lat_deg, lon_deg)).alias("cell"),
    )
    d = geo.distance_m(F.col("stop_lat"), F.col("stop_lon"), F.col("o_lat"), F.col("o_lon"))
    edges = (
        left.join(right, "cell")
        .where((F.col("stop_id") != F.col("other_id")) & (d <= link_m))
        .select(F.col("stop_id").alias("a"), F.col("other_id").alias("b"))
    )
    areas = connected_components(edges).select(F.col("node").alias("stop_id"), F.col("component").alias("area_id"))
    labels = nodes.select("stop_id").join(areas, "stop_id", "left").select("stop_id", F.coalesce("area_id", "stop_id").alias("area_id"))
    sizes = labels.groupBy("area_id").agg(F.count(F.lit(1)).alias("area_size"))
    return labels.join(sizes, "area_id").select("stop_id", "area_id", "area_size")


def most_connected_stop(stop_times: DataFrame) -> DataFrame:
    """One row: the stop_id in the most distinct trips (ties: smaller id)."""
    counts = stop_pattern_dedup(stop_times).groupBy("stop_id").agg(F.count(F.lit(1)).alias("trips"))
    best = counts.agg(F.min_by("stop_id", F.struct(-F.col("trips"), F.col("stop_id"))).alias("stop_id"))
    return best


def transfer_hops(stop_times: DataFrame, origin: DataFrame) -> DataFrame:
    """Fewest boardings from ``origin`` (a one-row DataFrame of stop_id) to each stop.

    Breadth-first search over trip patterns: each round boards every trip at
    the newly reached stops and rides it to all later stops.  Only the
    earliest boarding sequence per trip matters, so a round is two small
    aggregations and joins over the pattern dimension.
    """
    visits = stop_pattern_dedup(stop_times).select("trip_id", "stop_id", "stop_sequence")
    reached = _checkpointed(origin.select("stop_id", F.lit(0).alias("hops")))
    frontier = reached
    level = 0
    while True:
        level += 1
        boardings = (
            visits.join(frontier.select("stop_id"), "stop_id")
            .groupBy("trip_id").agg(F.min("stop_sequence").alias("board_seq"))
        )
        rides = (
            visits.join(boardings, "trip_id")
            .where(F.col("stop_sequence") > F.col("board_seq"))
            .select("stop_id").distinct()
        )
        new = _checkpointed(rides.join(reached, "stop_id", "left_anti").select("stop_id", F.lit(level).alias("hops")))
        if new.limit(1).count() == 0:
            break
        reached = _checkpointed(reached.unionByName(new))
        frontier = new
    return reached


# Romanian letters written with a cedilla, mapped to the comma-below letters.
CEDILLA_TO_COMMA = {"ş": "ș", "ţ": "ț", "Ş": "Ș", "Ţ": "Ț"}


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (no built-in Spark function does this)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalized_stop_name(name) -> object:
    col = F.col(name) if isinstance(name, str) else name
    src = "".join(CEDILLA_TO_COMMA)
    dst = "".join(CEDILLA_TO_COMMA.values())
    t = F.translate(_nfc(col), src, dst)
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.lower(t)


def stop_name_groups(stops: DataFrame) -> DataFrame:
    """Names shared by two or more stops after normalising case, blanks and letter variants."""
    named = stops.where(F.col("stop_name").isNotNull()).select(
        "stop_id", "stop_name", normalized_stop_name("stop_name").alias("name_key")
    )
    return (
        named.groupBy("name_key").agg(
            F.count(F.lit(1)).alias("stops"),
            F.sort_array(F.collect_list("stop_id")).alias("stop_ids"),
            F.countDistinct("stop_name").alias("spellings"),
        ).where(F.col("stops") >= 2)
    )

