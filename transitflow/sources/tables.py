"""Stored input tables: one Parquet dataset per table under a root path.

Only the columns an operator needs are selected, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the vehicle feed as landed in bronze, in stored order.
VEHICLE_POSITION_COLUMNS = [
    "id", "label", "route_id", "trip_id", "latitude", "longitude", "speed", "timestamp",
    "vehicle_type", "bike_accessible", "wheelchair_accessible", "_ingest_ts", "_ingest_date",
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampType(), T.DateType()

# Declared schemas of the stored tables: reads need no schema inference.
TABLE_SCHEMAS = {
    "vehicle_positions": _schema(
        ("id", _S), ("label", _S), ("route_id", _L), ("trip_id", _S), ("latitude", _D), ("longitude", _D),
        ("speed", _D), ("timestamp", _S), ("vehicle_type", _I), ("bike_accessible", _S),
        ("wheelchair_accessible", _S), ("_ingest_ts", _TS), ("_ingest_date", _DATE),
    ),
    "stops": _schema(
        ("stop_id", _L), ("stop_code", _S), ("stop_name", _S), ("stop_desc", _S), ("stop_lat", _D),
        ("stop_lon", _D), ("location_type", _I),
    ),
    "trips": _schema(("trip_id", _S), ("route_id", _L), ("direction_id", _I), ("trip_headsign", _S), ("shape_id", _S)),
    "stop_times": _schema(("trip_id", _S), ("stop_id", _L), ("stop_sequence", _L)),
    "routes": _schema(
        ("route_id", _L), ("agency_id", _L), ("route_short_name", _S), ("route_long_name", _S), ("route_type", _I),
        ("route_color", _S),
    ),
    "agency": _schema(
        ("agency_id", _L), ("agency_name", _S), ("agency_url", _S), ("agency_timezone", _S), ("agency_lang", _S),
    ),
    "landed_files": _schema(("file_id", _L), ("feed", _S), ("path", _S), ("landed_at", _TS), ("body", _S)),
    "route_pages": _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, read with its declared schema (other tables: schema from the files)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))
