"""Reference SQL (DuckDB dialect) for the landed-file queries and the jobs' returned rows."""

from transitflow.plans.gold_sql import HEADWAY_DAILY, INFERRED_SCHEDULE, SPEED_RANGE_HOURLY
from transitflow.plans.silver_sql import FACT_CTES, FACT_VEHICLE_SPEED

_VALID_ARRAY = "(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)"
_BLANK = r"regexp_full_match(body, '\s*')"

LANDED_FILE_AUDIT = f"""
SELECT a.file_id, a.feed,
       CASE WHEN {_BLANK} THEN 'empty' WHEN {_VALID_ARRAY} THEN 'ok' ELSE 'corrupt' END AS status,
       CAST(CASE WHEN NOT {_BLANK} AND {_VALID_ARRAY} THEN json_array_length(body) ELSE 0 END AS BIGINT) AS records,
       (SELECT min(b.file_id) FROM landed_files b
        WHERE b.feed = a.feed AND b.body = a.body
          AND (b.landed_at < a.landed_at OR (b.landed_at = a.landed_at AND b.file_id < a.file_id))) AS repeat_of
FROM landed_files a
"""

_ELEMENTS = f"""
elements AS (
  SELECT feed, file_id, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT * FROM landed_files WHERE NOT {_BLANK} AND {_VALID_ARRAY}), range(CAST(CASE WHEN json_valid(body) THEN json_array_length(body) ELSE 0 END AS BIGINT)) AS t(i)
)
"""


def _kind(expr: str) -> str:
    return (
        f"CASE json_type({expr}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' "
        f"WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' "
        f"WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' "
        f"WHEN 'ARRAY' THEN 'array' END"
    )


LANDED_SCHEMA_SURVEY = f"""
WITH {_ELEMENTS},
kv AS (
  SELECT feed, file_id, e, unnest(json_keys(e)) AS field FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT feed, field, {_kind("json_extract(e, '$.\"' || field || '\"')")} AS json_type,
       count(*) AS records, count(DISTINCT file_id) AS files
FROM kv GROUP BY ALL
"""


def _f(name: str) -> str:
    return f"json_extract(e, '$.\"{name}\"')"


def _text(name: str) -> str:
    k = _kind(_f(name))
    return (
        f"CASE WHEN {k} = 'string' THEN json_extract_string(e, '$.\"{name}\"') "
        f"WHEN {k} IN ('integer', 'number') THEN CAST({_f(name)} AS VARCHAR) END AS {name}"
    )


def _integer(name: str) -> str:
    return f"CASE WHEN {_kind(_f(name))} = 'integer' THEN TRY_CAST({_f(name)} AS BIGINT) END AS {name}"


def _decimal(name: str) -> str:
    return f"CASE WHEN {_kind(_f(name))} IN ('integer', 'number') THEN CAST({_f(name)} AS DOUBLE) END AS {name}"


VEHICLE_RECORD_PARSE = f"""
WITH {_ELEMENTS},
recs AS (
  SELECT file_id, position, e, json_type(e) = 'OBJECT' AS is_obj, CAST(e AS VARCHAR) AS txt
  FROM elements WHERE feed = 'vehicles'
  UNION ALL
  SELECT file_id, 0, NULL, false, body FROM landed_files
  WHERE feed = 'vehicles' AND NOT {_BLANK} AND NOT {_VALID_ARRAY}
),
obj AS (SELECT file_id, position, CASE WHEN is_obj THEN e END AS e, CASE WHEN NOT is_obj THEN txt END AS bad FROM recs)
SELECT file_id, position, {_text('id')}, {_text('label')}, {_integer('route_id')}, {_text('trip_id')},
       {_decimal('latitude')}, {_decimal('longitude')}, {_decimal('speed')}, {_text('timestamp')},
       {_integer('vehicle_type')}, {_text('bike_accessible')}, {_text('wheelchair_accessible')},
       bad AS corrupt_record
FROM obj
"""

NETWORK_SNAPSHOT_REFRESH = f"""
SELECT feed, file_id AS snapshot_file_id, CAST(json_array_length(body) AS BIGINT) AS rows FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM landed_files WHERE feed IN ('stops', 'trips', 'stop_times', 'routes') AND {_VALID_ARRAY}
) WHERE rn = 1
"""

# The stored feed and network tables are replaced by what the landed files hold; the arrival rules stay.
LANDED_TO_SILVER = f"""
WITH vehicle_positions AS (SELECT * FROM ({VEHICLE_RECORD_PARSE}) WHERE corrupt_record IS NULL),
chosen AS (SELECT feed, snapshot_file_id FROM ({NETWORK_SNAPSHOT_REFRESH})),
{_ELEMENTS},
listed AS (SELECT e.* FROM elements e JOIN chosen c ON c.feed = e.feed AND c.snapshot_file_id = e.file_id),
stops AS (
  SELECT * FROM (SELECT position, {_integer('stop_id')}, {_text('stop_name')}, {_decimal('stop_lat')}, {_decimal('stop_lon')}
                 FROM listed WHERE feed = 'stops')
  QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY position) = 1
),
stop_times AS (
  SELECT {_text('trip_id')}, {_integer('stop_id')}, {_integer('stop_sequence')} FROM listed WHERE feed = 'stop_times'
),
{FACT_CTES}
SELECT * FROM fsa
"""

# Every view's columns in alphabetical order.
SILVER_SQL_VIEWS = f"""
SELECT 'stops' AS view_name, count(*) AS rows,
       ['location_type', 'stop_code', 'stop_desc', 'stop_id', 'stop_lat', 'stop_lon', 'stop_name'] AS columns FROM stops
UNION ALL SELECT 'trips', count(*), ['direction_id', 'route_id', 'shape_id', 'trip_headsign', 'trip_id'] FROM trips
UNION ALL SELECT 'stop_times', count(*), ['stop_id', 'stop_sequence', 'trip_id'] FROM stop_times
UNION ALL SELECT 'fact_vehicle_speed', count(*),
       ['date_key', 'hour', 'latitude', 'longitude', 'route_id', 'speed', 'timestamp', 'trip_id', 'vehicle_id']
FROM ({FACT_VEHICLE_SPEED})
UNION ALL SELECT 'fact_arrivals', count(*),
       ['arrival_timestamp', 'date_key', 'distance_m', 'hour', 'prev_arrival', 'route_id', 'stop_id', 'stop_name',
        'stop_sequence', 'trip_id', 'vehicle_id']
FROM (WITH {FACT_CTES} SELECT * FROM fsa)
"""

SILVER_TO_GOLD = f"""
SELECT 'agg_speed_hourly' AS table_name, count(*) AS rows FROM ({SPEED_RANGE_HOURLY})
UNION ALL SELECT 'agg_arrivals_daily', count(*) FROM ({HEADWAY_DAILY})
UNION ALL SELECT 'inferred_schedule', count(*) FROM ({INFERRED_SCHEDULE})
"""

# Holds while each date's rows take less than one file's target size.
BRONZE_COMPACTION = """
SELECT _ingest_date, count(*) AS rows, count(DISTINCT _ingest_ts) AS flushes,
       count(DISTINCT _ingest_ts) AS files_before, CAST(1 AS BIGINT) AS files_after
FROM vehicle_positions GROUP BY _ingest_date
"""
