"""Reference SQL (DuckDB dialect) for the network views and checks."""

from transitflow.plans.silver_sql import STOP_PATTERN_DEDUP, distance_m_sql

ROUTE_STOP_SEQUENCE = f"""
SELECT t.route_id, r.route_short_name, v.trip_id, t.direction_id, t.trip_headsign, v.stop_sequence, v.stop_id,
       s.stop_name, s.stop_lat, s.stop_lon
FROM ({STOP_PATTERN_DEDUP}) v JOIN trips t ON v.trip_id = t.trip_id
LEFT JOIN routes r ON t.route_id = r.route_id LEFT JOIN stops s ON v.stop_id = s.stop_id
"""

NETWORK_INTEGRITY_CHECK = """
SELECT DISTINCT * FROM (
  SELECT 'stop_times' AS table_name, 'missing_stop' AS problem, CAST(stop_id AS VARCHAR) AS item FROM stop_times
    WHERE stop_id NOT IN (SELECT stop_id FROM stops)
  UNION ALL SELECT 'stop_times', 'missing_trip', trip_id FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips)
  UNION ALL SELECT 'stop_times', 'repeated_row', trip_id || '|' || stop_id || '|' || stop_sequence FROM stop_times
    GROUP BY trip_id, stop_id, stop_sequence HAVING count(*) > 1
  UNION ALL SELECT 'stop_times', 'repeated_stop', trip_id || '|' || stop_id FROM stop_times
    GROUP BY trip_id, stop_id HAVING count(DISTINCT stop_sequence) > 1
  UNION ALL SELECT 'trips', 'missing_route', CAST(route_id AS VARCHAR) FROM trips
    WHERE route_id NOT IN (SELECT route_id FROM routes)
  UNION ALL SELECT 'trips', 'no_stop_times', trip_id FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM stop_times)
  UNION ALL SELECT 'stops', 'bad_coordinates', CAST(stop_id AS VARCHAR) FROM stops
    WHERE stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0)
)
"""

ROUTE_OVERLAP = """
WITH rs AS (SELECT DISTINCT t.route_id, st.stop_id FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id),
n AS (SELECT route_id, count(*) AS n FROM rs GROUP BY 1)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(DISTINCT a.stop_id) AS shared_stops,
       max(na.n) AS stops_a, max(nb.n) AS stops_b
FROM rs a JOIN rs b ON a.stop_id = b.stop_id AND a.route_id < b.route_id
JOIN n na ON na.route_id = a.route_id JOIN n nb ON nb.route_id = b.route_id
GROUP BY 1, 2
"""

STOP_AREA_COMPONENTS = f"""
WITH RECURSIVE nodes AS (
  SELECT stop_id, stop_lat, stop_lon FROM stops
  WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND NOT (stop_lat = 0 AND stop_lon = 0)
),
edges AS (
  SELECT a.stop_id AS src, b.stop_id AS dst FROM nodes a JOIN nodes b ON a.stop_id <> b.stop_id
  WHERE {distance_m_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} <= 60
),
reach(stop_id, other) AS (
  SELECT stop_id, stop_id FROM nodes
  UNION
  SELECT r.stop_id, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
lab AS (SELECT stop_id, min(other) AS area_id FROM reach GROUP BY 1)
SELECT stop_id, area_id, count(*) OVER (PARTITION BY area_id) AS area_size FROM lab
"""

TRANSFER_HOPS = f"""
WITH RECURSIVE v AS ({STOP_PATTERN_DEDUP}),
origin AS (SELECT stop_id FROM v GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1),
step AS (
  SELECT DISTINCT a.stop_id AS src, b.stop_id AS dst FROM v a JOIN v b
  ON a.trip_id = b.trip_id AND b.stop_sequence > a.stop_sequence
),
bfs(stop_id, hops) AS (
  SELECT stop_id, 0 FROM origin
  UNION
  SELECT s.dst, b.hops + 1 FROM bfs b JOIN step s ON s.src = b.stop_id WHERE b.hops < 64
)
SELECT stop_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY stop_id
"""

STOP_NAME_GROUPS = r"""
WITH n AS (
  SELECT stop_id, stop_name,
         lower(regexp_replace(regexp_replace(
           replace(replace(replace(replace(nfc_normalize(stop_name), 'ş', 'ș'), 'ţ', 'ț'), 'Ş', 'Ș'), 'Ţ', 'Ț'),
           '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
  FROM stops WHERE stop_name IS NOT NULL
)
SELECT name_key, count(*) AS stops, list(stop_id ORDER BY stop_id) AS stop_ids, count(DISTINCT stop_name) AS spellings
FROM n GROUP BY name_key HAVING count(*) >= 2
"""

TABLE_ROW_COUNTS = """
SELECT 'stops' AS table_name, count(*) AS rows FROM stops
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'stop_times', count(*) FROM stop_times
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'agency', count(*) FROM agency
UNION ALL SELECT 'vehicle_positions', count(*) FROM vehicle_positions
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
UNION ALL SELECT 'route_pages', count(*) FROM route_pages
"""
