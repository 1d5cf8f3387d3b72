"""Reference SQL (DuckDB dialect) for the silver facts, over the stored tables as views.

Each constant states what one query returns, written independently of the
DataFrame plan, and the tests compare the two.  Fragments shared by several
statements are composed below.
"""

# ISO-8601 instant with 'Z' or a signed HH:MM offset; other text gives NULL.
ISO_INSTANT_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def instant_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{ISO_INSTANT_REGEX}') THEN try_cast({col} AS TIMESTAMPTZ) END)"


def local_us_sql(ts: str) -> str:
    return f"(epoch_us({ts}) + 7200000000)"


def local_date_sql(ts: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor({local_us_sql(ts)} / 86400000000.0) AS INTEGER) AS DATE)"


def local_hour_sql(ts: str) -> str:
    return f"CAST(floor((({local_us_sql(ts)} % 86400000000) + 86400000000) % 86400000000 / 3600000000.0) AS INTEGER)"


def local_minutes_sql(ts: str) -> str:
    return f"CAST(floor((({local_us_sql(ts)} % 86400000000) + 86400000000) % 86400000000 / 60000000.0) AS INTEGER)"


def weekend_sql(d: str) -> str:
    return f"(CASE WHEN dayofweek({d}) IN (0, 6) THEN 1 ELSE 0 END)"


def haversine_a_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )


def distance_m_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = haversine_a_sql(lat1, lon1, lat2, lon2)
    return f"(2 * 6371000.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


def distance_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = haversine_a_sql(lat1, lon1, lat2, lon2)
    return f"(2 * 6371.0 * asin(sqrt({a})))"


PING_DEDUP = """
SELECT DISTINCT id, route_id, trip_id, latitude, longitude, speed, timestamp
FROM vehicle_positions WHERE trip_id IS NOT NULL
"""

FACT_VEHICLE_SPEED = f"""
SELECT id AS vehicle_id, route_id, trip_id, latitude, longitude, speed, ts AS timestamp,
       {local_hour_sql('ts')} AS hour, {local_date_sql('ts')} AS date_key
FROM (SELECT *, {instant_sql('timestamp')} AS ts FROM ({PING_DEDUP}))
"""

STOP_PATTERN_DEDUP = """
SELECT trip_id, stop_id, min(stop_sequence) AS stop_sequence FROM stop_times GROUP BY trip_id, stop_id
"""

# Common table expressions: the speed fact, geofence hits and the arrival fact.
FACT_CTES = f"""
fvs AS ({FACT_VEHICLE_SPEED}),
visits AS ({STOP_PATTERN_DEDUP}),
cand AS (
  SELECT f.vehicle_id, f.route_id, f.trip_id, f.timestamp, f.latitude, f.longitude,
         v.stop_id, v.stop_sequence, s.stop_name, s.stop_lat, s.stop_lon,
         {distance_m_sql('f.latitude', 'f.longitude', 's.stop_lat', 's.stop_lon')} AS distance_m,
         {distance_km_sql('f.latitude', 'f.longitude', 's.stop_lat', 's.stop_lon')} AS distance_km
  FROM fvs f JOIN visits v ON f.trip_id = v.trip_id JOIN stops s ON v.stop_id = s.stop_id
),
hits AS (SELECT * FROM cand WHERE distance_m < 20 AND timestamp IS NOT NULL),
lagged AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY vehicle_id, stop_id
      ORDER BY timestamp ASC NULLS FIRST, distance_m ASC NULLS FIRST, trip_id ASC NULLS FIRST,
               route_id ASC NULLS FIRST) AS prev_ts
  FROM hits
),
fsa AS (
  SELECT vehicle_id, route_id, trip_id, stop_id, stop_name, stop_sequence, timestamp AS arrival_timestamp,
         {local_hour_sql('timestamp')} AS hour, {local_date_sql('timestamp')} AS date_key, distance_m,
         prev_ts AS prev_arrival
  FROM lagged WHERE prev_ts IS NULL OR timestamp > prev_ts + INTERVAL 25 MINUTE
)
"""

TRIP_STOP_CANDIDATES = f"""
WITH {FACT_CTES}
SELECT vehicle_id, trip_id, timestamp, stop_id, stop_sequence, distance_m, distance_km FROM cand
"""

GEOFENCE_HITS = f"""
WITH {FACT_CTES}
SELECT vehicle_id, route_id, trip_id, stop_id, stop_sequence, timestamp, distance_m FROM hits
"""

FACT_STOP_ARRIVAL = f"""
WITH {FACT_CTES}
SELECT * FROM fsa
"""

ARRIVALS_WITHOUT_PREV = f"""
WITH {FACT_CTES}
SELECT vehicle_id, route_id, trip_id, stop_id, stop_name, stop_sequence, arrival_timestamp, hour, date_key,
       distance_m FROM fsa
"""

TRIP_SEQUENCE = f"""
WITH {FACT_CTES}
SELECT vehicle_id, route_id, stop_id, date_key, arrival_timestamp,
       CAST(row_number() OVER (PARTITION BY route_id, stop_id, date_key
            ORDER BY arrival_timestamp, vehicle_id) AS INTEGER) AS trip_sequence
FROM fsa
"""

STOP_DWELL_TIMES = f"""
WITH {FACT_CTES},
marked AS (
  SELECT *, (prev_ts IS NULL OR timestamp > prev_ts + INTERVAL 25 MINUTE) AS is_arrival FROM lagged
),
visit AS (
  SELECT *, max(CASE WHEN is_arrival THEN timestamp END) OVER (PARTITION BY vehicle_id, stop_id
      ORDER BY timestamp ASC NULLS FIRST, distance_m ASC NULLS FIRST, trip_id ASC NULLS FIRST,
               route_id ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_start
  FROM marked
)
SELECT vehicle_id, stop_id,
       max(CASE WHEN is_arrival THEN route_id END) AS route_id,
       visit_start AS arrival_timestamp, max(timestamp) AS last_hit, count(*) AS hits,
       CAST(floor((epoch_us(max(timestamp)) - epoch_us(visit_start)) / 1000000.0) AS BIGINT) AS dwell_seconds
FROM visit GROUP BY vehicle_id, stop_id, visit_start
"""

SEGMENTS_CTE = f"""
{FACT_CTES},
seq AS (
  SELECT *, lag(arrival_timestamp) OVER w AS p_ts, lag(stop_sequence) OVER w AS p_seq,
         lag(stop_id) OVER w AS p_stop, lag(trip_id) OVER w AS p_trip, lag(route_id) OVER w AS p_route
  FROM fsa
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrival_timestamp ASC NULLS FIRST,
               stop_sequence ASC NULLS FIRST, stop_id ASC NULLS FIRST)
),
seg AS (
  SELECT trip_id, p_route AS route_id, p_stop AS from_stop_id, stop_id AS to_stop_id, p_ts AS depart_ts,
         (epoch_us(arrival_timestamp) - epoch_us(p_ts)) / 1000000.0 AS seconds
  FROM seq
  WHERE p_trip = trip_id AND stop_sequence = p_seq + 1
    AND (epoch_us(arrival_timestamp) - epoch_us(p_ts)) / 1000000.0 <= 1800
)
"""

SEGMENT_TRAVEL_TIMES = f"""
WITH {SEGMENTS_CTE}
SELECT trip_id, from_stop_id, to_stop_id, {weekend_sql(local_date_sql('depart_ts'))} AS is_weekend,
       {local_hour_sql('depart_ts')} AS hour, count(*) AS trips, avg(seconds) AS mean_seconds,
       CAST(trunc(min(seconds)) AS BIGINT) AS min_seconds, CAST(trunc(max(seconds)) AS BIGINT) AS max_seconds
FROM seg GROUP BY ALL
"""

HEADWAY_REGULARITY = f"""
WITH {FACT_CTES},
g AS (
  SELECT route_id, stop_id, date_key,
         (epoch_us(arrival_timestamp) - epoch_us(lag(arrival_timestamp) OVER w)) / 60000000.0 AS h,
         vehicle_id <> lag(vehicle_id) OVER w AS other_vehicle
  FROM fsa
  WINDOW w AS (PARTITION BY route_id, stop_id, date_key ORDER BY arrival_timestamp, vehicle_id)
)
SELECT route_id, stop_id, date_key, count(*) AS headways, avg(h) AS mean_minutes, max(h) AS max_minutes,
       stddev_samp(h) AS stddev_minutes, count(*) FILTER (WHERE h < 2 AND other_vehicle) AS bunched
FROM g WHERE h IS NOT NULL GROUP BY route_id, stop_id, date_key
"""

CALENDAR_FEATURES = f"""
SELECT timestamp, ts AS instant, {local_hour_sql('ts')} AS hour, {local_date_sql('ts')} AS date_key,
       CAST(dayofweek({local_date_sql('ts')}) + 1 AS INTEGER) AS day_of_week,
       CAST(month({local_date_sql('ts')}) AS INTEGER) AS month,
       {local_minutes_sql('ts')} AS minutes_of_day,
       {weekend_sql(local_date_sql('ts'))} AS is_weekend
FROM (SELECT DISTINCT timestamp, {instant_sql('timestamp')} AS ts FROM vehicle_positions WHERE timestamp IS NOT NULL)
"""

OPERATING_HOURS_FILTER = f"""
SELECT * FROM vehicle_positions
WHERE {local_hour_sql(instant_sql('timestamp'))} >= 6 OR {local_hour_sql(instant_sql('timestamp'))} < 1
"""

SPEED_VALIDATION = f"""
SELECT * FROM ({FACT_VEHICLE_SPEED}) WHERE speed IS NOT NULL AND speed BETWEEN 0 AND 120
"""

POSITION_CHANGE_FILTER = f"""
SELECT vehicle_id, route_id, trip_id, latitude, longitude, speed, timestamp, hour, date_key FROM (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, row_number() OVER w AS rn
  FROM ({FACT_VEHICLE_SPEED}) WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp ASC NULLS FIRST, latitude ASC NULLS FIRST,
               longitude ASC NULLS FIRST, speed ASC NULLS FIRST, route_id ASC NULLS FIRST, trip_id ASC NULLS FIRST)
) WHERE rn = 1 OR latitude IS DISTINCT FROM plat OR longitude IS DISTINCT FROM plon
"""

PING_VALIDATION = f"""
SELECT * FROM (
  SELECT v.*, CASE
    WHEN v.trip_id IS NULL THEN 'no_trip'
    WHEN v.trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
    WHEN {instant_sql('v.timestamp')} IS NULL THEN 'no_time'
    WHEN v.latitude IS NULL OR v.longitude IS NULL THEN 'no_position'
    WHEN v.latitude = 0 AND v.longitude = 0 THEN 'zero_position'
    WHEN v.latitude < -90 OR v.latitude > 90 THEN 'bad_latitude'
    WHEN v.longitude < -180 OR v.longitude > 180 THEN 'bad_longitude'
    WHEN v.speed IS NULL OR v.speed < 0 OR v.speed > 150 THEN 'bad_speed'
  END AS reason
  FROM vehicle_positions v
) WHERE reason IS NOT NULL
"""

VEHICLE_LATEST_POSITION = f"""
SELECT id AS vehicle_id, route_id, trip_id, latitude, longitude, speed, ts AS instant, _ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, _ingest_ts DESC, speed DESC NULLS LAST,
         latitude DESC, longitude DESC) AS rn
  FROM (SELECT *, {instant_sql('timestamp')} AS ts FROM vehicle_positions)
  WHERE ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE rn = 1
"""

VEHICLE_REPORTING_GAPS = f"""
SELECT id AS vehicle_id, p AS gap_start, ts AS gap_end,
       CAST(trunc((epoch_us(ts) - epoch_us(p)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM (
  SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS p
  FROM (SELECT DISTINCT id, {instant_sql('timestamp')} AS ts FROM vehicle_positions) WHERE ts IS NOT NULL
) WHERE p IS NOT NULL AND (epoch_us(ts) - epoch_us(p)) / 1000000.0 > 300
"""

LATE_PING_REPORT = f"""
SELECT _ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE {local_date_sql('ts')} <> _ingest_date) AS late_rows,
       count(*) FILTER (WHERE delay > 3600) AS over_1h, count(*) FILTER (WHERE delay > 86400) AS over_1d,
       count(*) FILTER (WHERE delay < 0) AS future_rows, max(delay) AS max_delay_s,
       min({local_date_sql('ts')}) AS min_fix_date
FROM (
  SELECT _ingest_date, ts, (epoch_us(_ingest_ts) - epoch_us(ts)) / 1000000.0 AS delay
  FROM (SELECT *, {instant_sql('timestamp')} AS ts FROM vehicle_positions) WHERE ts IS NOT NULL
) GROUP BY _ingest_date
"""

DUPLICATE_PING_REPORT = """
WITH r AS (
  SELECT id, _ingest_date, route_id, trip_id, latitude, longitude, speed, timestamp, count(*) AS n
  FROM vehicle_positions GROUP BY ALL
),
t AS (
  SELECT id, _ingest_date, timestamp, count(*) AS reports, sum(n) AS n FROM r GROUP BY ALL
)
SELECT id, _ingest_date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(reports) AS BIGINT) AS distinct_reports,
       CAST(sum(n) - sum(reports) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND reports > 1) AS conflicts
FROM t GROUP BY id, _ingest_date
"""

OFF_ROUTE_PINGS = f"""
WITH {FACT_CTES},
placed AS (
  SELECT c.*, row_number() OVER (PARTITION BY vehicle_id, route_id, trip_id, latitude, longitude, speed, timestamp
                                 ORDER BY distance_m, stop_id) AS rn
  FROM (SELECT f.*, v.stop_id,
               {distance_m_sql('f.latitude', 'f.longitude', 's.stop_lat', 's.stop_lon')} AS distance_m
        FROM fvs f JOIN visits v ON f.trip_id = v.trip_id JOIN stops s ON v.stop_id = s.stop_id
        WHERE f.timestamp IS NOT NULL AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
          AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL) c
),
mult AS (
  SELECT vehicle_id, route_id, trip_id, latitude, longitude, speed, timestamp, count(*) AS k
  FROM fvs GROUP BY ALL
)
SELECT p.vehicle_id, p.trip_id, p.timestamp, p.latitude, p.longitude, p.stop_id AS nearest_stop_id,
       p.distance_m AS nearest_m
FROM placed p
JOIN mult m ON p.vehicle_id = m.vehicle_id AND p.route_id IS NOT DISTINCT FROM m.route_id
  AND p.trip_id = m.trip_id AND p.latitude = m.latitude AND p.longitude = m.longitude
  AND p.speed IS NOT DISTINCT FROM m.speed AND p.timestamp = m.timestamp,
  range(m.k) AS r(i)
WHERE p.rn = 1 AND p.distance_m > 1000
"""

SEGMENT_TIME_REGRESSION = f"""
WITH {SEGMENTS_CTE},
d AS (
  SELECT s.route_id, s.seconds,
         {distance_m_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} AS distance_m
  FROM seg s JOIN stops a ON a.stop_id = s.from_stop_id JOIN stops b ON b.stop_id = s.to_stop_id
)
SELECT route_id, count(*) AS n, regr_intercept(seconds, distance_m) AS intercept_s,
       regr_slope(seconds, distance_m) AS seconds_per_m, regr_r2(seconds, distance_m) AS r2
FROM d WHERE distance_m IS NOT NULL GROUP BY route_id HAVING count(*) >= 3 AND var_pop(distance_m) > 0
"""
