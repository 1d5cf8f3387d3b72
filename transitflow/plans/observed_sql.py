"""Reference SQL (DuckDB dialect) for service as it ran."""

from transitflow.plans.silver_sql import FACT_CTES, distance_m_sql, instant_sql, local_date_sql, local_hour_sql, local_us_sql

OBSERVED_CTES = f"""
{FACT_CTES},
linked AS (
  SELECT *, coalesce(trip_id = lag(trip_id) OVER w AND stop_sequence > lag(stop_sequence) OVER w
                     AND arrival_timestamp <= lag(arrival_timestamp) OVER w + INTERVAL 30 MINUTE, false) AS goes_on
  FROM fsa
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrival_timestamp, stop_sequence, stop_id)
),
drives AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id
      ORDER BY arrival_timestamp, stop_sequence, stop_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drive
  FROM linked
),
observed AS (
  SELECT *, min(arrival_timestamp) OVER (PARTITION BY vehicle_id, drive) AS trip_start
  FROM drives QUALIFY count(*) OVER (PARTITION BY vehicle_id, drive) > 1
)
"""

OBSERVED_TIMETABLE_EXPORT = f"""
WITH {OBSERVED_CTES},
dated AS (
  SELECT *, CAST({local_date_sql('trip_start')} - CASE WHEN {local_hour_sql('trip_start')} = 0 THEN 1 ELSE 0 END AS DATE) AS service_date
  FROM observed
),
counted AS (
  SELECT *, CAST(floor({local_us_sql('arrival_timestamp')} / 1000000.0) AS BIGINT)
            - 86400 * date_diff('day', DATE '1970-01-01', service_date) AS s
  FROM dated
)
SELECT vehicle_id, trip_id, trip_start, stop_id, stop_sequence, service_date,
       printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) AS arrival_time
FROM counted
"""

# Service of 13 February 2026 from 06:00 to 01:00 local, which is UTC+02:00, from that day's busiest stop.
STOP_REACH_TIMES = f"""
WITH RECURSIVE {OBSERVED_CTES},
calls AS (
  SELECT vehicle_id, drive, stop_id, stop_sequence, arrival_timestamp AS t FROM observed
  WHERE arrival_timestamp >= TIMESTAMPTZ '2026-02-13 04:00:00+00' AND arrival_timestamp < TIMESTAMPTZ '2026-02-13 23:00:00+00'
),
reach(stop_id, t) AS (
  SELECT stop_id, TIMESTAMPTZ '2026-02-13 04:00:00+00' FROM (
    SELECT stop_id FROM fsa WHERE date_key = DATE '2026-02-13' GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1
  )
  UNION
  SELECT later.stop_id, later.t
  FROM reach JOIN calls boarded ON boarded.stop_id = reach.stop_id AND boarded.t >= reach.t
  JOIN calls later ON later.vehicle_id = boarded.vehicle_id AND later.drive = boarded.drive
                  AND later.stop_sequence > boarded.stop_sequence
)
SELECT stop_id, min(t) AS reached_at,
       (epoch_us(min(t)) - epoch_us(TIMESTAMPTZ '2026-02-13 04:00:00+00')) / 60000000.0 AS minutes
FROM reach GROUP BY stop_id
"""

LOST_ARRIVAL_RECOVERY = f"""
WITH {FACT_CTES},
lost AS (
  SELECT DISTINCT p.id AS vehicle_id, t.route_id, t.trip_id, p.latitude, p.longitude, {instant_sql('p.timestamp')} AS ts
  FROM vehicle_positions p JOIN trips t ON t.route_id = p.route_id
  WHERE p.trip_id IS NULL OR p.trip_id NOT IN (SELECT trip_id FROM trips)
),
tried AS (
  SELECT DISTINCT l.vehicle_id, l.route_id, l.trip_id, v.stop_id, v.stop_sequence, l.ts
  FROM lost l JOIN visits v ON v.trip_id = l.trip_id JOIN stops s ON s.stop_id = v.stop_id
  WHERE l.ts IS NOT NULL AND {distance_m_sql('l.latitude', 'l.longitude', 's.stop_lat', 's.stop_lon')} < 20
),
candidates AS (
  SELECT * FROM tried
  QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY vehicle_id, trip_id, stop_id ORDER BY ts) + INTERVAL 25 MINUTE, true)
),
together AS (
  SELECT vehicle_id, route_id, trip_id, stop_id, stop_sequence, ts AS t, true AS found FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.vehicle_id = c.vehicle_id AND h.stop_id = c.stop_id
                    AND h.timestamp BETWEEN c.ts - INTERVAL 25 MINUTE AND c.ts + INTERVAL 25 MINUTE)
  UNION ALL SELECT vehicle_id, route_id, trip_id, stop_id, stop_sequence, arrival_timestamp, false FROM fsa
),
cuts AS (
  SELECT *, coalesce(stop_sequence > lag(stop_sequence) OVER w AND t <= lag(t) OVER w + INTERVAL 30 MINUTE, false) AS goes_on
  FROM together WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY t, stop_sequence, stop_id)
),
pieces AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY vehicle_id, trip_id ORDER BY t, stop_sequence, stop_id
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece
  FROM cuts
)
SELECT vehicle_id, route_id, trip_id, stop_id, stop_sequence, t AS arrival_timestamp FROM (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id, trip_id, piece) AS n FROM pieces
) WHERE found AND n >= 3
"""

TRIP_SHAPE_INFERENCE = f"""
WITH {FACT_CTES},
seq AS (
  SELECT *, lag(arrival_timestamp) OVER w AS p_ts, lag(stop_sequence) OVER w AS p_seq, lag(stop_id) OVER w AS p_stop, lag(trip_id) OVER w AS p_trip
  FROM fsa WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrival_timestamp, stop_sequence, stop_id)
),
placed AS (SELECT stop_id, stop_lat, stop_lon FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND NOT (stop_lat = 0 AND stop_lon = 0)),
driven AS (
  SELECT q.trip_id, q.p_stop AS from_stop_id, q.stop_id AS to_stop_id, f.latitude, f.longitude,
         {distance_m_sql('a.stop_lat', 'a.stop_lon', 'f.latitude', 'f.longitude')} AS done,
         {distance_m_sql('f.latitude', 'f.longitude', 'b.stop_lat', 'b.stop_lon')} AS left_m
  FROM seq q JOIN placed a ON a.stop_id = q.p_stop JOIN placed b ON b.stop_id = q.stop_id
  JOIN fvs f ON f.vehicle_id = q.vehicle_id AND f.trip_id = q.trip_id AND f.timestamp BETWEEN q.p_ts AND q.arrival_timestamp
  WHERE q.p_trip = q.trip_id AND q.stop_sequence = q.p_seq + 1 AND q.arrival_timestamp <= q.p_ts + INTERVAL 30 MINUTE
    AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND NOT (f.latitude = 0 AND f.longitude = 0)
),
points AS (
  SELECT trip_id, from_stop_id, to_stop_id,
         CAST(least(floor(CASE WHEN done + left_m > 0 THEN 10 * (done / (done + left_m)) ELSE 0 END), 9) AS INTEGER) AS tenth,
         median(latitude) AS shape_pt_lat, median(longitude) AS shape_pt_lon, count(*) AS pings
  FROM driven GROUP BY ALL
)
SELECT p.trip_id, from_stop_id, to_stop_id, tenth,
       CAST(row_number() OVER (PARTITION BY p.trip_id ORDER BY v.stop_sequence, from_stop_id, to_stop_id, tenth) AS INTEGER) AS shape_pt_sequence,
       shape_pt_lat, shape_pt_lon, pings
FROM points p JOIN visits v ON v.trip_id = p.trip_id AND v.stop_id = p.from_stop_id
"""
