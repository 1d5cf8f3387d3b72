"""Reference SQL (DuckDB dialect) for the gold reports and serving queries."""

from transitflow.plans.silver_sql import (
    FACT_CTES,
    local_minutes_sql,
    weekend_sql,
)

_SPEED_GROUPS = """
SELECT route_id, hour, date_key, CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week,
       CAST(month(date_key) AS INTEGER) AS month, TRY_CAST(avg(speed) AS DECIMAL(4,1)) AS avg_speed,
       {weekend} AS is_weekend, count(*) AS sample_count {extra}
FROM fvs GROUP BY route_id, date_key, hour
"""

AGG_SPEED_HOURLY = f"WITH {FACT_CTES} " + _SPEED_GROUPS.format(weekend=weekend_sql("date_key"), extra="")

SPEED_RANGE_HOURLY = f"WITH {FACT_CTES} " + _SPEED_GROUPS.format(
    weekend=weekend_sql("date_key"),
    extra=", min(speed) AS min_speed, max(speed) AS max_speed, count(*) AS reading_count",
)

DAILY_CTE = f"""
{FACT_CTES},
daily AS (
  SELECT stop_id, route_id, date_key AS arrival_date, count(*) AS actual_arrivals,
         count(DISTINCT vehicle_id) AS vehicles_serving, min(arrival_timestamp) AS first_arrival,
         max(arrival_timestamp) AS last_arrival
  FROM fsa GROUP BY stop_id, route_id, date_key
),
headway AS (
  SELECT *, CASE WHEN actual_arrivals > 1 THEN round(
      (epoch_us(last_arrival) - epoch_us(first_arrival)) / 60000000.0 / (actual_arrivals - 1), 1) END
      AS avg_headway_minutes
  FROM daily
)
"""

AGG_ARRIVALS_DAILY = f"WITH {DAILY_CTE} SELECT * FROM daily"

HEADWAY_DAILY = f"WITH {DAILY_CTE} SELECT * FROM headway"

SCHEDULE_CTE = f"""
{FACT_CTES},
numbered AS (
  SELECT a.vehicle_id, a.route_id, a.stop_id, s.stop_name, a.date_key, a.arrival_timestamp,
         {weekend_sql('a.date_key')} AS is_weekend,
         {local_minutes_sql('a.arrival_timestamp')} AS minutes_of_day,
         CAST(row_number() OVER (PARTITION BY a.route_id, a.stop_id, a.date_key
              ORDER BY a.arrival_timestamp, a.vehicle_id) AS INTEGER) AS trip_sequence
  FROM fsa a JOIN stops s ON a.stop_id = s.stop_id
),
schedule AS (
  SELECT route_id, stop_id, stop_name, trip_sequence, is_weekend,
         lpad(CAST(CAST(floor(avg(minutes_of_day) / 60) AS INTEGER) AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(CAST(floor(avg(minutes_of_day) % 60) AS INTEGER) AS VARCHAR), 2, '0') AS avg_arrival_time,
         count(*) AS sample_count, round(stddev_samp(minutes_of_day), 1) AS stddev_minutes
  FROM numbered GROUP BY route_id, stop_id, stop_name, trip_sequence, is_weekend
)
"""

INFERRED_SCHEDULE = f"WITH {SCHEDULE_CTE} SELECT * FROM schedule"

SCHEDULE_DEVIATION = f"""
WITH {SCHEDULE_CTE}
SELECT vehicle_id, stop_id, arrival_timestamp, route_id, trip_sequence, minutes_of_day,
       avg(minutes_of_day) OVER w AS mean_minutes, minutes_of_day - avg(minutes_of_day) OVER w AS deviation_minutes
FROM numbered WINDOW w AS (PARTITION BY route_id, stop_id, trip_sequence, is_weekend)
"""

DATA_QUALITY_SUMMARY = f"""
WITH {FACT_CTES},
v AS (SELECT date_key, count(DISTINCT vehicle_id) AS vehicles FROM fvs WHERE date_key IS NOT NULL GROUP BY 1),
a AS (SELECT date_key, count(DISTINCT stop_id) AS stops, count(*) AS arrivals FROM fsa GROUP BY 1)
SELECT v.date_key, vehicles, coalesce(stops, 0) AS stops, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) / vehicles AS arrivals_per_vehicle
FROM v LEFT JOIN a ON v.date_key = a.date_key
"""

FLEET_ACTIVITY_HOURLY = f"""
WITH {FACT_CTES}
SELECT route_id, date_key, hour, count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings
FROM fvs WHERE date_key IS NOT NULL GROUP BY route_id, date_key, hour
"""

ROUTE_DAILY_SERVICE = f"""
WITH {FACT_CTES},
f AS (SELECT route_id, date_key, count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings,
             avg(speed) AS avg_speed
      FROM fvs WHERE route_id IS NOT NULL AND date_key IS NOT NULL GROUP BY 1, 2),
a AS (SELECT route_id, date_key, count(*) AS arrivals, count(DISTINCT stop_id) AS stops_served FROM fsa GROUP BY 1, 2)
SELECT f.route_id, f.date_key, vehicles, pings, avg_speed, coalesce(arrivals, 0) AS arrivals,
       coalesce(stops_served, 0) AS stops_served
FROM f LEFT JOIN a ON f.route_id = a.route_id AND f.date_key = a.date_key
"""

VEHICLE_DAILY_SUMMARY = f"""
WITH {FACT_CTES},
base AS (SELECT vehicle_id, date_key, count(*) AS pings, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
                avg(speed) AS avg_speed FROM fvs WHERE date_key IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT vehicle_id, date_key,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))) AS km
  FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
        FROM fvs WHERE date_key IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND NOT (latitude = 0 AND longitude = 0)
        WINDOW w AS (PARTITION BY vehicle_id, date_key ORDER BY timestamp, latitude, longitude))
),
dist AS (SELECT vehicle_id, date_key, sum(coalesce(km, 0)) AS distance_km FROM steps GROUP BY 1, 2),
arr AS (SELECT vehicle_id, date_key, count(*) AS arrivals FROM fsa GROUP BY 1, 2)
SELECT b.vehicle_id, b.date_key, pings, first_seen, last_seen, avg_speed, coalesce(distance_km, 0.0) AS distance_km,
       coalesce(arrivals, 0) AS arrivals
FROM base b LEFT JOIN dist d ON b.vehicle_id = d.vehicle_id AND b.date_key = d.date_key
LEFT JOIN arr a ON b.vehicle_id = a.vehicle_id AND b.date_key = a.date_key
"""

HOURLY_ARRIVAL_PROFILE = f"""
WITH {FACT_CTES},
days AS (SELECT {weekend_sql('date_key')} AS is_weekend, count(DISTINCT date_key) AS days FROM fvs GROUP BY 1),
c AS (SELECT route_id, stop_id, {weekend_sql('date_key')} AS is_weekend, hour, count(*) AS arrivals
      FROM fsa GROUP BY ALL)
SELECT route_id, stop_id, c.is_weekend, hour, arrivals, arrivals / days AS per_day
FROM c LEFT JOIN days d ON c.is_weekend = d.is_weekend
"""

SPEED_PROFILE_BY_DAYTYPE = f"""
WITH {FACT_CTES}
SELECT route_id, {weekend_sql('date_key')} AS is_weekend, hour, count(*) AS readings,
       count(DISTINCT date_key) AS days, avg(speed) AS mean_speed, stddev_samp(speed) AS stddev_speed,
       avg(CASE WHEN speed > 0 THEN 1.0 ELSE 0.0 END) AS moving_share
FROM fvs WHERE route_id IS NOT NULL AND hour IS NOT NULL AND speed IS NOT NULL AND speed BETWEEN 0 AND 150
GROUP BY ALL
"""

SPEED_GRID_HEATMAP = f"""
WITH {FACT_CTES}
SELECT CAST(floor(latitude / 0.005) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.005) AS BIGINT) AS cell_lon,
       hour, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed
FROM fvs WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND hour IS NOT NULL AND speed IS NOT NULL
  AND speed BETWEEN 0 AND 150 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
"""

STOP_BUSIEST_TOPK = f"""
WITH {FACT_CTES},
per AS (SELECT date_key, stop_id, count(*) AS arrivals, count(DISTINCT route_id) AS routes FROM fsa GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY date_key ORDER BY arrivals DESC, stop_id) AS INTEGER) AS rank
           FROM per)
SELECT r.date_key, r.rank, r.stop_id, s.stop_name, r.arrivals, r.routes
FROM ranked r LEFT JOIN stops s ON r.stop_id = s.stop_id WHERE r.rank <= 10
"""

STOPS_WITHOUT_ARRIVALS = f"""
WITH {FACT_CTES},
ran AS (SELECT DISTINCT trip_id, date_key FROM fvs WHERE date_key IS NOT NULL)
SELECT r.trip_id, r.date_key, v.stop_id, v.stop_sequence, s.stop_name
FROM ran r JOIN visits v ON r.trip_id = v.trip_id
JOIN stops s ON v.stop_id = s.stop_id AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM fsa a WHERE a.trip_id = r.trip_id AND a.stop_id = v.stop_id
                  AND a.date_key = r.date_key)
"""

TRIP_RUNS = f"""
WITH {FACT_CTES},
o AS (
  SELECT *, lag(timestamp) OVER w AS pts, lag(trip_id) OVER w AS ptrip
  FROM fvs WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp ASC NULLS FIRST, trip_id ASC NULLS FIRST,
               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, speed ASC NULLS FIRST)
),
s AS (
  SELECT *, sum(CASE WHEN pts IS NULL OR trip_id IS DISTINCT FROM ptrip
                     OR timestamp > pts + INTERVAL 25 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY timestamp ASC NULLS FIRST, trip_id ASC NULLS FIRST,
                  latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, speed ASC NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM o
),
runs AS (SELECT vehicle_id, run_no, min(trip_id) AS trip_id, min(timestamp) AS run_start, max(timestamp) AS run_end,
                count(*) AS pings FROM s GROUP BY 1, 2),
pattern AS (SELECT v.trip_id, count(*) AS pattern_stops FROM visits v JOIN stops st ON v.stop_id = st.stop_id
            GROUP BY 1)
SELECT r.vehicle_id, r.trip_id, r.run_start, r.run_end, r.pings,
       (SELECT count(DISTINCT a.stop_id) FROM fsa a WHERE a.vehicle_id = r.vehicle_id AND a.trip_id = r.trip_id
          AND a.arrival_timestamp BETWEEN r.run_start AND r.run_end) AS stops_reached,
       coalesce(p.pattern_stops, 0) AS pattern_stops
FROM runs r LEFT JOIN pattern p ON r.trip_id = p.trip_id
"""

ROUTE_TIMETABLE = f"""
WITH {SCHEDULE_CTE}
SELECT stop_name, list(avg_arrival_time ORDER BY trip_sequence, stop_id) AS times
FROM schedule WHERE route_id = 22 AND is_weekend = 0 GROUP BY stop_name
"""

ROUTE_ARRIVALS = f"""
WITH {DAILY_CTE}
SELECT stop_id, arrival_date AS date_key, actual_arrivals, vehicles_serving, first_arrival, last_arrival,
       avg_headway_minutes
FROM headway WHERE route_id = 22 AND arrival_date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
ORDER BY date_key, stop_id
"""

ROUTE_SPEED = f"""
SELECT hour, date_key, avg_speed, min_speed, max_speed, reading_count FROM ({SPEED_RANGE_HOURLY})
WHERE route_id = 22 AND date_key BETWEEN DATE '2026-02-09' AND DATE '2026-02-15' ORDER BY date_key, hour
"""

STOP_TIMETABLE = f"""
WITH {SCHEDULE_CTE},
busiest AS (SELECT stop_id FROM fsa GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1)
SELECT route_id, is_weekend, list(avg_arrival_time ORDER BY trip_sequence) AS times, sum(sample_count) AS samples
FROM schedule WHERE stop_id = (SELECT stop_id FROM busiest) GROUP BY route_id, is_weekend
"""

ROUTE_TREND_REPORT = f"""
WITH {FACT_CTES},
service AS (
  SELECT route_id, CAST(date_trunc('week', date_key) AS DATE) AS period_start, count(DISTINCT date_key) AS days,
         count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
  FROM fvs WHERE route_id IS NOT NULL AND date_key IS NOT NULL GROUP BY 1, 2
),
reached AS (SELECT route_id, CAST(date_trunc('week', date_key) AS DATE) AS period_start, count(*) AS n FROM fsa GROUP BY 1, 2),
weeks AS (
  SELECT s.*, coalesce(n, 0) AS arrivals, coalesce(n, 0) / days AS arrivals_per_day
  FROM service s LEFT JOIN reached USING (route_id, period_start)
)
SELECT w.route_id, w.period_start, w.days, w.vehicles, w.avg_speed, w.arrivals, w.arrivals_per_day,
       CASE WHEN b.arrivals_per_day > 0 THEN 100 * (w.arrivals_per_day / b.arrivals_per_day - 1) END AS arrivals_change_pct,
       w.avg_speed - b.avg_speed AS speed_change
FROM weeks w LEFT JOIN weeks b ON b.route_id = w.route_id AND b.period_start = w.period_start - INTERVAL 7 DAY
"""
