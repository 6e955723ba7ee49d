"""DuckDB SQL for the output tables of the streaming jobs after all input is processed."""

from gridcast.domain import GREEN_TYPES
from gridcast.queries.ingestion_sql import CLOSING_HOUR, PARSE_POINT_FILES
from gridcast.queries.processing_sql import ON_HOUR
from gridcast.queries.surplus_sql import hourly_leaders_sql

TIMED_POINTS = f"""
SELECT *, {CLOSING_HOUR} AS ts, landed_at > ts + INTERVAL 3 HOUR AS is_late
FROM ({PARSE_POINT_FILES})
"""

STREAM_HOURLY_MASTERS = f"""
SELECT kind, zone_id, psr_type, ts, coalesce(sum(quantity), 0) AS quantity,
       count(*) AS n_points, count(*) FILTER (is_late) AS n_late
FROM ({TIMED_POINTS})
GROUP BY ALL
"""

STREAM_DISTINCT_POINTS = f"""
SELECT DISTINCT zone_id, area_id, psr_type, end_time, quantity
FROM ({PARSE_POINT_FILES})
WHERE kind = 'generation'
"""

_ON_TIME_SURPLUS = f"""
SELECT zone_id, ts, coalesce(sum(quantity) FILTER (psr_type IN {GREEN_TYPES}), 0) AS green_mw,
       sum(quantity) FILTER (kind = 'load') AS load_mw, green_mw - load_mw AS surplus
FROM ({TIMED_POINTS})
WHERE NOT is_late
GROUP BY zone_id, ts
"""
STREAM_SURPLUS_LEADER = f"""
SELECT ts, target, surplus, n_zones FROM ({hourly_leaders_sql(_ON_TIME_SURPLUS)})
"""

STREAM_REPORTING_SESSIONS = f"""
WITH pauses AS (
    SELECT zone_id, end_time,
           end_time - lag(end_time) OVER (PARTITION BY zone_id ORDER BY end_time) AS pause
    FROM ({PARSE_POINT_FILES})
    WHERE kind = 'load' AND quantity IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
                  OVER (PARTITION BY zone_id ORDER BY end_time) AS spell
    FROM pauses
)
SELECT zone_id, min(end_time) AS session_start, max(end_time) AS session_end, count(*) AS n_points
FROM numbered
GROUP BY zone_id, spell
"""

STREAM_LOAD_INTERPOLATION = f"""
WITH known AS (
    SELECT zone_id, ts, avg(quantity) AS mw
    FROM master_load WHERE {ON_HOUR} AND isfinite(quantity) GROUP BY ALL
), grid AS (
    SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM known GROUP BY zone_id
)
SELECT grid.zone_id, grid.ts,
       if(a.ts = b.ts, a.mw, a.mw + (b.mw - a.mw) * epoch(grid.ts - a.ts) / epoch(b.ts - a.ts))
           AS load_mw,
       a.ts = b.ts AS is_known
FROM grid
ASOF JOIN known AS a ON grid.zone_id = a.zone_id AND grid.ts >= a.ts
ASOF JOIN known AS b ON grid.zone_id = b.zone_id AND grid.ts <= b.ts
"""

STREAM_LATEST_FORECASTS = """
SELECT zone_id, measure, ts, issued_at, avg(prediction) AS prediction, count(*) AS n_rows
FROM zone_forecasts
WHERE isfinite(prediction)
GROUP BY zone_id, measure, ts, issued_at
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY zone_id, measure, ts)
"""
