"""DuckDB SQL for the exact data quality reports on the hourly master tables."""

from gridcast.queries.processing_sql import CLEAN_LOAD, ON_HOUR

_ALL_ROWS = """
SELECT 'generation' AS kind, * FROM master_generation
UNION ALL BY NAME
SELECT 'load' AS kind, * FROM master_load
"""

_TYPED_ROWS = f"SELECT * FROM ({_ALL_ROWS}) WHERE psr_type IS NOT NULL"

TIME_BOUNDS = f"""
SELECT kind, psr_type, count(DISTINCT zone_id) AS n_zones, count(*) AS n_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_ALL_ROWS})
GROUP BY ALL
"""

SCREEN_MASTER_ROWS = f"""
WITH judged AS (
    SELECT *, if(kind = 'load', 'load', psr_type) AS series, CASE
        WHEN ts IS NULL THEN 'no_time'
        WHEN NOT ({ON_HOUR}) THEN 'off_hour'
        WHEN zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
        WHEN kind = 'generation'
             AND coalesce(psr_type, '') NOT SIMILAR TO 'B(0[1-9]|1[0-9]|20)' THEN 'bad_type'
        WHEN NOT coalesce(isfinite(quantity), false) THEN 'no_quantity'
        WHEN quantity < 0 THEN 'negative' END AS fault
    FROM ({_ALL_ROWS})
), levels AS (
    SELECT zone_id, series, ts, median(quantity) AS level
    FROM judged WHERE fault IS NULL GROUP BY ALL
)
SELECT kind, row_id, j.zone_id, psr_type, j.ts, if(isfinite(quantity), quantity, NULL) AS quantity,
       coalesce(fault, 'spike') AS reason
FROM judged j
LEFT JOIN levels a ON (a.zone_id, a.series, a.ts) = (j.zone_id, j.series, j.ts - INTERVAL 1 HOUR)
LEFT JOIN levels b ON (b.zone_id, b.series, b.ts) = (j.zone_id, j.series, j.ts + INTERVAL 1 HOUR)
WHERE fault IS NOT NULL
   OR (a.level > 0 AND b.level > 0 AND j.quantity > 5 * greatest(a.level, b.level))
"""

SERIES_COVERAGE = f"""
WITH readings AS (
    SELECT *, coalesce({ON_HOUR}, false) AS on_hour, on_hour AND isfinite(quantity) AS is_known,
           count(*) OVER (PARTITION BY kind, zone_id, psr_type, ts) AS n_copies
    FROM ({_TYPED_ROWS})
), grids AS (
    SELECT kind, date_diff('hour', min(ts), max(ts)) + 1 AS n_hours
    FROM readings WHERE on_hour GROUP BY kind
)
SELECT kind, zone_id, psr_type, count(*) AS n_rows,
       count(*) FILTER (NOT on_hour) AS n_off_grid,
       count(DISTINCT ts) FILTER (is_known) AS n_known,
       count(DISTINCT ts) FILTER (on_hour AND n_copies > 1) AS n_repeated,
       min(ts) FILTER (is_known) AS first_ts,
       max(ts) FILTER (is_known) AS last_ts,
       coalesce(n_known / max(n_hours), 0) AS coverage
FROM readings LEFT JOIN grids USING (kind)
GROUP BY kind, zone_id, psr_type
"""

GAP_RUNS = f"""
WITH kept AS (FROM ({_TYPED_ROWS}) WHERE {ON_HOUR}), grids AS (
    SELECT kind, min(ts) AS first_ts, max(ts) AS last_ts,
           unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM kept GROUP BY kind
), missing AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY kind, zone_id, psr_type ORDER BY ts))
               AS run
    FROM (SELECT DISTINCT kind, zone_id, psr_type FROM kept)
    JOIN grids USING (kind)
    ANTI JOIN (FROM kept WHERE isfinite(quantity)) USING (kind, zone_id, psr_type, ts)
)
SELECT kind, zone_id, psr_type, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_hours,
       CASE
           WHEN gap_start = first_ts AND gap_end = last_ts THEN 'whole'
           WHEN gap_start = first_ts THEN 'leading'
           WHEN gap_end = last_ts THEN 'trailing'
           ELSE 'inner'
       END AS place
FROM missing
GROUP BY kind, zone_id, psr_type, run, first_ts, last_ts
"""

STALLED_LOAD_ZONES = """
WITH supply AS (
    SELECT zone_id, max(ts) AS last_generation
    FROM master_generation WHERE isfinite(quantity) AND ts IS NOT NULL GROUP BY zone_id
), demand AS (
    SELECT zone_id, max(ts) AS last_load FROM master_load WHERE isfinite(quantity) GROUP BY zone_id
)
SELECT zone_id, country, last_generation, last_load,
       date_diff('microsecond', last_load, last_generation) / 3600e6 AS hours_behind
FROM supply LEFT JOIN demand USING (zone_id) LEFT JOIN zones USING (zone_id)
WHERE last_load IS NULL OR last_load < last_generation - INTERVAL 24 HOUR
"""

IMPUTATION_COMPARISON = f"""
WITH fills AS (
    SELECT *, (lag(known) OVER zone + lead(known) OVER zone) / 2 AS around
    FROM (SELECT *, if(is_known, load_mw, NULL) AS known FROM ({CLEAN_LOAD}))
    WHERE load_mw IS NOT NULL
    WINDOW zone AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT zone_id,
       count(*) FILTER (NOT is_known) AS n_missing,
       count(around) FILTER (NOT is_known) AS n_isolated,
       coalesce(sum(load_mw) FILTER (NOT is_known), 0) AS linear_total,
       coalesce(sum(around) FILTER (NOT is_known), 0) AS neighbour_total,
       max(abs(load_mw)) FILTER (NOT is_known AND around IS NULL) AS max_difference
FROM fills
GROUP BY zone_id
"""
