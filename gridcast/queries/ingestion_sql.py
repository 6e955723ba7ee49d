"""DuckDB SQL for the point file queries. XML queries are verified by tree traversal instead."""


def _parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp, accepting only values that round-trip to the same text."""
    iso_ts = f"try_strptime({column}[:16], '%Y-%m-%dT%H:%M')"
    sql_ts = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    offset_minutes = (
        f"(try_cast({column}[18:19] AS INT) * 60 + try_cast({column}[21:22] AS INT))"
    )
    return rf"""
        CASE
            WHEN strftime({sql_ts}, '%Y-%m-%d %H:%M:%S') = {column} THEN {sql_ts}
            WHEN strftime({iso_ts}, '%Y-%m-%dT%H:%M') <> {column}[:16] THEN NULL
            WHEN {column}[17:] = 'Z' THEN {iso_ts}
            WHEN regexp_full_match({column}[17:], '[+-]\d\d:[0-5]\dZ') AND {offset_minutes} <= 18 * 60
                THEN {iso_ts} - to_minutes(if({column}[17] = '+', 1, -1) * {offset_minutes})
        END"""


CLOSING_HOUR = "date_trunc('hour', end_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR"

VALIDATED_LINES = rf"""
WITH lines AS (
    SELECT 'generation' AS kind, *,
           regexp_extract(file_name, '(?s)^gen_([^_]+)_.*\.csv$', 1) AS zone_code
    FROM generation_points
    UNION ALL BY NAME
    SELECT 'load' AS kind, * EXCLUDE (load_mw), 'All' AS psr_type, load_mw AS quantity,
           regexp_extract(file_name, '^load_([^_]+)\.csv$', 1) AS zone_code
    FROM load_points
)
SELECT lines.*, zone_id, {_parse_timestamp_sql("end_time")} AS read_end,
       CASE
           WHEN lines.zone_code = '' THEN 'foreign_file'
           WHEN zone_id IS NULL THEN 'unknown_zone'
           WHEN read_end IS NULL THEN 'bad_time'
           WHEN psr_type IS NULL OR psr_type = '' THEN 'no_type'
       END AS reason
FROM lines LEFT JOIN zones ON lines.zone_code = zones.zone_code
"""

PARSE_POINT_FILES = rf"""
SELECT kind, line_id, zone_id, {_parse_timestamp_sql("start_time")} AS start_time, read_end AS end_time,
       area_id, unit_name, psr_type,
       if(regexp_full_match(trim(quantity, ' '), '-?\d+(\.\d+)?'),
          try_cast(quantity AS DOUBLE), NULL) AS quantity,
       landed_at
FROM ({VALIDATED_LINES})
WHERE reason IS NULL
"""

QUARANTINE_POINT_ROWS = f"""
SELECT kind, line_id, file_name, end_time, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

BUILD_HOURLY_MASTERS = f"""
SELECT kind, zone_id, psr_type, {CLOSING_HOUR} AS ts,
       first(area_id ORDER BY line_id) AS area_id,
       first(unit_name ORDER BY line_id) AS unit_name,
       coalesce(sum(quantity), 0) AS quantity
FROM ({PARSE_POINT_FILES})
GROUP BY ALL
"""

UPSERT_HOURLY_MASTERS = f"""
WITH history AS (
    SELECT 'generation' AS kind, zone_id, psr_type, ts, quantity FROM master_generation
    UNION ALL
    SELECT 'load', zone_id, 'All', ts, quantity FROM master_load
), stored AS (
    SELECT kind, zone_id, psr_type, ts, avg(quantity) FILTER (isfinite(quantity)) AS quantity,
           true AS was_stored
    FROM history
    WHERE psr_type IS NOT NULL AND ts = date_trunc('hour', ts)
    GROUP BY kind, zone_id, psr_type, ts
)
SELECT kind, zone_id, psr_type, ts, coalesce(batch.quantity, stored.quantity) AS quantity,
       CASE
           WHEN batch.quantity IS NULL THEN 'kept'
           WHEN was_stored THEN 'updated'
           ELSE 'inserted'
       END AS action
FROM stored FULL JOIN ({BUILD_HOURLY_MASTERS}) AS batch USING (kind, zone_id, psr_type, ts)
"""

RESAMPLE_MEAN_POWER = f"""
SELECT kind, zone_id, psr_type, date_trunc('hour', end_time) + INTERVAL 1 HOUR AS ts,
       avg(quantity) AS mean_mw, count(quantity) AS n_values
FROM ({PARSE_POINT_FILES})
GROUP BY ALL
"""

INTERVAL_GRANULARITY = f"""
WITH steps AS (
    SELECT kind, zone_id, date_diff('second', start_time, end_time) / 60 AS step_minutes,
           count(*) AS n_points, min(end_time) AS first_end, max(end_time) AS last_end
    FROM ({PARSE_POINT_FILES})
    GROUP BY ALL
), usual AS (
    SELECT kind, zone_id, first(step_minutes ORDER BY n_points DESC, step_minutes) AS usual_step
    FROM steps
    WHERE step_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT steps.*, coalesce(step_minutes = usual_step, false) AS is_usual
FROM steps LEFT JOIN usual USING (kind, zone_id)
"""

REPEATED_POINT_OVERCOUNT = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY kind, zone_id, area_id, psr_type, end_time
        ORDER BY landed_at DESC, line_id DESC
    ) = 1 AS stands
    FROM ({PARSE_POINT_FILES})
)
SELECT kind, zone_id, psr_type, {CLOSING_HOUR} AS ts,
       count(*) FILTER (NOT stands) AS n_superseded,
       coalesce(sum(quantity), 0) AS summed,
       coalesce(sum(quantity) FILTER (stands), 0) AS corrected
FROM ranked
GROUP BY ALL
HAVING n_superseded > 0
"""
