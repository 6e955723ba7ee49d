"""DuckDB SQL for the queries that regularise, impute and reshape the hourly master tables."""

from gridcast.domain import (
    BROAD_GREEN_TYPES,
    COUNTRY_IDS,
    GREEN_MEASURES,
    GREEN_TYPES,
    MEASURES,
    PRODUCTION_TYPES,
)

ON_HOUR = "ts = date_trunc('hour', ts)"
FINITE_MEAN = "avg(quantity) FILTER (isfinite(quantity))"
_FINITE_SUM = "coalesce(sum(quantity) FILTER (isfinite(quantity)), 0)"
_NEAREST_HOUR = """
    if(ts = date_trunc('hour', ts) + INTERVAL 30 MINUTE AND hour(ts) % 2 = 0,
       date_trunc('hour', ts), date_trunc('hour', ts + INTERVAL 30 MINUTE))"""


def hour_grid_sql(table: str) -> str:
    """Build a subquery generating every hour from a table's minimum to its maximum ``ts``."""
    return f"(SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM {table})"


_FILTERED_HOUR_GRID = hour_grid_sql("kept")


def _interpolate_sql(grid: str, partition_keys: str) -> str:
    """Build SQL that linearly interpolates a dense grid's ``known`` column into ``filled``."""
    known_epoch_hour = "if(known IS NULL, NULL, epoch(ts) / 3600)"
    return f"""
    SELECT *,
           coalesce(known, v0 + (v1 - v0) * (epoch(ts) / 3600 - t0) / (t1 - t0), v0, v1) AS filled
    FROM (
        SELECT *,
               last_value(known IGNORE NULLS) OVER rising AS v0,
               last_value({known_epoch_hour} IGNORE NULLS) OVER rising AS t0,
               last_value(known IGNORE NULLS) OVER falling AS v1,
               last_value({known_epoch_hour} IGNORE NULLS) OVER falling AS t1
        FROM {grid}
        WINDOW rising AS (PARTITION BY {partition_keys} ORDER BY ts),
               falling AS (PARTITION BY {partition_keys} ORDER BY ts DESC)
    )"""


def _modelled_rows_sql(table: str) -> str:
    modelled_zones = "SELECT zone_id FROM zones WHERE country <> 'UK'"
    return f"SELECT * FROM {table} WHERE {ON_HOUR} AND zone_id IN ({modelled_zones})"


def _clean_load_sql(table: str, hour_grid: str = _FILTERED_HOUR_GRID) -> str:
    return f"""
    WITH kept AS ({_modelled_rows_sql(table)}), grid AS (
        SELECT zone_id, ts, {FINITE_MEAN} AS known
        FROM (FROM (SELECT DISTINCT zone_id FROM kept), {hour_grid})
        LEFT JOIN kept USING (zone_id, ts)
        GROUP BY ALL
    )
    SELECT zone_id, ts, filled AS load_mw, known IS NOT NULL AS is_known
    FROM ({_interpolate_sql("grid", "zone_id")})"""


def _clean_generation_sql(table: str, hour_grid: str = _FILTERED_HOUR_GRID) -> str:
    pivot_columns = ", ".join(
        f"coalesce(max(filled) FILTER (psr_type = '{code}'), 0) AS {name}"
        for code, name in GREEN_MEASURES.items()
    )
    return f"""
    WITH kept AS ({_modelled_rows_sql(table)}), series AS (
        SELECT DISTINCT zone_id, unnest({list(GREEN_TYPES)}) AS psr_type FROM kept
    ), grid AS (
        SELECT zone_id, psr_type, ts, {FINITE_MEAN} AS known
        FROM (FROM series, {hour_grid}) LEFT JOIN kept USING (zone_id, psr_type, ts)
        GROUP BY ALL
    )
    SELECT zone_id, ts, {pivot_columns} FROM ({_interpolate_sql("grid", "zone_id, psr_type")})
    GROUP BY ALL"""


def _model_input_sql(
    load: str, generation: str, hour_grid: str = _FILTERED_HOUR_GRID
) -> str:
    return f"""
    SELECT * EXCLUDE (is_known)
    FROM ({_clean_load_sql(load, hour_grid)})
    JOIN ({_clean_generation_sql(generation, hour_grid)}) USING (zone_id, ts)"""


def _unpivot_sql(wide_query: str) -> str:
    return f"""
    SELECT zone_id, ts, unnest({list(MEASURES)}) AS measure,
           unnest([{", ".join(MEASURES.values())}]) AS value
    FROM ({wide_query})"""


RESAMPLE_HOUR_ROUND = f"""
SELECT zone_id, psr_type, {_NEAREST_HOUR} AS ts, {_FINITE_SUM} AS quantity, count(*) AS n_rows
FROM master_generation
WHERE ts IS NOT NULL AND psr_type IS NOT NULL
GROUP BY ALL
"""

REGULARIZE_LOAD = f"""
WITH hourly AS (
    SELECT zone_id, {_NEAREST_HOUR} AS ts, {_FINITE_SUM} AS load_mw
    FROM master_load
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, ts, load_mw
FROM (FROM (SELECT DISTINCT zone_id FROM hourly), {hour_grid_sql("hourly")})
LEFT JOIN hourly USING (zone_id, ts)
"""

DENSIFY_GENERATION = f"""
WITH kept AS (SELECT * FROM master_generation WHERE psr_type IS NOT NULL AND {ON_HOUR})
SELECT zone_id, psr_type, ts, {FINITE_MEAN} AS quantity, count(row_id) AS n_rows
FROM (
    FROM (SELECT DISTINCT zone_id FROM kept), (SELECT DISTINCT psr_type FROM kept),
         {hour_grid_sql("kept")}
) LEFT JOIN kept USING (zone_id, psr_type, ts)
GROUP BY ALL
"""

_TYPE_MEANS = ", ".join(
    f"avg(quantity) FILTER (psr_type = '{code}') AS {code.lower()}"
    for code in PRODUCTION_TYPES
)
PIVOT_REPORTED_SOURCES = f"""
SELECT zone_id, ts, {_TYPE_MEANS}
FROM master_generation
WHERE {ON_HOUR} AND isfinite(quantity) AND psr_type IN {PRODUCTION_TYPES}
GROUP BY ALL
"""

PIVOT_SOURCES_KEEP_EMPTY = f"""
WITH kept AS (SELECT * FROM master_generation WHERE {ON_HOUR})
SELECT *
FROM (FROM (SELECT DISTINCT zone_id FROM kept), {hour_grid_sql("kept")})
LEFT JOIN ({PIVOT_REPORTED_SOURCES}) USING (zone_id, ts)
"""

_ZERO_IF_EMPTY = ", ".join(
    f"if(count({name}) OVER (PARTITION BY zone_id) = 0, 0, {name}) AS {name}"
    for name in GREEN_MEASURES.values()
)
ZERO_FILL_EMPTY_SERIES = (
    f"SELECT zone_id, ts, {_ZERO_IF_EMPTY} FROM ({PIVOT_SOURCES_KEEP_EMPTY})"
)

IMPUTE_NEIGHBOUR_MEAN = f"""
WITH grid AS (
    SELECT *, (lag(load_mw) OVER zone + lead(load_mw) OVER zone) / 2 AS around
    FROM ({REGULARIZE_LOAD})
    WINDOW zone AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT zone_id, ts, coalesce(grid.load_mw, around, 0) AS load_mw,
       CASE
           WHEN grid.load_mw IS NOT NULL THEN 'reported'
           WHEN around IS NOT NULL THEN 'neighbours'
           ELSE 'zero'
       END AS origin
FROM grid
"""

IMPUTE_TIMESTAMP_MEAN = """
WITH mean AS (SELECT make_timestamp((sum(epoch_us(ts)) // count(ts))::BIGINT) FROM master_load)
SELECT row_id, zone_id, coalesce(master_load.ts, (FROM mean)) AS ts,
       master_load.ts IS NULL AS was_missing
FROM master_load
"""

CLEAN_LOAD = _clean_load_sql("master_load")

CLEAN_GENERATION = _clean_generation_sql("master_generation")

BUILD_MODEL_INPUT = _model_input_sql("master_load", "master_generation")

UNPIVOT_SERIES = _unpivot_sql(BUILD_MODEL_INPUT)

_PREVIOUS_SNAPSHOT = "(FROM {} WHERE written_at < TIMESTAMP '2022-12-16')"
_PREVIOUS_MODEL_INPUT = _model_input_sql(
    _PREVIOUS_SNAPSHOT.format("master_load"),
    _PREVIOUS_SNAPSHOT.format("master_generation"),
)
REFRESH_MODEL_INPUT = f"""
SELECT zone_id, ts, measure, earlier.value AS old_value, later.value AS new_value,
       if(was_stored, 'updated', 'inserted') AS action
FROM ({UNPIVOT_SERIES}) AS later
LEFT JOIN (SELECT *, true AS was_stored FROM ({_unpivot_sql(_PREVIOUS_MODEL_INPUT)})) AS earlier
    USING (zone_id, ts, measure)
WHERE was_stored IS NULL
   OR (earlier.value IS NULL) <> (later.value IS NULL)
   OR abs(earlier.value - later.value) > 0.000001
"""

_COUNTRY_COLUMNS = ", ".join(
    f"coalesce(max({measure}_mw) FILTER (country = '{code}'), 0) AS {measure}_{country_id}"
    for measure in ("green_energy", "load")
    for code, country_id in COUNTRY_IDS.items()
)


def _wide_train_test_sql(
    load: str, generation: str, hour_grid: str = _FILTERED_HOUR_GRID
) -> str:
    return f"""
WITH listed AS (
    SELECT zone_id, country FROM zones WHERE country IN {tuple(COUNTRY_IDS)}
), demand AS (
    SELECT country, {_NEAREST_HOUR} AS ts, {_FINITE_SUM} AS reported
    FROM {load} JOIN listed USING (zone_id)
    WHERE ts IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT country, zone_id, psr_type, ts, avg(quantity) AS quantity
    FROM {generation} JOIN listed USING (zone_id)
    WHERE {ON_HOUR} AND psr_type IS NOT NULL AND isfinite(quantity)
    GROUP BY ALL
), kept AS (
    SELECT country, ts, reported,
           sum(quantity) FILTER (psr_type IN {BROAD_GREEN_TYPES}) AS green_energy_mw
    FROM supply LEFT JOIN demand USING (country, ts)
    WHERE country IN (SELECT country FROM demand)
      AND ts BETWEEN (SELECT min(ts) FROM demand) AND (SELECT max(ts) FROM demand)
    GROUP BY ALL
), imputed AS (
    SELECT country, ts, green_energy_mw,
           coalesce(reported, (lag(reported) OVER one + lead(reported) OVER one) / 2) AS load_mw
    FROM (FROM (SELECT unnest({list(COUNTRY_IDS)}) AS country), {hour_grid})
    LEFT JOIN kept USING (country, ts)
    WINDOW one AS (PARTITION BY country ORDER BY ts)
), numbered AS (
    SELECT row_number() OVER (ORDER BY ts) - 1 AS row_no, ts, {_COUNTRY_COLUMNS}
    FROM imputed
    GROUP BY ts
)
SELECT row_no, ts, if(row_no < count(*) OVER () * 4 // 5, 'train', 'test') AS split,
       * EXCLUDE (row_no, ts)
FROM numbered
"""


BUILD_WIDE_TRAIN_TEST = _wide_train_test_sql("master_load", "master_generation")

_RANGE = "TIMESTAMP '2022-01-01 00:00:00'", "TIMESTAMP '2022-12-16 23:00:00'"
_WITHIN_RANGE = (
    f"(FROM master_load WHERE ts BETWEEN {' AND '.join(_RANGE)})",
    f"(FROM master_generation WHERE ts BETWEEN {' AND '.join(_RANGE)})",
    f"(SELECT unnest(generate_series({', '.join(_RANGE)}, INTERVAL 1 HOUR)) AS ts)",
)
PROCESS_HOUR_RANGE = f"""
SELECT ts, split,
       {" + ".join(f"green_energy_{country_id}" for country_id in COUNTRY_IDS.values())} AS wide_green,
       {" + ".join(f"load_{country_id}" for country_id in COUNTRY_IDS.values())} AS wide_load,
       count(zone_id) AS n_zones,
       coalesce(sum({" + ".join(GREEN_MEASURES.values())}), 0) AS model_green,
       coalesce(sum(load_mw), 0) AS model_load
FROM ({_wide_train_test_sql(*_WITHIN_RANGE)}) LEFT JOIN ({_model_input_sql(*_WITHIN_RANGE)}) USING (ts)
GROUP BY ALL
"""

PROCESS_MASTERS = f"""
WITH wide AS ({BUILD_WIDE_TRAIN_TEST})
SELECT 'load_before' AS stage, count(*) AS n_rows FROM master_load
UNION ALL SELECT 'generation_before', count(*) FROM master_generation
UNION ALL SELECT 'load_after', count(*) FROM ({CLEAN_LOAD})
UNION ALL SELECT 'generation_after', count(*) FROM ({CLEAN_GENERATION})
UNION ALL SELECT 'model_input', count(*) FROM ({BUILD_MODEL_INPUT})
UNION ALL SELECT 'train', count(*) FROM wide WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM wide WHERE split = 'test'
"""
