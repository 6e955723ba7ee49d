"""DuckDB SQL for the exact reports on green surplus."""

from gridcast.domain import (
    BROAD_GREEN_TYPES,
    GREEN_MEASURES,
    GREEN_TYPES,
    MEASURES,
    MODELLED_COUNTRY_IDS,
)
from gridcast.queries.processing_sql import BUILD_MODEL_INPUT, ON_HOUR

_GREEN_TOTAL = " + ".join(f"coalesce({name}, 0)" for name in GREEN_MEASURES.values())

_OBSERVED_SURPLUS = f"""
SELECT zone_id, ts, {_GREEN_TOTAL} AS green_mw, load_mw, green_mw - load_mw AS surplus
FROM ({BUILD_MODEL_INPUT})
WHERE load_mw IS NOT NULL
"""

HOURLY_ACTUALS = f"""
SELECT zone_id, measure, ts, avg(quantity) AS actual
FROM (
    SELECT zone_id, 'load' AS measure, ts, quantity FROM master_load
    UNION ALL
    SELECT zone_id, psr_type, ts, quantity FROM master_generation WHERE psr_type <> 'load'
)
WHERE {ON_HOUR} AND isfinite(quantity)
GROUP BY ALL
"""


def hourly_leaders_sql(zone_surplus_query: str) -> str:
    """Build SQL that sums zone surpluses by country and selects the top country per hour."""
    return f"""
    WITH totals AS (
        SELECT ts, country_id AS target, sum(green_mw) AS green_mw, sum(load_mw) AS load_mw,
               sum(surplus) AS surplus, count(*) AS n_zones
        FROM ({zone_surplus_query}) JOIN zones USING (zone_id) JOIN countries USING (country)
        WHERE country <> 'UK' AND surplus IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, count(*) OVER (PARTITION BY ts) AS n_countries
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY round(surplus, 6) DESC, target) = 1"""


OBSERVED_SURPLUS_LEADER = (
    f"SELECT * EXCLUDE (n_zones) FROM ({hourly_leaders_sql(_OBSERVED_SURPLUS)})"
)

TOP_SURPLUS_ZONES = f"""
SELECT ts,
       (row_number() OVER (PARTITION BY ts ORDER BY round(surplus, 6) DESC, zone_id))::INT AS place,
       zone_id, country, surplus
FROM ({_OBSERVED_SURPLUS}) JOIN zones USING (zone_id)
QUALIFY place <= 3
"""

LEADER_STREAKS = f"""
WITH turns AS (
    SELECT *, target IS DISTINCT FROM lag(target) OVER (ORDER BY ts) AS takes_over
    FROM ({OBSERVED_SURPLUS_LEADER})
)
SELECT min(ts) AS streak_start, max(ts) AS streak_end, target, count(*) AS n_hours,
       max(surplus) AS peak_surplus, lead(target) OVER (ORDER BY streak) AS next_target
FROM (SELECT *, count(*) FILTER (takes_over) OVER (ORDER BY ts) AS streak FROM turns)
GROUP BY streak, target
"""

SURPLUS_EPISODES = f"""
WITH hours AS (
    SELECT *, count(*) FILTER (surplus <= 0.000001) OVER (PARTITION BY zone_id ORDER BY ts) AS spell
    FROM ({_OBSERVED_SURPLUS})
)
SELECT zone_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_hours,
       sum(surplus) AS surplus_mwh, max(surplus) AS peak_mw
FROM hours
WHERE surplus > 0.000001
GROUP BY zone_id, spell
"""

GREEN_DEFINITION_EFFECT = f"""
WITH hours AS (
    SELECT zone_id, ts, max(actual) FILTER (measure = 'load') AS demand,
           coalesce(sum(actual) FILTER (measure IN {GREEN_TYPES}), 0) AS narrow,
           coalesce(sum(actual) FILTER (measure IN {BROAD_GREEN_TYPES}), 0) AS broad
    FROM ({HOURLY_ACTUALS})
    GROUP BY ALL
)
SELECT zone_id, count(*) AS n_hours, sum(demand) AS load_mwh,
       sum(narrow) AS green10_mwh, sum(broad) AS green12_mwh,
       count(*) FILTER (narrow - demand > 0.000001) AS n_surplus10,
       count(*) FILTER (broad - demand > 0.000001) AS n_surplus12
FROM hours
WHERE demand IS NOT NULL
GROUP BY zone_id
"""

GREEN_SHARE_SUMMARY = f"""
WITH hours AS (
    SELECT *, strftime(ts, '%Y-%m') AS label FROM ({_OBSERVED_SURPLUS}) JOIN zones USING (zone_id)
)
SELECT coalesce(hours.country, 'all') AS country, coalesce(label, 'all') AS year_month,
       count(DISTINCT zone_id) AS n_zones, sum(green_mw) AS green_mwh, sum(load_mw) AS load_mwh,
       green_mwh / nullif(load_mwh, 0) AS green_share
FROM hours
GROUP BY CUBE (hours.country, label)
HAVING count(*) > 0
"""

_MEASURE_MEANS = ", ".join(
    f"avg(prediction) FILTER (measure = '{measure}') AS {name}"
    for measure, name in MEASURES.items()
)
ALIGN_FORECASTS = f"""
WITH latest AS (
    SELECT *
    FROM zone_forecasts
    WHERE {ON_HOUR} AND isfinite(prediction) AND measure IN {tuple(MEASURES)}
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY zone_id, measure, ts)
)
SELECT *, {_GREEN_TOTAL} AS green_mw, green_mw - load_mw AS surplus
FROM (SELECT zone_id, ts, {_MEASURE_MEANS} FROM latest GROUP BY ALL)
"""

_COUNTRY_SUMS = ", ".join(
    f"sum(surplus) FILTER (country = '{code}') AS surplus_{country_id}"
    for code, country_id in MODELLED_COUNTRY_IDS.items()
)
FORECAST_SURPLUS_MATRIX = f"""
SELECT ts, {_COUNTRY_SUMS}
FROM ({ALIGN_FORECASTS}) JOIN zones USING (zone_id)
WHERE surplus IS NOT NULL AND country IN {tuple(MODELLED_COUNTRY_IDS)}
GROUP BY ts
"""

EXPORT_TARGET_JSON = f"""
WITH leaders AS ({hourly_leaders_sql(ALIGN_FORECASTS)})
SELECT 'position' AS layout, (row_number() OVER (ORDER BY ts) - 1)::VARCHAR AS entry_key, target
FROM leaders
UNION ALL
SELECT 'time', strftime(ts, '%Y-%m-%d %H:%M:%S'), target FROM leaders
"""

PUBLISHED_FORECAST_ERRORS = f"""
WITH latest AS (
    SELECT *
    FROM zone_forecasts
    WHERE isfinite(prediction) AND issued_at < ts
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY zone_id, measure, ts)
), misses AS (
    SELECT zone_id, measure, ts, avg(prediction) - max(actual) AS miss
    FROM latest JOIN ({HOURLY_ACTUALS}) USING (zone_id, measure, ts)
    GROUP BY ALL
)
SELECT zone_id, measure, count(*) AS n_hours, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, avg(miss) AS bias
FROM misses
GROUP BY ALL
"""

PUBLISHED_LEADER_CONFUSION = f"""
SELECT observed.target AS observed_target, forecast.target AS forecast_target, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY observed.target) AS hour_share
FROM ({OBSERVED_SURPLUS_LEADER}) AS observed
JOIN ({hourly_leaders_sql(ALIGN_FORECASTS)}) AS forecast USING (ts)
GROUP BY observed.target, forecast.target
"""
