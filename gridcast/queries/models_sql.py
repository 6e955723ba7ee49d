"""DuckDB SQL for the training report and the closed-form forecasting models."""

from gridcast.queries.processing_sql import UNPIVOT_SERIES

_COMPLETE_SERIES = f"""
SELECT *, row_number() OVER (series ORDER BY ts) AS trend,
       trend > count(*) OVER series - count(*) OVER series // 5 AS is_held_out
FROM ({UNPIVOT_SERIES})
WINDOW series AS (PARTITION BY zone_id, measure)
QUALIFY count(value) OVER series = count(*) OVER series
"""

TRAINING_REPORT = f"""
WITH series AS (
    SELECT zone_id, measure, min(ts) AS first_ts, count(value) = count(*) AS is_complete,
           count(*) // 5 AS n_test, greatest(count(*) - n_test - 72, 0) AS n_train
    FROM ({UNPIVOT_SERIES})
    GROUP BY zone_id, measure
)
SELECT zone_id, measure,
       CASE
           WHEN NOT is_complete THEN 'skipped_incomplete'
           WHEN n_train < 2 THEN 'skipped_too_short'
           ELSE 'fitted'
       END AS status,
       first_ts, n_train, n_test
FROM series
"""

FIT_ONE_LAG_MODELS = f"""
WITH pairs AS (
    SELECT *, lag(value) OVER (PARTITION BY zone_id, measure ORDER BY ts) AS previous
    FROM ({_COMPLETE_SERIES})
    QUALIFY trend > 1
), scaled AS (
    SELECT *,
           min(previous) FILTER (NOT is_held_out) OVER series AS low,
           max(previous) FILTER (NOT is_held_out) OVER series AS high,
           if(high > low, (previous - low) / (high - low), 0) AS x
    FROM pairs
    WINDOW series AS (PARTITION BY zone_id, measure)
), models AS (
    SELECT zone_id, measure, count(*) AS n_train, covar_pop(x, value) AS covariance,
           if(abs(covariance) > 1, (covariance - sign(covariance)) / var_pop(x), 0) AS slope,
           avg(value) - slope * avg(x) AS intercept
    FROM scaled
    WHERE NOT is_held_out
    GROUP BY zone_id, measure
    HAVING count(*) >= 2
)
SELECT zone_id, measure, n_train, intercept, slope,
       sqrt(avg(pow(intercept + slope * x - value, 2)) FILTER (is_held_out)) AS rmse
FROM scaled JOIN models USING (zone_id, measure)
GROUP BY ALL
"""

_SAME_HOURS = " + ".join(f"lag(value, {24 * day}) OVER series" for day in range(1, 8))
BASELINE_RMSE = f"""
WITH guessed AS (
    SELECT *, [
        lag(value, 1) OVER series,
        lag(value, 24) OVER series,
        lag(value, 168) OVER series,
        if(trend > 24, avg(value) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), NULL),
        ({_SAME_HOURS}) / 7
    ] AS guesses
    FROM ({_COMPLETE_SERIES})
    WINDOW series AS (PARTITION BY zone_id, measure ORDER BY ts)
), misses AS (
    SELECT zone_id, measure, is_held_out, unnest(guesses) - value AS miss,
           unnest(['last_hour', 'last_day', 'last_week', 'day_mean', 'same_hour_mean']) AS baseline
    FROM guessed
)
SELECT zone_id, measure, baseline, count(miss) FILTER (is_held_out) AS n_hours,
       round(sqrt(avg(miss * miss) FILTER (is_held_out)), 9) AS rmse
FROM misses
GROUP BY ALL
"""
