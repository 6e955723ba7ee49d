"""DuckDB SQL for the feature tables."""

from gridcast.queries.processing_sql import CLEAN_LOAD, FINITE_MEAN, ON_HOUR


def _cyclical_encoding_sql(name: str, position: str, period: str) -> str:
    angle = f"2 * pi() * {position} / {period}"
    return (
        f"round(sin({angle}), 12) AS {name}_sin, round(cos({angle}), 12) AS {name}_cos"
    )


def _rolling_load_sql(seasonal_keys: str, n_rows: int) -> str:
    return f"""
    SELECT *,
           if(count(load_mw) OVER earlier = {n_rows}, sum(load_mw) OVER earlier, NULL) AS rolling_sum,
           if(count(load_mw) OVER earlier = {n_rows}, avg(load_mw) OVER earlier, NULL) AS rolling_mean
    FROM (
        SELECT zone_id, ts, {FINITE_MEAN} AS load_mw FROM master_load WHERE {ON_HOUR} GROUP BY ALL
    )
    WINDOW earlier AS (
        PARTITION BY zone_id, {seasonal_keys} ORDER BY ts ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING
    )"""


ROLLING_TRAILING = """
SELECT row_id, zone_id, psr_type, ts,
       if(count(usable) OVER recent = 24, sum(usable) OVER recent, NULL) AS rolling_sum,
       if(count(usable) OVER recent = 24, avg(usable) OVER recent, NULL) AS rolling_mean
FROM (SELECT *, if(isfinite(quantity), quantity, NULL) AS usable FROM master_generation)
WHERE ts IS NOT NULL AND psr_type IS NOT NULL
WINDOW recent AS (PARTITION BY zone_id, psr_type ORDER BY ts, row_id ROWS 23 PRECEDING)
"""

ROLLING_SAME_HOUR = _rolling_load_sql("hour(ts)", 7)

ROLLING_SAME_HOUR_WEEKDAY = _rolling_load_sql("hour(ts), isodow(ts)", 2)

CYCLICAL_CALENDAR = f"""
SELECT row_id, ts,
       {_cyclical_encoding_sql("month", "month(ts)", "12")},
       {_cyclical_encoding_sql("weekday", "(isodow(ts) - 1)", "7")},
       {_cyclical_encoding_sql("hour", "hour(ts)", "24")}
FROM master_load
"""

SERIES_HOLDOUT = f"""
WITH hourly AS (
    SELECT zone_id, psr_type, ts, avg(quantity) AS quantity,
           row_number() OVER (PARTITION BY zone_id, psr_type ORDER BY ts) AS trend,
           count(*) OVER (PARTITION BY zone_id, psr_type) AS n
    FROM master_generation
    WHERE psr_type IS NOT NULL AND {ON_HOUR} AND isfinite(quantity)
    GROUP BY zone_id, psr_type, ts
)
SELECT * EXCLUDE (n), trend <= n - n // 5 AS is_train FROM hourly
"""

FORECAST_FEATURES = f"""
SELECT zone_id, ts, load_mw, row_number() OVER rising AS trend,
       {_cyclical_encoding_sql("week", "week(ts)", "max(week(ts)) OVER zone")},
       {_cyclical_encoding_sql("day", "day(ts)", "max(day(ts)) OVER zone")},
       [{", ".join(f"lag(load_mw, {lag}) OVER rising" for lag in range(1, 73))}] AS lags,
       trend <= count(*) OVER zone - count(*) OVER zone // 5 AS is_train
FROM ({CLEAN_LOAD})
WHERE load_mw IS NOT NULL
WINDOW zone AS (PARTITION BY zone_id), rising AS (PARTITION BY zone_id ORDER BY ts)
QUALIFY trend > 72
"""

SCALE_FEATURES = f"""
WITH cells AS (
    SELECT zone_id, ts, is_train, load_mw, unnest(range(77)) AS feature,
           unnest([trend, week_sin, week_cos, day_sin, day_cos] || lags) AS value
    FROM ({FORECAST_FEATURES})
), bounds AS (
    SELECT zone_id, feature, min(value) AS low, max(value) AS high
    FROM cells WHERE is_train GROUP BY ALL
)
SELECT zone_id, ts, is_train, load_mw,
       list(if(high > low, (value - low) / (high - low), 0) ORDER BY feature) AS features
FROM cells JOIN bounds USING (zone_id, feature)
GROUP BY ALL
"""
