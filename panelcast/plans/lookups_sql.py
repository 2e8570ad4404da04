"""DuckDB SQL equivalents of the lookup forecast jobs."""

from panelcast.plans.shared_sql import READINGS, ROWS, join_grouped, fallback_lookup_sql

HISTORY_LOOKUP_FORECAST = f"""
WITH {READINGS}, {ROWS}
SELECT row_index, geohash, clock, forecast, forecast_level AS level_used
FROM ({fallback_lookup_sql("test", "history", "forecast")})"""

PREVIOUS_DAY_FORECAST = f"""
WITH {ROWS}
SELECT row_index, coalesce(mean, train_mean) AS forecast, coalesce(mean_level, 7) AS level_used
FROM ({fallback_lookup_sql("test", "lag_day", "mean")})"""


def _join_event_means_sql(keys: str, level_number: int) -> str:
    aggregates = f"""avg(value) FILTER (day <= DATE '2024-01-28') AS h{level_number},
        avg(value) FILTER (day = DATE '2024-01-29') AS p{level_number}"""
    return join_grouped("valued", keys, aggregates)


EVENTS_LOOKUP_FORECAST = f"""
WITH valued AS (
    SELECT user_id, ts::DATE AS day, hour(ts)::INT AS hour, value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
)
SELECT user_id, hour, n_events, actual,
    coalesce(h1, h2, h3) AS history_forecast,
    CASE WHEN h1 IS NOT NULL THEN 1 WHEN h2 IS NOT NULL THEN 2 WHEN h3 IS NOT NULL THEN 3 END
        AS history_level,
    coalesce(p1, p2, p3) AS previous_day_forecast,
    CASE WHEN p1 IS NOT NULL THEN 1 WHEN p2 IS NOT NULL THEN 2 WHEN p3 IS NOT NULL THEN 3 END
        AS previous_day_level
FROM (
    SELECT user_id, hour, count(*) AS n_events, avg(value) AS actual
    FROM valued WHERE day = DATE '2024-01-30' GROUP BY user_id, hour
)
{_join_event_means_sql("user_id, hour", 1)}
{_join_event_means_sql("user_id", 2)}
{_join_event_means_sql("hour", 3)}"""
