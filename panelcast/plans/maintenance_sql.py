"""DuckDB SQL equivalents of the maintenance jobs, recomputing each stored table from scratch."""

from panelcast.plans.shared_sql import (
    DERIVED_KEYS,
    LATEST_MESSAGES,
    LEVEL_KEYS,
    READINGS,
    RECENT_MEAN,
    WEEKDAY_MEAN,
    explode_levels_sql,
    join_grouped,
    fallback_lookup_sql,
)

PROFILE_STORE_BUILD = f"""
WITH {READINGS}
SELECT profile_level, geo_key, time_key, count(demand) AS n_values, avg(demand) AS demand_mean,
    stddev_samp(demand) AS demand_std, {RECENT_MEAN} AS recent_mean,
    {WEEKDAY_MEAN} AS same_weekday_mean
FROM ({explode_levels_sql("history", list(LEVEL_KEYS))})
GROUP BY profile_level, geo_key, time_key"""

PROFILE_STORE_REFRESH = f"""
WITH {READINGS}
SELECT geohash, hour, count(demand) AS n_values, count(demand) FILTER (day_no >= 48) AS n_added,
    avg(demand) AS hgh_mean, stddev_samp(demand) AS hgh_std, min(demand) AS hgh_min,
    max(demand) AS hgh_max, avg(demand) FILTER (day_no >= 47) AS recent_gh_mean
FROM readings WHERE day_no <= 54 AND geohash IS NOT NULL AND hour IS NOT NULL
GROUP BY geohash, hour"""

_HOURLY_MEANS = """avg(demand) FILTER (day_no >= cutoff - 7) AS recent_gh_mean,
    avg(demand) FILTER (day_no >= 1 AND (cutoff - day_no) % 7 = 6) AS same_dow_gh"""

DAILY_FORECAST_CYCLE = f"""
WITH {READINGS},
known AS (SELECT * FROM readings JOIN range(47, 55) days(cutoff) ON day_no <= cutoff + 1),
past AS (SELECT * FROM known WHERE day_no <= cutoff),
yesterday AS (SELECT * FROM known WHERE day_no = cutoff + 1),
slots AS (
    SELECT *, {DERIVED_KEYS}
    FROM (SELECT DISTINCT cutoff, geohash FROM known WHERE geohash NOTNULL AND demand NOTNULL),
        (SELECT (slot // 4) || ':' || (slot % 4 * 15) AS clock FROM range(96) quarters(slot))
),
with_past AS ({fallback_lookup_sql("slots", "past", "past", "cutoff, ")}),
with_both AS ({fallback_lookup_sql("with_past", "yesterday", "lag", "cutoff, ")})
SELECT (cutoff + 2)::INT AS day_no, geohash, time_slot, past AS history_forecast,
    past_level AS level_used, coalesce(lag, day_mean) AS previous_day_forecast, recent_gh_mean,
    same_dow_gh
FROM with_both
{join_grouped("yesterday", "cutoff", "avg(demand) AS day_mean")}
{join_grouped("past", "cutoff, geohash, hour", _HOURLY_MEANS)}"""

HISTORY_UPSERT = f"""
WITH {READINGS}, {LATEST_MESSAGES}
SELECT geohash, day_no, time_slot, coalesce(demand, mean) AS demand, message_id,
    CASE WHEN demand IS NULL THEN 'kept' WHEN mean IS NULL THEN 'inserted' ELSE 'updated' END
        AS outcome
FROM (SELECT geohash, day_no, time_slot, avg(demand) AS mean FROM usable GROUP BY ALL)
FULL JOIN latest USING (geohash, day_no, time_slot)"""


def _past_mean_sql(condition: str) -> str:
    return f"sum(past.total) FILTER ({condition}) / sum(past.n) FILTER ({condition})"


_AGE = "(today.day_no::BIGINT - past.day_no)"

POINT_IN_TIME_FEATURES = f"""
WITH {READINGS},
days AS (SELECT geohash, day_no, hour, sum(demand) AS total, count(*) AS n FROM usable GROUP BY ALL)
SELECT geohash, today.day_no, hour, any_value(today.total / today.n) AS actual,
    {_past_mean_sql(f"{_AGE} >= 2")} AS history_mean,
    {_past_mean_sql(f"{_AGE} BETWEEN 2 AND 9")} AS recent_mean,
    {_past_mean_sql(f"{_AGE} = 1")} AS previous_day_mean,
    {_past_mean_sql(f"{_AGE} >= 8 AND {_AGE} % 7 = 1 AND past.day_no >= 1")} AS same_weekday_mean
FROM days today JOIN days past USING (geohash, hour)
GROUP BY geohash, today.day_no, hour"""
