"""DuckDB SQL equivalents of the history profiles."""

from panelcast.plans.shared_sql import (
    READINGS,
    RECENT_MEAN,
    ROWS,
    explode_levels_sql,
    join_grouped,
)

HISTORY_SUMMARY = f"""
WITH {READINGS}
SELECT count(*) AS n_rows, count(demand) AS n_values, count(DISTINCT geohash) AS n_locations,
    min(day_no) AS first_day, max(day_no) AS last_day,
    (SELECT count(*) FROM demand_history) - count(*) AS n_excluded
FROM history"""

LOCATION_PROFILE = f"""
WITH {READINGS}
SELECT geohash, avg(demand) AS hgeo_mean, stddev_samp(demand) AS hgeo_std,
    quantile_cont(demand, 0.5) AS hgeo_med, min(demand) AS hgeo_min, max(demand) AS hgeo_max,
    count(demand) AS hgeo_cnt, quantile_cont(demand, 0.25) AS hgeo_q25,
    quantile_cont(demand, 0.75) AS hgeo_q75, quantile_cont(demand, 0.9) AS hgeo_q90,
    CASE WHEN hgeo_cnt < 3 THEN NULL WHEN hgeo_min = hgeo_max THEN 0
        ELSE avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5)
            * sqrt(hgeo_cnt * (hgeo_cnt - 1)) / (hgeo_cnt - 2) END AS hgeo_skew,
    hgeo_q75 - hgeo_q25 AS hgeo_iqr, hgeo_max - hgeo_min AS hgeo_range,
    hgeo_std / (hgeo_mean + 1e-8) AS hgeo_cv
FROM (SELECT *, demand - avg(demand) OVER (PARTITION BY geohash) AS deviation FROM history)
WHERE geohash IS NOT NULL GROUP BY geohash"""

LOCATION_CLOCK_PROFILE = f"""
WITH {READINGS}
SELECT geohash, clock, avg(demand) AS hgts_mean, stddev_samp(demand) AS hgts_std,
    quantile_cont(demand, 0.5) AS hgts_med, count(demand) AS hgts_cnt
FROM history WHERE geohash IS NOT NULL AND clock IS NOT NULL GROUP BY geohash, clock"""

LOCATION_HOUR_PROFILE = f"""
WITH {READINGS}
SELECT geohash, hour, avg(demand) AS hgh_mean, stddev_samp(demand) AS hgh_std,
    quantile_cont(demand, 0.5) AS hgh_med, min(demand) AS hgh_min, max(demand) AS hgh_max
FROM history WHERE geohash IS NOT NULL AND hour IS NOT NULL GROUP BY geohash, hour"""

LOCATION_SLOT_PROFILE = f"""
WITH {READINGS}
SELECT geohash, time_slot, avg(demand) AS hgs_mean, stddev_samp(demand) AS hgs_std
FROM history WHERE geohash IS NOT NULL AND time_slot IS NOT NULL GROUP BY geohash, time_slot"""

CITY_TIME_PROFILE = f"""
WITH {READINGS}
SELECT * FROM (
    SELECT time_slot, hour, avg(demand) AS hslot_mean
    FROM history WHERE hour IS NOT NULL GROUP BY time_slot, hour
)
{join_grouped("history", "hour", "avg(demand) AS hh_mean, stddev_samp(demand) AS hh_std")}"""

AREA_PROFILE = f"""
WITH {READINGS}
SELECT * FROM (
    SELECT geo_prefix5, geo_prefix4, avg(demand) AS hp5_mean, stddev_samp(demand) AS hp5_std,
        count(demand) AS hp5_cnt
    FROM history WHERE geohash IS NOT NULL GROUP BY geo_prefix5, geo_prefix4
) JOIN (
    SELECT geo_prefix4, avg(demand) AS hp4_mean, stddev_samp(demand) AS hp4_std,
        count(demand) AS hp4_cnt
    FROM history GROUP BY geo_prefix4
) USING (geo_prefix4)"""

AREA_HOUR_PROFILE = f"""
WITH {READINGS}
SELECT * FROM (
    SELECT geo_prefix5, hour, geo_prefix4, avg(demand) AS hp5h_mean, stddev_samp(demand) AS hp5h_std
    FROM history WHERE geohash IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
{join_grouped("history", "geo_prefix4, hour", "avg(demand) AS hp4h_mean")}"""

_WEEKDAY_MEANS = ", ".join(
    f"avg(demand) FILTER ((day_no - 1) % 7 = {day}) AS dow{day}_mean"
    for day in range(7)
)

WEEKDAY_PROFILE = f"""
WITH {READINGS},
dated AS (SELECT * FROM history WHERE day_no >= 1 AND geohash IS NOT NULL)
SELECT geohash, hour, {_WEEKDAY_MEANS} FROM dated WHERE hour IS NOT NULL GROUP BY geohash, hour
UNION ALL
SELECT geohash, -1, {_WEEKDAY_MEANS} FROM dated GROUP BY geohash"""

DAILY_STABILITY = f"""
WITH {READINGS}
SELECT geohash, count(mean) AS n_days, avg(mean) AS daily_geo_mean,
    stddev_samp(mean) AS daily_geo_std, daily_geo_std / (daily_geo_mean + 1e-8) AS daily_cv
FROM (SELECT geohash, day_no, avg(demand) AS mean FROM history GROUP BY ALL)
WHERE geohash IS NOT NULL GROUP BY geohash"""

HOURLY_VOLATILITY = f"""
WITH {READINGS}
SELECT geohash, hour, count(mean) AS n_days, stddev_samp(mean) AS hourly_vol
FROM (SELECT geohash, hour, day_no, avg(demand) AS mean FROM history GROUP BY ALL)
WHERE geohash IS NOT NULL AND hour IS NOT NULL GROUP BY geohash, hour"""

TREND_RATIOS = f"""
WITH {READINGS}
SELECT profile_level, geo_key AS geohash, time_key, avg(demand) AS overall_mean,
    {RECENT_MEAN} AS recent_mean, recent_mean / (overall_mean + 1e-8) AS trend_ratio
FROM ({explode_levels_sql("history", ["geohash", "geohash_hour", "geohash_clock"])})
GROUP BY profile_level, geo_key, time_key"""

TRENDING_LOCATIONS = f"""
WITH {READINGS},
trends AS (
    SELECT geohash, avg(demand) AS overall_mean, {RECENT_MEAN} AS recent_mean,
        recent_mean - overall_mean AS trend
    FROM history WHERE geohash IS NOT NULL GROUP BY geohash
)
SELECT if(trend > 0, 'growing', 'declining') AS direction,
    row_number() OVER (PARTITION BY trend > 0 ORDER BY abs(round(trend, 12)) DESC, geohash)::INT
        AS place,
    *
FROM trends WHERE round(trend, 12) <> 0 QUALIFY place <= 30"""

_LAG_LEVELS = [
    "geohash_clock",
    "geohash_hour",
    "geohash",
    "prefix5_hour",
    "prefix4_hour",
    "hour",
    "slot",
]

PREVIOUS_DAY_PROFILES = f"""
WITH {ROWS}
SELECT profile_level, geo_key, time_key, count(*) AS n_values, avg(demand) AS demand_mean,
    if(profile_level IN ('geohash_clock', 'geohash'), quantile_cont(demand, 0.5), NULL)
        AS demand_med,
    if(profile_level IN ('geohash_hour', 'geohash'), stddev_samp(demand), NULL) AS demand_std,
    if(profile_level = 'geohash', min(demand), NULL) AS demand_min,
    if(profile_level = 'geohash', max(demand), NULL) AS demand_max
FROM ({explode_levels_sql("lag_day", _LAG_LEVELS)})
GROUP BY profile_level, geo_key, time_key"""
