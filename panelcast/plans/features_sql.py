"""DuckDB SQL equivalents of the feature engineering jobs."""

from panelcast.plans import profiles_sql
from panelcast.plans.shared_sql import (
    FOLDS,
    READINGS,
    RECENT_MEAN,
    ROWS,
    WEEKDAY_MEAN,
    join_grouped,
    fallback_lookup_sql,
)

STACK_TRAIN_TEST = f"""
WITH {ROWS}
SELECT role, row_index, geohash, day_no, clock, demand, road_type, lanes, large_vehicles,
    landmarks, temperature, weather, train_mean
FROM stacked"""

TIME_FEATURES = f"""
WITH {ROWS}
SELECT role, row_index, hour, minute, time_slot,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * time_slot / 96) AS slot_sin, cos(2 * pi() * time_slot / 96) AS slot_cos,
    (hour BETWEEN 7 AND 10)::INT AS is_rush_morning,
    (hour BETWEEN 16 AND 19)::INT AS is_rush_evening,
    (hour NOT BETWEEN 6 AND 21)::INT AS is_night,
    (hour BETWEEN 11 AND 14)::INT AS is_midday,
    period
FROM stacked"""

GEOHASH_FEATURES = f"""
WITH {ROWS},
digits AS (
    SELECT substr('0123456789bcdefghjkmnpqrstuvwxyz', i + 1, 1) AS digit, i::INT AS worth
    FROM range(32) t(i)
)
SELECT role, row_index, geo_prefix4, geo_prefix5,
    nullif(substr(geohash, 5, 1), '') AS geo_char5, nullif(substr(geohash, 6, 1), '') AS geo_char6,
    coalesce(fifth.worth, 0) AS geo_c5_ord, coalesce(sixth.worth, 0) AS geo_c6_ord
FROM stacked
LEFT JOIN digits fifth ON fifth.digit = substr(geohash, 5, 1)
LEFT JOIN digits sixth ON sixth.digit = substr(geohash, 6, 1)"""

CATEGORY_CODES = f"""
WITH {ROWS}
SELECT role, row_index, large_vehicles_enc, landmarks_enc, road_type_enc, weather_enc,
    lanes * large_vehicles_enc AS lanes_x_large, 10 * road_type_enc + weather_enc AS road_weather,
    10 * road_type_enc + lanes AS road_lanes
FROM stacked"""

TEMPERATURE_INTERACTIONS = f"""
WITH {ROWS}
SELECT role, row_index, temperature IS NULL AS was_missing, filled AS temperature,
    filled * lanes AS temp_x_lanes,
    CASE WHEN filled IS NOT NULL THEN if(landmarks = 'Yes', filled, 0) END AS temp_x_landmark,
    filled * filled AS temp_sq
FROM (SELECT *, coalesce(temperature, quantile_cont(temperature, 0.5) OVER ()) AS filled
      FROM stacked)"""

FREQUENCY_ENCODING = f"""
WITH {ROWS}
SELECT role, row_index, count(*) OVER (PARTITION BY geohash) AS geohash_freq,
    count(*) OVER (PARTITION BY geo_prefix4) AS geo_prefix4_freq,
    count(*) OVER (PARTITION BY geo_prefix5) AS geo_prefix5_freq,
    ln(1 + geohash_freq) AS log_geo_freq
FROM stacked"""

LOCATION_FOLDS = f"WITH RECURSIVE {FOLDS} SELECT * FROM folds"

_CATEGORIES = (
    "geohash",
    "geo_prefix4",
    "geo_prefix5",
    "hour",
    "time_slot",
    "road_type_enc",
    "weather_enc",
    "lanes",
    "period",
)


def _render_per_category(template: str) -> str:
    return ",\n".join(template.format(c=category) for category in _CATEGORIES)


_OTHER_FOLDS_MEANS = _render_per_category(
    """coalesce((SELECT avg(o.demand) FROM dealt o WHERE o.{c} = r.{c} AND o.fold <> r.fold),
        train_mean) AS {c}_te"""
)
_TRAIN_MEANS = _render_per_category(
    "coalesce((SELECT avg(o.demand) FROM train o WHERE o.{c} = r.{c}), train_mean) AS {c}_te"
)
_TRAIN_SPREADS = _render_per_category(
    "coalesce((SELECT stddev_samp(o.demand) FROM train o WHERE o.{c} = r.{c}), 0) AS {c}_te_std"
)

TARGET_ENCODING_OUT_OF_FOLD = f"""
WITH RECURSIVE {ROWS}, {FOLDS},
dealt AS MATERIALIZED (SELECT * FROM train JOIN folds USING (geohash))
SELECT row_index, fold, {_OTHER_FOLDS_MEANS} FROM dealt r"""

TARGET_ENCODING_TEST = f"WITH {ROWS} SELECT row_index, {_TRAIN_MEANS} FROM test r"

TARGET_MEANS = f"""
SELECT 'train' AS role, * FROM ({TARGET_ENCODING_OUT_OF_FOLD})
UNION ALL BY NAME SELECT 'test' AS role, * FROM ({TARGET_ENCODING_TEST})"""

TARGET_SPREAD_ENCODING = (
    f"WITH {ROWS} SELECT role, row_index, {_TRAIN_SPREADS} FROM stacked r"
)


def _join_statistics_sql(source: str, keys: str, prefix: str, *names: str) -> str:
    aggregates = {
        "mean": "avg(demand)",
        "std": "stddev_samp(demand)",
        "med": "quantile_cont(demand, 0.5)",
        "min": "min(demand)",
        "max": "max(demand)",
        "cnt": "count(demand)",
    }
    return join_grouped(
        source, keys, ", ".join(f"{aggregates[n]} AS {prefix}_{n}" for n in names)
    )


HISTORY_PROFILE_FEATURES = f"""
WITH {READINGS}, {ROWS}
SELECT role, row_index, COLUMNS('^h(geo|gts|gh|gs|h|slot|p5h|p4h|p5|p4)_')
FROM stacked
LEFT JOIN ({profiles_sql.LOCATION_PROFILE}) USING (geohash)
LEFT JOIN ({profiles_sql.LOCATION_CLOCK_PROFILE}) USING (geohash, clock)
LEFT JOIN ({profiles_sql.LOCATION_HOUR_PROFILE}) USING (geohash, hour)
LEFT JOIN ({profiles_sql.LOCATION_SLOT_PROFILE}) USING (geohash, time_slot)
{_join_statistics_sql("history", "hour", "hh", "mean", "std")}
{_join_statistics_sql("history", "time_slot", "hslot", "mean")}
{_join_statistics_sql("history", "geo_prefix5, hour", "hp5h", "mean", "std")}
{_join_statistics_sql("history", "geo_prefix4, hour", "hp4h", "mean")}
{_join_statistics_sql("history", "geo_prefix5", "hp5", "mean", "std", "cnt")}
{_join_statistics_sql("history", "geo_prefix4", "hp4", "mean", "std", "cnt")}"""

HISTORY_CONTRAST_FEATURES = f"""
WITH {READINGS}, {ROWS}
SELECT role, row_index, mean_1 - mean_2 AS h_diff_gts_gh, mean_2 - mean_3 AS h_diff_gh_geo,
    mean_1 / (mean_3 + 1e-8) AS h_ratio_gts_geo, mean_2 / (mean_6 + 1e-8) AS h_ratio_gh_global,
    mean AS h_lookup
FROM ({fallback_lookup_sql("stacked", "history", "mean")})"""


def _join_recent_statistics_sql(keys: str, level: str) -> str:
    aggregates = f"""{RECENT_MEAN} AS recent_{level}_mean,
        stddev_samp(demand) FILTER (day_no >= 40) AS recent_{level}_std,
        {RECENT_MEAN} - avg(demand) AS trend_{level}"""
    return join_grouped("history", keys, aggregates)


RECENT_TREND_FEATURES = f"""
WITH {READINGS}, {ROWS}
SELECT role, row_index, recent_gts_mean, recent_gts_std, recent_gh_mean, recent_geo_mean,
    recent_geo_std, trend_geo, trend_gts, trend_gh
FROM stacked
{_join_recent_statistics_sql("geohash, clock", "gts")}
{_join_recent_statistics_sql("geohash, hour", "gh")}
{_join_recent_statistics_sql("geohash", "geo")}"""

SAME_WEEKDAY_FEATURES = f"""
WITH {READINGS}, {ROWS}
SELECT role, row_index, same_dow_geo, same_dow_gh
FROM stacked
{join_grouped("history", "geohash", f"{WEEKDAY_MEAN} AS same_dow_geo")}
{join_grouped("history", "geohash, hour", f"{WEEKDAY_MEAN} AS same_dow_gh")}"""

STABILITY_SUPPORT_FEATURES = f"""
WITH {READINGS}, {ROWS}
SELECT role, row_index, daily_geo_std, daily_cv, hourly_vol, hist_geo_freq,
    ln(1 + coalesce(hist_geo_freq, 0)) AS log_hist_geo_freq
FROM stacked
LEFT JOIN ({profiles_sql.DAILY_STABILITY}) USING (geohash)
LEFT JOIN ({profiles_sql.HOURLY_VOLATILITY}) USING (geohash, hour)
{join_grouped("history", "geohash", "count(demand) AS hist_geo_freq")}"""

PREVIOUS_DAY_FEATURES = f"""
WITH {ROWS},
unmasked AS (
    SELECT role, row_index, COLUMNS('^lag48_'),
        coalesce(lag48_gts_mean, lag48_gh_mean, lag48_geo_mean, lag48_p5h_mean, lag48_p4h_mean,
            lag48_h_mean, train_mean) AS lag48_lookup,
        lag48_gts_mean - lag48_gh_mean AS lag48_diff_ts_h,
        lag48_gts_mean / (lag48_geo_mean + 1e-8) AS lag48_ratio_ts_geo
    FROM (SELECT * FROM stacked WHERE role = 'test' OR day_no <> 48)
    {_join_statistics_sql("lag_day", "geohash, clock", "lag48_gts", "mean", "med")}
    {_join_statistics_sql("lag_day", "geohash, hour", "lag48_gh", "mean", "std")}
    {_join_statistics_sql("lag_day", "geohash", "lag48_geo", "mean", "std", "min", "max", "med", "cnt")}
    {_join_statistics_sql("lag_day", "geo_prefix5, hour", "lag48_p5h", "mean")}
    {_join_statistics_sql("lag_day", "geo_prefix4, hour", "lag48_p4h", "mean")}
    {_join_statistics_sql("lag_day", "hour", "lag48_h", "mean")}
    {_join_statistics_sql("lag_day", "time_slot", "lag48_slot", "mean")}
)
SELECT * FROM (SELECT role, row_index FROM stacked) LEFT JOIN unmasked USING (role, row_index)"""

FEATURE_TABLE_BUILD = f"""
SELECT * EXCLUDE (geo_prefix4, geo_prefix5, geo_char5, geo_char6, was_missing)
FROM (SELECT role, row_index, geohash, demand, day_no, lanes FROM ({STACK_TRAIN_TEST}))
JOIN ({TIME_FEATURES}) USING (role, row_index)
JOIN ({GEOHASH_FEATURES}) USING (role, row_index)
JOIN ({CATEGORY_CODES}) USING (role, row_index)
JOIN ({TEMPERATURE_INTERACTIONS}) USING (role, row_index)
JOIN ({FREQUENCY_ENCODING}) USING (role, row_index)
JOIN ({HISTORY_PROFILE_FEATURES}) USING (role, row_index)
JOIN ({HISTORY_CONTRAST_FEATURES}) USING (role, row_index)
JOIN ({RECENT_TREND_FEATURES}) USING (role, row_index)
JOIN ({SAME_WEEKDAY_FEATURES}) USING (role, row_index)
JOIN ({STABILITY_SUPPORT_FEATURES}) USING (role, row_index)
JOIN ({PREVIOUS_DAY_FEATURES}) USING (role, row_index)
JOIN ({TARGET_SPREAD_ENCODING}) USING (role, row_index)
JOIN ({TARGET_MEANS}) USING (role, row_index)"""

FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT role, row_index, demand,
        COLUMNS(* EXCLUDE (role, row_index, geohash, demand, fold))::DOUBLE
    FROM ({FEATURE_TABLE_BUILD})
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (role, row_index, demand))))"""

FEATURE_MATRIX = f"""
SELECT role, row_index, demand, list(value::FLOAT ORDER BY feature) AS features,
    (count(*) - count(value))::INT AS n_missing
FROM ({FEATURE_VALUES}) GROUP BY role, row_index, demand"""
