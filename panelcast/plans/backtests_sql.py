"""DuckDB reference queries for the out-of-time baseline scores."""

from panelcast.plans.shared_sql import (
    READINGS,
    join_grouped,
    fallback_lookup_sql,
    r2,
    rmse,
)


def _both_lookups_sql(first_day: int) -> str:
    history_subquery = (
        f"({fallback_lookup_sql('scored', 'older', 'history', 'score_day, ')})"
    )
    return f"""
WITH {READINGS},
timed AS (
    SELECT *, score_day - day_no::BIGINT AS age
    FROM usable, (SELECT day::INT AS score_day FROM generate_series({first_day}, 47) t(day))
),
scored AS (SELECT * FROM timed WHERE age = 0),
day_before AS (SELECT * FROM timed WHERE age = 1),
older AS (SELECT * FROM timed WHERE age >= 2),
forecasts AS ({fallback_lookup_sql(history_subquery, "day_before", "previous", "score_day, ")})"""


TEMPORAL_HOLDOUT_SCORES = f"""
{_both_lookups_sql(41)}
SELECT score_day, method, count(*) AS n_rows, {rmse("prediction")} AS rmse, {r2("prediction")} AS r2
FROM (
    SELECT score_day, demand, mean, coalesce(history, mean) AS history_lookup,
        coalesce(previous, mean) AS previous_day_lookup
    FROM forecasts {join_grouped("day_before", "score_day", "avg(demand) AS mean")}
    WHERE mean IS NOT NULL
) UNPIVOT (prediction FOR method IN (mean, history_lookup, previous_day_lookup))
GROUP BY score_day, method"""

BASELINE_COMPARISON = f"""
SELECT method, count(r2) AS n_days, avg(r2) AS mean_r2, min(r2) AS min_r2, max(r2) AS max_r2,
    row_number() OVER (ORDER BY round(mean_r2, 12) DESC NULLS LAST, method)::INT AS place
FROM ({TEMPORAL_HOLDOUT_SCORES}) GROUP BY method"""

REPLAYED_BASELINE_SCORES = f"""
{_both_lookups_sql(45)},
train AS (SELECT * FROM timed WHERE age = 1 OR (age = 0 AND time_slot <= 8))
SELECT score_day, n_train, count(*) AS n_scored, {r2("mean")} AS r2_mean,
    {r2("coalesce(history, mean)")} AS r2_history,
    {r2("coalesce(previous, mean)")} AS r2_previous_day
FROM forecasts {join_grouped("train", "score_day", "count(*) AS n_train, avg(demand) AS mean")}
WHERE time_slot BETWEEN 9 AND 55 GROUP BY score_day, n_train"""
