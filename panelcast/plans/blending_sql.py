"""DuckDB reference queries for scoring, blending and stacking, each computed from row-level data."""

from panelcast.plans.shared_sql import (
    FOLDS,
    READINGS,
    RECENT_MEAN,
    ROWS,
    WEEKDAY_MEAN,
    balanced_folds_sql,
    join_grouped,
    r2,
    rmse,
)

_MEANS = (
    f"avg(demand) AS long_run, {RECENT_MEAN} AS recent, {WEEKDAY_MEAN} AS same_weekday"
)

_MEMBERS = f"""
WITH RECURSIVE {READINGS}, {ROWS}, {FOLDS},
members AS MATERIALIZED (
    SELECT role, row_index, geohash, if(role = 'train', fold, NULL) AS fold, demand,
        coalesce(long_run, train_mean) AS m1, coalesce(recent, m1) AS m2,
        coalesce(same_weekday, m1) AS m3
    FROM stacked LEFT JOIN folds USING (geohash)
    {join_grouped("history", "geohash, hour", _MEANS)}
),
labelled AS (SELECT * FROM members WHERE role = 'train')"""

_BLEND = "(w1_pct * m1 + w2_pct * m2 + w3_pct * m3) / 100"

_GRID = f"""
grid AS MATERIALIZED (
    SELECT w1_pct, w2_pct, w3_pct, {r2(_BLEND)} AS r2,
        row_number() OVER (ORDER BY round(r2, 12) DESC, w1_pct, w2_pct) = 1 AS is_best
    FROM labelled, (
        SELECT a::INT AS w1_pct, b::INT AS w2_pct, 100 - w1_pct - w2_pct AS w3_pct
        FROM generate_series(10, 75, 5) s(a), generate_series(5, 75, 5) t(b) WHERE w3_pct >= 5
    )
    GROUP BY w1_pct, w2_pct, w3_pct
)"""


def _determinant_sql(*columns: str) -> str:
    a, b, c = columns
    return f"""({a}1 * ({b}2 * {c}3 - {b}3 * {c}2) - {b}1 * ({a}2 * {c}3 - {a}3 * {c}2)
        + {c}1 * ({a}2 * {b}3 - {a}3 * {b}2))"""


_NORMAL_EQUATIONS = ", ".join(
    f"covar_pop({column}, m{row}) * count(*) + {int(column == f'm{row}')} AS {name}{row}"
    for name, column in {"a": "m1", "b": "m2", "c": "m3", "y": "demand"}.items()
    for row in (1, 2, 3)
)

# Solve the centred normal equations with Cramer's rule.
_RIDGE = f"""
ridge AS MATERIALIZED (
    SELECT left_out, n_fit,
        {_determinant_sql(*"ybc")} / {_determinant_sql(*"abc")} AS w1,
        {_determinant_sql(*"ayc")} / {_determinant_sql(*"abc")} AS w2,
        {_determinant_sql(*"aby")} / {_determinant_sql(*"abc")} AS w3,
        mean_y - w1 * mean_1 - w2 * mean_2 - w3 * mean_3 AS intercept
    FROM (
        SELECT left_out::INT AS left_out, count(*) AS n_fit, avg(demand) AS mean_y,
            avg(m1) AS mean_1, avg(m2) AS mean_2, avg(m3) AS mean_3, {_NORMAL_EQUATIONS}
        FROM range(5) t(left_out) JOIN labelled ON fold <> left_out GROUP BY left_out
    )
),
ridge_rows AS MATERIALIZED (
    SELECT role, row_index, fold, demand, avg(intercept + w1 * m1 + w2 * m2 + w3 * m3) AS stack
    FROM members JOIN ridge ON fold IS NULL OR fold = left_out GROUP BY ALL
)"""

_CANDIDATES = f"""
{_MEMBERS}, {_GRID}, {_RIDGE},
candidates AS MATERIALIZED (
    SELECT * FROM (
        SELECT role, row_index, members.demand, m1, m2, m3, {_BLEND} AS blend, stack
        FROM members JOIN ridge_rows USING (role, row_index) JOIN grid ON is_best
    ) UNPIVOT INCLUDE NULLS (prediction FOR method IN (m1, m2, m3, blend, stack))
),
ranking AS (
    SELECT method, list_position(['m1', 'm2', 'm3', 'blend', 'stack'], method) AS candidate_no,
        {r2("prediction")} AS r2,
        row_number() OVER (ORDER BY round(r2, 12) DESC, candidate_no) = 1 AS is_best
    FROM candidates WHERE role = 'train' GROUP BY method
),
exported AS MATERIALIZED (
    SELECT unnest(if(is_best, [method, 'best'], [method])) AS method, row_index,
        CASE WHEN prediction < 0 THEN 0 WHEN prediction > 1 THEN 1 ELSE prediction END AS demand
    FROM candidates JOIN ranking USING (method) WHERE role = 'test'
)"""

MEMBER_FORECASTS = f"{_MEMBERS} SELECT * EXCLUDE (geohash) FROM members"

FOLD_R2_SCORES = f"""
{_MEMBERS}
SELECT member, coalesce(fold, -1) AS fold, count(*) AS n_rows, {rmse("prediction")} AS rmse,
    {r2("prediction")} AS r2
FROM labelled UNPIVOT (prediction FOR member IN (m1, m2, m3))
GROUP BY GROUPING SETS ((member, fold), (member))"""

BLEND_WEIGHT_SEARCH = f"{_MEMBERS}, {_GRID} SELECT * FROM grid"

BLEND_FORECAST = f"""
{_MEMBERS}, {_GRID}
SELECT row_index, w1_pct, w2_pct, w3_pct, least(greatest({_BLEND}, 0), 1) AS forecast
FROM members JOIN grid ON is_best WHERE role = 'test'"""

RIDGE_STACK_WEIGHTS = f"""
{_MEMBERS}, {_RIDGE}
SELECT fold, n_fit, intercept, w1, w2, w3, holdout_r2
FROM (SELECT left_out AS fold, * FROM ridge)
{join_grouped("ridge_rows", "fold", f"{r2('stack')} AS holdout_r2")}"""

RIDGE_STACK_FORECAST = f"""
{_MEMBERS}, {_RIDGE} SELECT role, row_index, fold, stack AS prediction FROM ridge_rows"""

CANDIDATE_SELECTION = f"{_CANDIDATES} SELECT * FROM ranking"

CANDIDATE_CSV_EXPORT = f"{_CANDIDATES} SELECT * FROM exported"

PSEUDO_LABELLED_ROWS = f"""
{_CANDIDATES}, {balanced_folds_sql("stacked", "new_folds")}
SELECT role, stacked.row_index, geohash, if(role = 'train', stacked.demand, best.demand) AS demand,
    fold
FROM stacked JOIN new_folds USING (geohash)
LEFT JOIN (SELECT * FROM exported WHERE method = 'best') best USING (row_index)"""
