"""DuckDB reference queries for the diagnostic reports."""

from panelcast.plans.features_sql import (
    FEATURE_VALUES,
    HISTORY_CONTRAST_FEATURES,
    PREVIOUS_DAY_FEATURES,
    TARGET_MEANS,
)
from panelcast.plans.profiles_sql import DAILY_STABILITY
from panelcast.plans.shared_sql import (
    FOLDS,
    READINGS,
    ROWS,
    fallback_lookup_sql,
    r2,
    rmse,
)

_PLACE_KEYS = {"geohash": "geohash", "prefix5": "geo_prefix5", "prefix4": "geo_prefix4"}

_ANSWERED = f"WITH {READINGS}, {ROWS}, answered AS ({fallback_lookup_sql('train', 'history', 'mean')})"

FALLBACK_LEVEL_ACCURACY = _ANSWERED + " UNION ALL ".join(f"""
    SELECT {n} AS level_no, count(mean_{n}) AS n_available, {rmse(f"mean_{n}")} AS rmse_available,
        count(*) FILTER (mean_level = {n}) AS n_used,
        {rmse(f"if(mean_level = {n}, mean, NULL)")} AS rmse_used
    FROM answered""" for n in range(1, 7))

ERROR_BY_VOLATILITY = f"""
{_ANSWERED}
SELECT CASE WHEN daily_cv IS NULL THEN -1 ELSE least(floor(10 * daily_cv), 5) END::INT AS band,
    count(DISTINCT geohash) AS n_locations, count(*) AS n_rows, avg(demand) AS mean_demand,
    avg(mean - demand) AS bias, {rmse("mean")} AS rmse
FROM answered LEFT JOIN ({DAILY_STABILITY}) USING (geohash) WHERE mean IS NOT NULL GROUP BY band"""

COLD_START_COVERAGE = f"WITH {READINGS}, {ROWS}" + " UNION ALL ".join(f"""
    SELECT '{level}' AS key_level, in_train, in_history, count(DISTINCT {key}) AS n_keys,
        count(*) AS n_rows
    FROM (
        SELECT {key}, EXISTS (FROM train WHERE train.{key} = test.{key}) AS in_train,
            EXISTS (FROM history h WHERE h.{key} = test.{key} AND h.demand IS NOT NULL)
                AS in_history
        FROM test
    )
    GROUP BY in_train, in_history""" for level, key in _PLACE_KEYS.items())

FOLD_LEAKAGE_COMPARISON = f"""
WITH RECURSIVE {ROWS}, {FOLDS},
dealt AS MATERIALIZED (
    SELECT *, fold AS by_location, (row_index % 5 + 5) % 5 AS by_row
    FROM train JOIN folds USING (geohash)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{scheme}' AS scheme, '{level}' AS key_level, count(encoding) AS n_matched,
        {r2("coalesce(encoding, train_mean)")} AS r2
    FROM (
        SELECT *, (
            SELECT avg(o.demand) FROM dealt o WHERE o.{key} = r.{key} AND o.{scheme} <> r.{scheme}
        ) AS encoding
        FROM dealt r
    )""" for scheme in ("by_location", "by_row") for level, key in _PLACE_KEYS.items()
)


def _leakage_audit_sql(
    guard: str, feature_query: str, column: str, table: str, altered: str, guarded: str
) -> str:
    """Build a query that counts the rows whose feature changes when input demand is perturbed.

    Rows of ``table`` that match the ``altered`` predicate have their demand set to ``1 - demand``.
    """
    perturbed_table = (
        f"(SELECT * REPLACE (if({altered}, 1 - demand, demand) AS demand) FROM {table})"
    )
    return f"""
    SELECT '{guard}' AS guard, count(*) FILTER (guarded) AS n_guarded,
        count(*) FILTER (changed AND guarded) AS guarded_changed,
        count(*) FILTER (changed AND NOT guarded) AS other_changed
    FROM (
        SELECT ({guarded}) IS TRUE AS guarded, abs(a.{column} - b.{column}) > 1e-9
            OR (a.{column} IS NULL) <> (b.{column} IS NULL) AS changed
        FROM stacked JOIN ({feature_query}) a USING (role, row_index)
        JOIN ({feature_query.replace(table, perturbed_table)}) b USING (role, row_index)
    )"""


_IN_FIRST_FOLD = "geohash IN (FROM first_fold)"
_AUDITS = (
    _leakage_audit_sql(
        "history_cutoff",
        HISTORY_CONTRAST_FEATURES,
        "h_lookup",
        "demand_history",
        altered="day_no > 47",
        guarded="true",
    ),
    _leakage_audit_sql(
        "lag_mask",
        PREVIOUS_DAY_FEATURES,
        "lag48_lookup",
        "demand_train",
        altered="day_no = 48",
        guarded="role = 'train' AND day_no = 48",
    ),
    _leakage_audit_sql(
        "out_of_fold",
        TARGET_MEANS,
        "hour_te",
        "demand_train",
        altered=_IN_FIRST_FOLD,
        guarded=f"a.fold = 0 AND hour IN (SELECT hour FROM train WHERE NOT {_IN_FIRST_FOLD})",
    ),
)

LEAKAGE_AUDIT = f"""
WITH RECURSIVE {ROWS}, {FOLDS}, first_fold AS (SELECT geohash FROM folds WHERE fold = 0)
{" UNION ALL ".join(_AUDITS)}"""

TRAIN_TEST_FEATURE_SHIFT = f"""
SELECT feature, avg((value IS NULL)::INT) FILTER (role = 'train') AS train_missing,
    avg((value IS NULL)::INT) FILTER (role = 'test') AS test_missing,
    avg(value) FILTER (role = 'train') AS train_mean,
    avg(value) FILTER (role = 'test') AS test_mean,
    stddev_samp(value) FILTER (role = 'train') AS train_std,
    if(train_std >= 1e-6, (test_mean - train_mean) / train_std, NULL) AS mean_shift
FROM ({FEATURE_VALUES}) GROUP BY feature"""
