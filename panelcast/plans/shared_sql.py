"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

VALID_CLOCK = """regexp_full_match(clock, '[0-9]{1,2}:[0-9]{1,2}')
    AND TRY_CAST(split_part(clock, ':', 1) AS INT) < 24
    AND TRY_CAST(split_part(clock, ':', 2) AS INT) < 60"""

DERIVED_KEYS = f"""
    CASE WHEN {VALID_CLOCK} THEN TRY_CAST(split_part(clock, ':', 1) AS INT) END AS hour,
    CASE WHEN {VALID_CLOCK} THEN TRY_CAST(split_part(clock, ':', 2) AS INT) END AS minute,
    hour * 4 + minute // 15 AS time_slot,
    left(geohash, 5) AS geo_prefix5,
    left(geohash, 4) AS geo_prefix4"""

READINGS = f"""
readings AS (
    SELECT *, {DERIVED_KEYS}
    FROM (SELECT geohash6 AS geohash, day_no, clock, if(isnan(demand), NULL, demand) AS demand
          FROM demand_history)
),
history AS (SELECT * FROM readings WHERE day_no <= 47),
usable AS (
    SELECT * FROM readings
    WHERE geohash IS NOT NULL AND day_no IS NOT NULL AND hour IS NOT NULL AND demand IS NOT NULL
)"""

ROWS = f"""
stacked AS (
    SELECT * REPLACE (if(isnan(temperature), NULL, temperature) AS temperature), {DERIVED_KEYS},
        hour // 6 AS period,
        CASE large_vehicles WHEN 'Allowed' THEN 1 ELSE 0 END AS large_vehicles_enc,
        CASE landmarks WHEN 'Yes' THEN 1 ELSE 0 END AS landmarks_enc,
        CASE road_type WHEN 'Residential' THEN 0 WHEN 'Street' THEN 1 WHEN 'Highway' THEN 2
            ELSE -1 END AS road_type_enc,
        CASE weather WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 1 WHEN 'Foggy' THEN 2
            WHEN 'Snowy' THEN 3 ELSE -1 END AS weather_enc,
        (SELECT avg(demand) FROM demand_train) AS train_mean
    FROM (SELECT 'train' AS role, * FROM demand_train
          UNION ALL BY NAME SELECT 'test' AS role, * FROM demand_test)
),
train AS (SELECT * FROM stacked WHERE role = 'train'),
test AS (SELECT * FROM stacked WHERE role = 'test'),
lag_day AS (SELECT * FROM train WHERE day_no = 48)"""

MESSAGES = f"""
messages AS (
    SELECT * FROM (
        SELECT *, {DERIVED_KEYS}
        FROM (SELECT DISTINCT message_id, sent_at, geohash6 AS geohash, day_no, clock, demand
              FROM history_feed)
    )
    WHERE geohash IS NOT NULL AND day_no IS NOT NULL AND hour IS NOT NULL AND NOT isnan(demand)
)"""

RECENT_MEAN = "avg(demand) FILTER (day_no >= 40)"
WEEKDAY_MEAN = "avg(demand) FILTER (day_no IN (6, 13, 20, 27, 34, 41))"

FALLBACK_KEYS = (
    "geohash, clock",
    "geohash, hour",
    "geohash",
    "geo_prefix5, hour",
    "geo_prefix4, hour",
    "hour",
)

LEVEL_KEYS = {
    "geohash": ("geohash", "'*'"),
    "geohash_clock": ("geohash", "clock"),
    "geohash_hour": ("geohash", "hour"),
    "geohash_slot": ("geohash", "time_slot"),
    "prefix5": ("geo_prefix5", "'*'"),
    "prefix5_hour": ("geo_prefix5", "hour"),
    "prefix4": ("geo_prefix4", "'*'"),
    "prefix4_hour": ("geo_prefix4", "hour"),
    "hour": ("'*'", "hour"),
    "slot": ("'*'", "time_slot"),
}


def r2(prediction: str) -> str:
    """Return an aggregate expression for the R2 of ``prediction`` against ``demand``."""
    return f"""CASE WHEN min(demand) < max(demand)
        THEN 1 - avg(pow({prediction} - demand, 2)) / var_pop(demand) END"""


def rmse(prediction: str) -> str:
    """Return an aggregate expression for the RMSE of ``prediction`` against ``demand``."""
    return f"sqrt(avg(pow({prediction} - demand, 2)))"


def join_grouped(source: str, keys: str, aggregates: str) -> str:
    """Return a LEFT JOIN clause against ``source`` aggregated by ``keys``."""
    return f"LEFT JOIN (SELECT {keys}, {aggregates} FROM {source} GROUP BY {keys}) USING ({keys})"


def fallback_lookup_sql(
    target: str, source: str, name: str, key_prefix: str = ""
) -> str:
    """Build a query that joins the mean demand of ``source`` at six fallback levels to ``target``.

    Adds each level's mean as ``<name>_<n>``, the first non-null mean as ``<name>`` and the level
    it came from as ``<name>_level``.
    """
    levels = range(1, len(FALLBACK_KEYS) + 1)
    joins = "\n".join(
        join_grouped(source, key_prefix + keys, f"avg(demand) AS {name}_{level}")
        for level, keys in zip(levels, FALLBACK_KEYS, strict=True)
    )
    return f"""
    SELECT *, coalesce({", ".join(f"{name}_{n}" for n in levels)}) AS {name},
        CASE {" ".join(f"WHEN {name}_{n} IS NOT NULL THEN {n}" for n in levels)} END
            AS {name}_level
    FROM {target} {joins}"""


def explode_levels_sql(source: str, levels: list[str]) -> str:
    """Build a query that emits each ``source`` row once per level for which it has no null key."""
    return " UNION ALL ".join(
        f"""SELECT '{level}' AS profile_level, {geo_key} AS geo_key,
            CAST({time_key} AS VARCHAR) AS time_key, day_no, demand
        FROM {source} WHERE {geo_key} IS NOT NULL AND {time_key} IS NOT NULL"""
        for level, (geo_key, time_key) in LEVEL_KEYS.items()
        if level in levels
    )


def balanced_folds_sql(source: str, name: str = "folds") -> str:
    """Build recursive CTEs that greedily assign each ``source`` location to the smallest fold."""
    return f"""
{name}_queue AS MATERIALIZED (
    SELECT geohash, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, geohash) AS turn
    FROM {source} GROUP BY geohash
),
{name}_deal(turn, fold, loads) AS (
    SELECT 0::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT q.turn, list_position(d.loads, list_min(d.loads)) - 1,
        [d.loads[i] + if(i = list_position(d.loads, list_min(d.loads)), q.n_rows, 0)
         FOR i IN [1, 2, 3, 4, 5]]
    FROM {name}_deal d JOIN {name}_queue q ON q.turn = d.turn + 1
),
{name} AS MATERIALIZED (
    SELECT geohash, n_rows, fold FROM {name}_queue JOIN {name}_deal USING (turn)
)"""


FOLDS = balanced_folds_sql("demand_train")

LATEST_MESSAGES = f"""
{MESSAGES},
latest AS (
    SELECT geohash, day_no, time_slot, message_id, demand FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY geohash, day_no, time_slot ORDER BY sent_at DESC, message_id DESC, demand DESC
    ) = 1
)"""
