"""DuckDB SQL equivalents of the ingestion and input validation jobs."""

from panelcast.plans.shared_sql import (
    DERIVED_KEYS,
    READINGS,
    ROWS,
    VALID_CLOCK,
    fallback_lookup_sql,
)


def _split_fields_sql(line: str) -> str:
    return f"""[
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _text(header: str) -> str:
    field = f"fields[list_position(header, {header})]"
    return (
        f"if({field} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, {field})"
    )


def _parse_integer_sql(text: str, dtype: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS {dtype}), NULL)"


def _parse_decimal_sql(text: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _non_history_field_sql(header: str) -> str:
    return _text(f"if(kind = 'history', NULL, '{header}')")


LINES = f"""
split_lines AS MATERIALIZED (
    SELECT file_id, kind, line_no::INT AS line_no, {_split_fields_sql("line")} AS fields, header
    FROM (
        SELECT *, {_split_fields_sql("lines[1]")} AS header, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id, kind,
                string_split_regex(regexp_replace(csv_text, '^\\x{{FEFF}}', ''), '\\r?\\n') AS lines
            FROM csv_drops
        )
    )
    WHERE line_no > 1 AND line <> ''
),
typed_lines AS MATERIALIZED (
    SELECT file_id, kind, line_no, len(fields) = len(header) AS is_whole,
        {_non_history_field_sql("Index")} AS index_text, {_parse_integer_sql("index_text", "BIGINT")} AS row_index,
        {_text("if(kind = 'history', 'geohash6', 'geohash')")} AS geohash,
        {_text("'day'")} AS day_text, {_parse_integer_sql("day_text", "INT")} AS day_no,
        {_text("'timestamp'")} AS clock,
        {_text("if(kind = 'test', NULL, 'demand')")} AS demand_text,
        {_parse_decimal_sql("demand_text")} AS demand,
        {_non_history_field_sql("RoadType")} AS road_type,
        {_non_history_field_sql("NumberofLanes")} AS lanes_text, {_parse_integer_sql("lanes_text", "INT")} AS lanes,
        {_non_history_field_sql("LargeVehicles")} AS large_vehicles,
        {_non_history_field_sql("Landmarks")} AS landmarks,
        {_non_history_field_sql("Temperature")} AS degrees_text, {_parse_decimal_sql("degrees_text")} AS temperature,
        {_non_history_field_sql("Weather")} AS weather
    FROM split_lines
),
lines AS MATERIALIZED (
    SELECT *,
        CASE WHEN NOT is_whole THEN 'field_count'
            WHEN list_count([index_text, day_text, demand_text, lanes_text, degrees_text])
                > list_count([row_index, day_no, demand, lanes, temperature]) THEN 'bad_number'
            WHEN geohash IS NULL OR day_no IS NULL OR clock IS NULL
                OR (kind <> 'history' AND row_index IS NULL)
                OR (kind = 'train' AND demand IS NULL) THEN 'missing_field'
            WHEN NOT ({VALID_CLOCK}) THEN 'bad_clock'
            WHEN demand NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS fault,
        row_number() OVER (PARTITION BY kind, row_index, fault ORDER BY file_id, line_no) AS turn,
        coalesce(fault, if(kind <> 'history' AND turn > 1, 'repeated_index', 'ok')) AS status
    FROM typed_lines
),
accepted AS (SELECT * EXCLUDE (status), {DERIVED_KEYS} FROM lines WHERE status = 'ok')"""

INGEST_HISTORY_CSV = f"""
WITH {LINES}
SELECT file_id, line_no, status, geohash, day_no, clock, demand
FROM (SELECT file_id, line_no, status FROM lines WHERE kind = 'history')
LEFT JOIN accepted USING (file_id, line_no)"""

INGEST_TRAIN_TEST_CSV = f"""
WITH {LINES}
SELECT file_id, line_no, role, status, row_index, geohash, day_no, clock, demand, road_type, lanes,
    large_vehicles, landmarks, temperature, weather
FROM (SELECT file_id, line_no, kind AS role, status FROM lines WHERE kind IN ('train', 'test'))
LEFT JOIN accepted USING (file_id, line_no)"""

CSV_TO_LOOKUP_FORECAST = f"""
WITH {LINES},
history AS (SELECT * FROM accepted WHERE kind = 'history' AND day_no <= 47),
test AS (SELECT * FROM accepted WHERE kind = 'test')
SELECT row_index, coalesce(mean, (SELECT avg(demand) FROM accepted WHERE kind = 'train')) AS demand,
    coalesce(mean_level, 7) AS level_used
FROM ({fallback_lookup_sql("test", "history", "mean")})"""

INPUT_VALIDATION_REPORT = f"""
WITH {READINGS}, {ROWS}
SELECT 'demand_' || role AS table_name, count(*) AS n_rows,
    count(*) FILTER (regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{6}}') IS NOT TRUE) AS bad_geohash,
    count(*) FILTER ((day_no >= 1) IS NOT TRUE) AS bad_day,
    count(*) FILTER (hour IS NULL) AS bad_clock,
    count(*) FILTER (minute % 15 > 0) AS off_grid_clock,
    count(*) FILTER (clock <> hour || ':' || minute) AS padded_clock,
    count(*) FILTER (role <> 'test' AND demand IS NULL) AS missing_demand,
    count(*) FILTER (role <> 'history' AND temperature IS NULL) AS missing_temperature,
    count(*) FILTER (road_type_enc = -1) AS unknown_road_type,
    count(*) FILTER (weather_enc = -1) AS unknown_weather,
    count(*) - count(DISTINCT (geohash, day_no, clock)) AS repeated_keys
FROM (SELECT 'history' AS role, * FROM readings UNION ALL BY NAME SELECT * FROM stacked)
GROUP BY role"""
