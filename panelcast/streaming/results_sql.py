"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from panelcast.plans.ingestion_sql import LINES
from panelcast.plans.lookups_sql import HISTORY_LOOKUP_FORECAST, PREVIOUS_DAY_FORECAST
from panelcast.plans.shared_sql import (
    LATEST_MESSAGES,
    MESSAGES,
    READINGS,
    fallback_lookup_sql,
    r2,
    rmse,
)

STREAM_CSV_INTAKE = f"""
WITH {LINES}
SELECT file_id, count(*) FILTER (status = 'ok') AS n_accepted,
    count(*) FILTER (status <> 'ok') AS n_rejected, min(day_no) FILTER (status = 'ok') AS first_day,
    max(day_no) FILTER (status = 'ok') AS last_day,
    avg(demand) FILTER (status = 'ok') AS mean_demand
FROM (SELECT file_id FROM csv_drops WHERE kind = 'history') LEFT JOIN lines USING (file_id)
GROUP BY file_id"""

STREAM_LOCATION_HOUR_PROFILE = f"""
WITH {MESSAGES}
SELECT geohash, hour, count(*) AS n_values, avg(demand) AS hgh_mean,
    stddev_samp(demand) AS hgh_std, min(demand) AS hgh_min, max(demand) AS hgh_max
FROM messages GROUP BY geohash, hour"""

STREAM_AREA_HOURLY_DEMAND = f"""
WITH {MESSAGES}
SELECT geo_prefix5, day_no, hour, count(*) FILTER (NOT late) AS n_on_time,
    count(*) FILTER (late) AS n_late, avg(demand) FILTER (NOT late) AS mean_demand
FROM (
    SELECT *, epoch_us(sent_at) - epoch_us(TIMESTAMP '2024-01-01')
        > (day_no::HUGEINT * 24 + hour) * 3600 * 1000000 AS late
    FROM messages
)
GROUP BY geo_prefix5, day_no, hour"""

STREAM_PREVIOUS_DAY_LAG = f"""
WITH {LATEST_MESSAGES}
SELECT geohash, latest.day_no, time_slot, demand, previous_demand,
    demand - previous_demand AS day_change
FROM latest LEFT JOIN (
    SELECT geohash, day_no::BIGINT + 1 AS day_no, time_slot, demand AS previous_demand FROM latest
) USING (geohash, day_no, time_slot)"""

STREAM_FORECAST_ACCURACY = f"""
WITH {READINGS}, {MESSAGES}
SELECT day_no, count(*) AS n_scored, avg(forecast - demand) AS bias, {rmse("forecast")} AS rmse,
    {r2("forecast")} AS r2
FROM ({fallback_lookup_sql("messages", "history", "forecast")})
WHERE day_no >= 48 AND forecast IS NOT NULL GROUP BY day_no"""

STREAM_LOOKUP_SCORING = f"""
SELECT row_index, h.forecast AS history_forecast, p.forecast AS previous_day_forecast
FROM ({HISTORY_LOOKUP_FORECAST}) h JOIN ({PREVIOUS_DAY_FORECAST}) p USING (row_index)"""
