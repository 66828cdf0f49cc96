"""DuckDB reference SQL for the meter queries."""

from panelworks.plans.shared_sql import (
    METERS_CTES,
    hourly_windows_sql,
    inverse_softplus_sql,
    time_features_sql,
)

_FEATURES = time_features_sql("date", "(SELECT start FROM bounds)")
_SCALED_CTES = f"""{METERS_CTES}, stretched AS (
    SELECT *, {inverse_softplus_sql("power_usage")} AS g FROM series
), scales AS (
    SELECT consumer_id, avg(g) AS center, CASE WHEN min(g) = max(g) THEN 1 ELSE stddev_samp(g) END AS scale
    FROM stretched WHERE date <= latest - INTERVAL 24 HOUR GROUP BY ALL
)"""

METER_READINGS_LONG = f"""{METERS_CTES}
SELECT file_name, line_no, column_no, consumer_id, time, reading::DOUBLE AS power_usage FROM readings
"""

METER_HOURLY_RESAMPLE = f"""{METERS_CTES}
SELECT consumer_id, date, coalesce(readings, 0) AS readings, power_usage
FROM (
    SELECT consumer_id, unnest((SELECT generate_series(start, finish, INTERVAL 1 HOUR) FROM bounds)) AS date
    FROM (SELECT DISTINCT consumer_id FROM meters)
) LEFT JOIN hourly USING (consumer_id, date)
"""

METER_ACTIVE_RANGE = f"""{METERS_CTES}
SELECT consumer_id, first_active, last_active, coalesce(live_hours, 0) AS live_hours,
       coalesce(date_diff('hour', first_active, last_active) + 1 - live_hours, 0) AS filled_hours,
       (SELECT start FROM bounds) AS table_start, (SELECT finish FROM bounds) AS table_end
FROM (SELECT DISTINCT consumer_id FROM meters) LEFT JOIN ranges USING (consumer_id)
"""

METER_PANEL_BUILD = f"""{METERS_CTES}
SELECT consumer_id, date, power_usage, {_FEATURES} FROM series
"""

METER_MEAN_USAGE = f"""{METERS_CTES}
SELECT consumer_id, count(*) AS hours, avg(power_usage) AS mean_usage
FROM series WHERE date::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-09-07' GROUP BY ALL
"""

SORTED_PANEL_PREVIEW = f"""{METERS_CTES}
SELECT (row_number() OVER (ORDER BY consumer_id, date))::INT AS pos, consumer_id, date, power_usage
FROM series QUALIFY pos <= 10
"""

METER_TRAINING_WINDOWS = f"""{METERS_CTES}, training AS (
    SELECT consumer_id, idx, power_usage FROM series WHERE date <= latest - INTERVAL 24 HOUR
), {hourly_windows_sql("consumer_id", "power_usage")}"""

METER_WINDOW_INPUTS_AT_ORIGIN = f"""{_SCALED_CTES}
SELECT consumer_id, (idx - 208)::INT AS relative_time_idx, power_usage,
       (count(*) FILTER (idx < 208) OVER meter)::INT AS encoder_length, center AS target_center, scale AS target_scale
FROM series JOIN scales USING (consumer_id) WHERE idx BETWEEN 40 AND 231
WINDOW meter AS (PARTITION BY consumer_id) QUALIFY min(idx) OVER meter <= 124 AND max(idx) OVER meter = 231
"""

METER_FUTURE_FRAME = f"""{METERS_CTES}
SELECT *, {_FEATURES} FROM (
    SELECT consumer_id, date, power_usage, false AS is_future FROM series WHERE date > latest - INTERVAL 168 HOUR
    UNION ALL
    SELECT consumer_id, date + to_hours(unnest(range(1, 25))), power_usage, true FROM series WHERE date = latest
)
"""

METER_SOFTPLUS_SCALING = f"""{_SCALED_CTES}
SELECT consumer_id, date, power_usage, center, scale, (g - center) / scale AS z,
       CASE WHEN g > 20 THEN g ELSE ln(1 + exp(g)) END AS restored
FROM stretched JOIN scales USING (consumer_id)
"""

METER_BASELINE_MAE = f"""{METERS_CTES}
SELECT *, avg(mae) OVER () AS overall_mae FROM (
    SELECT consumer_id, origin.date AS origin_time, origin.power_usage AS prediction,
           avg(abs(ahead.power_usage - origin.power_usage)) AS mae
    FROM series AS origin JOIN series AS ahead USING (consumer_id)
    WHERE origin.date = origin.last_active - INTERVAL 24 HOUR AND ahead.date > origin.date
      AND date_diff('hour', origin.first_active, origin.last_active) + 1 >= 108
    GROUP BY ALL
)
"""
