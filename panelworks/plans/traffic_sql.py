"""DuckDB reference SQL for the traffic queries."""

_TRAFFIC_CTES = """
WITH cells AS (
    SELECT row_id, station_id, route_name, section_name, lanes, address, strptime(month, 'm%Y_%m')::DATE AS date,
           CASE WHEN isfinite(cell) THEN cell END AS volume
    FROM (SELECT row_number() OVER () AS row_id, * FROM traffic_wide)
    UNPIVOT INCLUDE NULLS (cell FOR month IN (COLUMNS('^m[0-9]{4}_')))
), months AS (
    SELECT station_id, date, count(volume) AS value_count, max(volume) AS volume
    FROM cells WHERE station_id IS NOT NULL AND year(date) BETWEEN 2013 AND 2023 GROUP BY ALL
), panel AS (
    SELECT station_id, date, date_diff('month', DATE '2012-12-01', date) AS time_idx, volume
    FROM months QUALIFY bool_and(value_count = 1) OVER (PARTITION BY station_id)
)"""

TRAFFIC_LONG = f"""{_TRAFFIC_CTES}
SELECT station_id, route_name, section_name, lanes, address, date, epoch(date)::BIGINT AS epoch_seconds, volume
FROM cells
"""

TRAFFIC_STATION_COMPLETENESS = f"""{_TRAFFIC_CTES}
SELECT station_id, sum(value_count)::BIGINT AS value_count, count(volume)::INT AS months_covered,
       min(date) FILTER (volume IS NULL) AS first_missing, bool_and(value_count = 1) AS complete
FROM months GROUP BY station_id
"""

TRAFFIC_COMPLETENESS_BY_START_YEAR = f"""{_TRAFFIC_CTES}, years AS (
    SELECT row_id, year(date)::INT AS start_year, count(volume) = 12 AS is_full FROM cells GROUP BY ALL
)
SELECT start_year, start_year || '~2023' AS year_range, count(*) FILTER (stays_full) AS complete_rows
FROM (SELECT *, bool_and(is_full) OVER (PARTITION BY row_id ORDER BY start_year DESC) AS stays_full FROM years)
GROUP BY start_year
"""

TRAFFIC_PANEL_BUILD = f"""{_TRAFFIC_CTES}
SELECT *, CASE WHEN min(volume) OVER station < max(volume) OVER station
               THEN (volume - avg(volume) OVER station) / stddev_samp(volume) OVER station END AS volume_z
FROM panel WINDOW station AS (PARTITION BY station_id)
"""

TRAFFIC_TRAINING_WINDOWS = f"""{_TRAFFIC_CTES}
SELECT station_id, time_idx AS first_prediction_idx,
       list(volume) OVER (station ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
       list(volume) OVER (station ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS target
FROM panel WINDOW station AS (PARTITION BY station_id ORDER BY time_idx) QUALIFY time_idx BETWEEN 25 AND 109
"""

TRAFFIC_PREDICTION_WINDOWS = f"""{_TRAFFIC_CTES}
SELECT station_id, 121::BIGINT AS first_prediction_idx, list(volume ORDER BY date)[97:120] AS history,
       list(volume ORDER BY date)[121:] AS target
FROM panel GROUP BY station_id
"""

TRAFFIC_TRAINING_SCALING = f"""{_TRAFFIC_CTES}
SELECT station_id, time_idx, time_idx <= 120 AS is_training, volume, center, scale, (volume - center) / scale AS z
FROM panel JOIN (
    SELECT station_id, avg(volume) AS center,
           CASE WHEN min(volume) = max(volume) THEN 1 ELSE stddev_samp(volume) END AS scale
    FROM panel WHERE time_idx <= 120 GROUP BY ALL
) USING (station_id)
"""
