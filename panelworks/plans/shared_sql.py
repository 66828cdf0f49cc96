"""DuckDB common table expressions (CTEs) and SQL fragments shared by the reference queries."""

from panelworks.functions.bands import ROLLUP


def imputed(column: str) -> str:
    """Return a SQL expression that replaces a null or non-finite count with 2."""
    return f"(CASE WHEN isfinite({column}) THEN {column} ELSE 2 END)"


def inverse_softplus_sql(value: str) -> str:
    return f"(CASE WHEN {value} > 20 THEN {value} ELSE ln(exp(greatest({value}, 1e-6)) - 1) END)"


def time_features_sql(time: str, origin: str) -> str:
    """Return the SQL select list for the elapsed-time and calendar features of an hourly timestamp."""
    return f"""
        date_diff('hour', {origin}, {time}) AS hours_from_start,
        date_diff('hour', {origin}, {time}) // 24 AS days_from_start,
        hour({time})::INT AS hour, day({time})::INT AS day,
        (isodow({time}) - 1)::INT AS day_of_week, month({time})::INT AS month"""


def hourly_windows_sql(key: str, value: str) -> str:
    """Return the trailing CTEs and final SELECT that build sliding windows from a table named ``training``."""
    return f"""lists AS (
    SELECT {key}, min(idx) AS lo, max(idx) AS hi, list({value} ORDER BY idx) AS items FROM training GROUP BY ALL
), spans AS (
    SELECT {key}, idx AS start_idx, least(idx + 191, hi) AS end_idx FROM training JOIN lists USING ({key})
    UNION SELECT {key}, greatest(idx - 191, lo), idx FROM training JOIN lists USING ({key})
), samples AS (
    SELECT *, end_idx - start_idx + 1 AS steps, least(24, steps - 84)::INT AS decoder_length,
           end_idx - decoder_length + 1 AS first_prediction_idx
    FROM spans WHERE steps >= 85
)
SELECT {key}, start_idx, end_idx, first_prediction_idx, (steps - decoder_length)::INT AS encoder_length,
       decoder_length, list_avg(items[start_idx - lo + 1 : first_prediction_idx - lo]) AS history_mean,
       list_avg(items[first_prediction_idx - lo + 1 : end_idx - lo + 1]) AS target_mean
FROM samples JOIN lists USING ({key})
"""


CLEAN_COUNTS = ", ".join(
    f"round({' + '.join(map(imputed, bands))}, 4) AS {name}"
    for name, bands in ROLLUP.items()
)

POPULATION_CTES = f"""
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(ymd, '[0-9]{{8}}') AND ymd >= '0001'
                   THEN try_strptime(ymd, '%Y%m%d')::DATE END AS dt
    FROM pop_rows
), checked AS (
    SELECT *, CASE WHEN dt IS NULL THEN 'bad_date'
                   WHEN hour_of_day IS NULL OR hour_of_day NOT BETWEEN 0 AND 23 THEN 'bad_hour'
                   WHEN coalesce(adm_id, '') IN ('', '*') THEN 'no_adm_id'
                   WHEN coalesce(census_id, '') IN ('', '*') THEN 'no_census_id' END AS reason
    FROM dated
), valid AS (
    SELECT *, dt + to_hours(hour_of_day) AS time, {imputed("xpop_total")} AS xpop FROM checked WHERE reason IS NULL
), clean AS (
    SELECT time, adm_id, census_id, received_at, {CLEAN_COUNTS} FROM valid
), bounds AS (
    SELECT min(dt) AS first_day, max(dt) AS last_day, min(dt)::TIMESTAMP AS start, max(time) AS last_hour FROM valid
), panel AS (
    SELECT census_id, time, xpop, date_diff('hour', (SELECT start FROM bounds), time) AS idx
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY census_id, time ORDER BY received_at DESC, xpop DESC) = 1
), block_days AS (
    SELECT census_id, dt, count(DISTINCT hour_of_day)::INT AS hour_count, list(DISTINCT hour_of_day) AS present
    FROM valid GROUP BY ALL
), eligible AS (
    SELECT census_id FROM block_days GROUP BY ALL
    HAVING min(dt) = (SELECT first_day FROM bounds) AND min(hour_count) = 24
), grid AS (
    SELECT census_id, unnest(generate_series(min(idx), max(idx))) AS idx FROM panel GROUP BY census_id
), filled AS (
    SELECT grid.census_id, grid.idx, time + to_hours(grid.idx - panel.idx) AS time, xpop,
           grid.idx > panel.idx AS is_filled,
           min(grid.idx) OVER (PARTITION BY grid.census_id) AS lo,
           max(grid.idx) OVER (PARTITION BY grid.census_id) AS hi
    FROM grid ASOF JOIN panel ON grid.census_id = panel.census_id AND grid.idx >= panel.idx
), registered AS (
    SELECT census_id, coalesce(pop_info.adm_id, first_adm_id) AS registered_adm_id, pop_id IS NOT NULL AS in_dimension
    FROM (SELECT census_id, first(adm_id ORDER BY received_at, time, adm_id) AS first_adm_id FROM valid GROUP BY ALL)
    LEFT JOIN pop_info USING (census_id)
)"""

SCORING_CTES = f"""{POPULATION_CTES}, issued AS (
    SELECT DISTINCT model_name, census_id, origin_time, horizon, origin_time + to_hours(horizon) AS time,
           CASE WHEN isfinite(COLUMNS('^q[0-9]+$')) THEN COLUMNS('^q[0-9]+$') END
    FROM issued_forecasts
), matched AS (
    SELECT issued.*, xpop AS actual, idx FROM issued LEFT JOIN panel USING (census_id, time)
), scored AS (
    SELECT * FROM matched WHERE actual IS NOT NULL AND q50 IS NOT NULL
), losses AS (
    SELECT *, quantile[2:]::DOUBLE / 100 AS level,
           CASE WHEN actual >= forecast THEN level * (actual - forecast)
                ELSE (1 - level) * (forecast - actual) END AS loss
    FROM matched UNPIVOT (forecast FOR quantile IN (q02, q10, q25, q50, q75, q90, q98))
    WHERE actual IS NOT NULL
)"""

METERS_CTES = """
WITH fields AS (
    SELECT file_name, line_no, string_split(replace(line_text, '"', ''), ';') AS cells FROM meter_lines
), meters AS (
    SELECT * FROM (
        SELECT file_name, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS consumer_id
        FROM fields WHERE line_no = 1
    ) WHERE column_no > 1 AND consumer_id <> ''
), data_lines AS (
    SELECT *, try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS time FROM fields
    WHERE line_no <> 1 AND strftime(time, '%Y-%m-%d %H:%M:%S') = cells[1]
), readings AS (
    SELECT file_name, line_no, column_no, consumer_id, time,
           CASE WHEN regexp_full_match(cells[column_no], '-?[0-9]+(,[0-9]+)?')
                THEN replace(cells[column_no], ',', '.') END AS reading
    FROM data_lines JOIN meters USING (file_name)
), bounds AS (
    SELECT date_trunc('hour', min(time)) AS start, date_trunc('hour', max(time)) AS finish FROM data_lines
), hourly AS (
    SELECT consumer_id, date_trunc('hour', time) AS date, count(*) AS readings,
           nullif(sum(reading::DECIMAL(38, 18)), 0)::DOUBLE / count(*) AS power_usage
    FROM readings WHERE reading IS NOT NULL GROUP BY ALL
), ranges AS (
    SELECT consumer_id, min(date) AS first_active, max(date) AS last_active, count(*) AS live_hours
    FROM hourly WHERE power_usage IS NOT NULL GROUP BY ALL
), series AS (
    SELECT consumer_id, date, coalesce(power_usage, 0) AS power_usage, first_active, last_active,
           date_diff('hour', (SELECT start FROM bounds), date) AS idx, (SELECT max(last_active) FROM ranges) AS latest
    FROM (SELECT *, unnest(generate_series(first_active, last_active, INTERVAL 1 HOUR)) AS date FROM ranges)
    LEFT JOIN hourly USING (consumer_id, date)
)"""
