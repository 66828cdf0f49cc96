"""DuckDB reference SQL for the forecast scoring queries."""

from panelworks.functions.quantiles import QUANTILES
from panelworks.plans.shared_sql import SCORING_CTES

FORECAST_MAE = f"""{SCORING_CTES}
SELECT model_name, count(actual - q50) AS scored, count(*) - count(actual - q50) AS unscored,
       count(DISTINCT census_id) FILTER (actual - q50 IS NOT NULL) AS blocks, avg(abs(actual - q50)) AS mae
FROM matched GROUP BY ALL
"""

FORECAST_MAE_BY_BLOCK = f"""{SCORING_CTES}
SELECT model_name, census_id, count(*) AS scored, avg(actual) AS mean_actual, avg(abs(actual - q50)) AS mae
FROM scored GROUP BY ALL
"""

FORECAST_QUANTILE_LOSS = f"""{SCORING_CTES}
SELECT model_name, horizon, quantile, count(*) AS scored, avg(loss) AS loss, avg((actual <= forecast)::INT) AS coverage
FROM losses GROUP BY ALL
"""

FORECAST_VS_ACTUAL = f"""{SCORING_CTES}, ahead AS (
    SELECT * EXCLUDE (idx) RENAME (horizon AS step) FROM matched WHERE horizon >= 1
), runs AS (
    SELECT DISTINCT model_name, census_id, origin_time FROM ahead
), behind AS (
    SELECT model_name, runs.census_id, origin_time, step, time, xpop AS actual
    FROM (SELECT *, unnest(range(-167, 1))::INT AS step FROM runs) AS runs
    JOIN panel ON panel.census_id = runs.census_id AND time = origin_time + to_hours(step)
)
SELECT model_name, census_id, origin_time, step, time, actual, q02, q10, q25, q50, q75, q90, q98, run_loss
FROM (FROM ahead UNION ALL BY NAME FROM behind) LEFT JOIN (
    SELECT model_name, census_id, origin_time, avg(loss) AS run_loss FROM losses WHERE horizon >= 1 GROUP BY ALL
) USING (model_name, census_id, origin_time)
"""

ACTUAL_VS_PREDICTED_BY_VARIABLE = f"""{SCORING_CTES}, inputs AS (
    SELECT model_name, actual, q50, census_id, horizon::TEXT AS horizon, hour(time)::TEXT AS hour,
           day(time)::TEXT AS day, (isodow(time) - 1)::TEXT AS day_of_week, month(time)::TEXT AS month,
           least(9, 10 * (idx - min(idx) OVER ()) // greatest(max(idx) OVER () - min(idx) OVER (), 1))::TEXT
               AS hours_from_start
    FROM scored
)
SELECT model_name, variable, bucket, count(*) AS scored, avg(actual) AS mean_actual, avg(q50) AS mean_predicted
FROM (UNPIVOT inputs ON COLUMNS(* EXCLUDE (model_name, actual, q50)) INTO NAME variable VALUE bucket) GROUP BY ALL
"""

FORECAST_GAIN_OVER_BASELINE = f"""{SCORING_CTES}
SELECT model_name, horizon, count(*) AS scored, avg(abs(actual - q50)) AS model_mae,
       avg(abs(actual - xpop)) AS baseline_mae, model_mae / nullif(baseline_mae, 0) AS mae_ratio
FROM scored ASOF JOIN panel ON scored.census_id = panel.census_id AND origin_time >= panel.time
GROUP BY model_name, horizon
"""

_OFFSETS = ", ".join(
    f"quantile_cont((actual - median) / scale, {QUANTILES[name]}) AS {name}"
    for name in QUANTILES
)

FORECAST_BAND_CALIBRATION = f"""{SCORING_CTES}, scales AS (
    SELECT census_id, stddev_samp(xpop) AS scale FROM panel
    WHERE time <= (SELECT last_hour - INTERVAL 168 HOUR FROM bounds) GROUP BY ALL HAVING min(xpop) < max(xpop)
), usable AS (
    SELECT model_name, census_id, origin_time, horizon, time, actual, q50 AS median, coalesce(scale, 1) AS scale,
           (SELECT last_hour - INTERVAL 168 HOUR FROM bounds) AS cutoff
    FROM matched LEFT JOIN scales USING (census_id) WHERE q50 IS NOT NULL
), offsets AS (
    SELECT model_name, horizon, count(*) AS errors, {_OFFSETS}
    FROM usable WHERE time <= cutoff AND actual IS NOT NULL GROUP BY ALL
)
SELECT model_name, census_id, origin_time, horizon, actual, errors, greatest(median + scale * COLUMNS('^q[0-9]+$'), 0)
FROM usable JOIN offsets USING (model_name, horizon) WHERE origin_time >= cutoff
"""
