"""DuckDB reference SQL for the population panel queries."""

from panelworks.plans.shared_sql import (
    POPULATION_CTES,
    hourly_windows_sql,
    inverse_softplus_sql,
    time_features_sql,
)

_MEASURES_CTES = f"""{POPULATION_CTES}, measures AS (
    SELECT census_id, time, measure, xpop,
           list_position(['xpop_total', 'xpop_m_0to9', 'xpop_m_10to19'], measure) - 1 AS xpop_id
    FROM (UNPIVOT clean ON COLUMNS('^xpop') INTO NAME measure VALUE xpop)
    QUALIFY row_number() OVER (PARTITION BY census_id, time, measure ORDER BY received_at DESC, xpop DESC) = 1
)"""

POPULATION_PANEL_BUILD = f"""{POPULATION_CTES}
SELECT census_id, time AS date, xpop, {time_features_sql("time", "(SELECT start FROM bounds)")}
FROM panel SEMI JOIN eligible USING (census_id)
"""

MEASURE_PANEL = f"""{_MEASURES_CTES}
SELECT census_id, time AS date, xpop_id, xpop, {time_features_sql("time", "(SELECT start FROM bounds)")}
FROM measures WHERE xpop_id IS NOT NULL
"""

BLOCK_MEASURE_MEANS = f"""{_MEASURES_CTES}
SELECT census_id, measure, xpop_id, count(*) AS hours, avg(xpop) AS mean_xpop FROM measures GROUP BY ALL
"""

BLOCK_MEAN_POPULATION = f"""{POPULATION_CTES}
SELECT census_id, count(*) AS hours, avg(xpop) AS mean_xpop, min(time) AS first_time, max(time) AS last_time
FROM panel GROUP BY ALL
"""

HOLDOUT_SPLIT = f"""{POPULATION_CTES}
SELECT census_id, idx AS hours_from_start, xpop, max(idx) OVER () - 24 AS cutoff,
       CASE WHEN idx <= max(idx) OVER () - 24 THEN 'train' ELSE 'holdout' END AS split
FROM panel
"""

MISSING_STEP_FILL = f"""{POPULATION_CTES}
SELECT census_id, time, idx AS hours_from_start, xpop, is_filled FROM filled
"""

POPULATION_TRAINING_WINDOWS = f"""{POPULATION_CTES}, training AS (
    SELECT census_id, idx, xpop FROM filled JOIN (
        SELECT census_id, max(idx) AS ending FROM panel WHERE idx <= (SELECT max(idx) - 24 FROM panel) GROUP BY ALL
    ) USING (census_id) WHERE idx <= ending
), {hourly_windows_sql("census_id", "xpop")}"""

POPULATION_PREDICTION_WINDOWS = f"""{POPULATION_CTES}
SELECT census_id, hi - 23 AS first_prediction_idx, (count(*) - 24)::INT AS encoder_length,
       list(xpop ORDER BY idx) FILTER (idx <= hi - 24) AS history,
       list(xpop ORDER BY idx) FILTER (idx > hi - 24) AS target
FROM filled WHERE hi - lo + 1 >= 108 AND idx > hi - 192 GROUP BY census_id, hi
"""

BLOCK_CODES_AND_SCALES = f"""{POPULATION_CTES}, scales AS (
    SELECT census_id, row_number() OVER (ORDER BY census_id) AS code, avg(g) AS center,
           CASE WHEN min(g) = max(g) THEN 1 ELSE stddev_samp(g) END AS scale
    FROM (SELECT *, {inverse_softplus_sql("xpop")} AS g FROM panel SEMI JOIN eligible USING (census_id))
    WHERE time <= (SELECT last_hour FROM bounds) - INTERVAL 24 HOUR GROUP BY census_id
)
SELECT census_id, coalesce(code, 0) AS code, coalesce(center, (SELECT median(center) FROM scales)) AS center,
       coalesce(scale, (SELECT median(scale) FROM scales)) AS scale
FROM (SELECT DISTINCT census_id FROM valid) LEFT JOIN scales USING (census_id)
"""

POPULATION_BASELINE_FORECAST = f"""{POPULATION_CTES}
SELECT census_id, (ahead.idx - origin.idx)::INT AS horizon, ahead.time, ahead.xpop AS actual, origin.xpop AS prediction,
       avg(abs(ahead.xpop - origin.xpop)) OVER (PARTITION BY census_id) AS block_mae,
       avg(abs(ahead.xpop - origin.xpop)) OVER () AS overall_mae
FROM filled AS origin JOIN filled AS ahead USING (census_id)
WHERE origin.hi - origin.lo + 1 >= 108 AND origin.idx = origin.hi - 24 AND ahead.idx > origin.idx
"""

BASELINE_BACKTEST_BY_HORIZON = f"""{POPULATION_CTES}, origins AS (
    SELECT census_id, idx, xpop, unnest(range(1, 25))::INT AS horizon FROM filled WHERE idx BETWEEN lo + 83 AND hi - 24
)
SELECT origins.census_id, horizon, count(*) AS origins, avg(abs(filled.xpop - origins.xpop)) AS mae
FROM origins JOIN filled ON filled.census_id = origins.census_id AND filled.idx = origins.idx + horizon GROUP BY ALL
"""
