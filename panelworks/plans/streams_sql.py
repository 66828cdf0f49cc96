"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from panelworks.plans.shared_sql import METERS_CTES, POPULATION_CTES, SCORING_CTES

STREAM_DAY_COMPLETENESS = f"""{POPULATION_CTES}
SELECT census_id, dt, sum(copies)::BIGINT AS row_count, count(*)::INT AS hour_count, count(*) = 24 AS is_complete,
       CASE WHEN count(*) = 24 THEN max(first_received) END AS completed_at
FROM (SELECT census_id, dt, time, count(*) AS copies, min(received_at) AS first_received FROM valid GROUP BY ALL)
GROUP BY census_id, dt
"""

STREAM_METER_HOURLY = f"""{METERS_CTES}
SELECT * FROM hourly
"""

STREAM_FORECAST_SCORING = f"""{SCORING_CTES}
SELECT model_name, census_id, origin_time, count(*) AS scored, avg(abs(actual - q50)) AS mae FROM scored GROUP BY ALL
"""
