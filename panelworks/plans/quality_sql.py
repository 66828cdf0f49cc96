"""DuckDB reference SQL for the data quality queries."""

from panelworks.plans.shared_sql import POPULATION_CTES
from panelworks.sources.tables import POP_ROWS

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{dtype.removesuffix("_ntz")}' AS data_type,
           count(*) - count({name}) FILTER ({predicate}) AS missing_count, count({name}) FILTER ({predicate}) AS present_count
    FROM pop_rows"""
    for name, dtype in POP_ROWS.columns.items()
    for predicate in [f"isfinite({name})" if dtype == "double" else "true"]
)

CALENDAR_DAY_COVERAGE = f"""{POPULATION_CTES}, calendar AS (
    SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS dt
    FROM (SELECT DISTINCT date_trunc('month', dt)::DATE AS month FROM valid)
)
SELECT dt, strftime(dt, '%Y%m%d') AS ymd, strftime(dt, 'local-%Y%m') AS dataset_name,
       last_day(dt) - dt < 14 AS in_last_14, count(time) AS row_count, count(DISTINCT census_id) AS blocks,
       count(DISTINCT hour_of_day)::INT AS hours
FROM calendar LEFT JOIN valid USING (dt) GROUP BY dt
"""

INCOMPLETE_BLOCK_DAYS = f"""{POPULATION_CTES}
SELECT census_id, dt, hour_count, [hour::INT FOR hour IN range(24) IF NOT list_contains(present, hour)] AS missing_hours
FROM block_days WHERE hour_count < 24
"""

ELIGIBLE_BLOCKS = f"""{POPULATION_CTES}
SELECT *, on_first_day AND incomplete_days = 0 AS eligible,
       on_first_day AND incomplete_days = 0 AND absent_days = 0 AS eligible_strict
FROM (
    SELECT census_id, min(dt) = (SELECT first_day FROM bounds) AS on_first_day,
           count(*) FILTER (hour_count < 24) AS incomplete_days,
           (SELECT last_day - first_day + 1 FROM bounds) - count(*) AS absent_days
    FROM block_days GROUP BY census_id
)
"""

BLOCK_HISTORY_LOOKUP = f"""{POPULATION_CTES}
SELECT row_number() OVER (ORDER BY time, received_at, xpop, adm_id) AS pos, census_id, time, adm_id,
       xpop AS xpop_total, received_at
FROM valid WHERE census_id = (SELECT min(census_id) FROM valid)
"""

MISSING_STEP_REPORT = f"""{POPULATION_CTES}
SELECT census_id, min(idx) AS first_missing_idx, max(idx) AS last_missing_idx, min(time) AS first_missing_time,
       count(*) AS missing_steps
FROM (SELECT *, idx - row_number() OVER (PARTITION BY census_id ORDER BY idx) AS gap FROM filled WHERE is_filled)
GROUP BY census_id, gap
"""
