"""DuckDB reference SQL for the ingest queries over typed rows."""

from panelworks.plans.shared_sql import POPULATION_CTES

INVALID_ROW_QUARANTINE = f"""{POPULATION_CTES}
SELECT ymd, hour_of_day, adm_id, census_id, xpop_total, received_at, reason FROM checked WHERE reason IS NOT NULL
"""

AGE_BAND_ROLLUP = f"""{POPULATION_CTES}
SELECT * EXCLUDE (received_at) FROM clean
"""

MONTH_END_DAYS_READ = f"""{POPULATION_CTES}
SELECT dt, time, adm_id, census_id, xpop AS xpop_total FROM valid WHERE last_day(dt) - dt < 14
"""
