"""DuckDB SQL queries that define the expected results of the star schema checks."""

from panelworks.plans.shared_sql import POPULATION_CTES

DIMENSION_KEY_LOOKUP = f"""{POPULATION_CTES}
SELECT adm_id, census_id, pop_id AS pop_info_id,
       CASE WHEN pop_id IS NOT NULL THEN 'known'
            WHEN census_id IN (SELECT census_id FROM pop_info) THEN 'moved' ELSE 'new' END AS status,
       row_count
FROM (SELECT adm_id, census_id, count(*) AS row_count FROM valid GROUP BY ALL)
LEFT JOIN pop_info USING (adm_id, census_id)
"""

DIMENSION_ROWS_IN_USE = f"""{POPULATION_CTES}
SELECT pop_id, adm_id, census_id FROM pop_info SEMI JOIN valid USING (adm_id, census_id)
"""

FACT_LOAD_REJECTS = f"""{POPULATION_CTES}
SELECT census_id, time, adm_id, registered_adm_id, in_dimension, xpop AS xpop_total, received_at
FROM valid JOIN registered USING (census_id) WHERE adm_id <> registered_adm_id
"""

DISTRICT_HOURLY_TOTALS = f"""{POPULATION_CTES}
SELECT registered_adm_id AS adm_id, time, count(*) AS blocks, sum(xpop) AS xpop_sum
FROM panel JOIN registered USING (census_id) GROUP BY ALL
"""
