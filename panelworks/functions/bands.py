"""Population count columns: the total and the age bands for each sex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelworks.functions.sql import array_of

TOTAL = "xpop_total"
SEX_PREFIXES = ("xpop_m", "xpop_f")

# Maps each ten-year age band, youngest first, to the source bands it aggregates.
AGE_BANDS = {
    "0to9": ("0to9",),
    "10to19": ("10to14", "15to19"),
    "20to29": ("20to24", "25to29"),
    "30to39": ("30to34", "35to39"),
    "40to49": ("40to44", "45to49"),
    "50to59": ("50to54", "55to59"),
    "60to69": ("60to64", "65to69"),
    "70over": ("70over",),
}

# Fill value for small counts that are suppressed for privacy.
SUPPRESSED_COUNT_FILL = 2.0
COUNT_PLACES = 4

ROLLUP = {TOTAL: (TOTAL,)} | {
    f"{sex}_{band}": tuple(f"{sex}_{source_band}" for source_band in source_bands)
    for sex in SEX_PREFIXES
    for band, source_bands in AGE_BANDS.items()
}
ROLLUP_COUNT_COLUMNS = tuple(ROLLUP)
RAW_COUNT_COLUMNS = tuple(
    column for source_columns in ROLLUP.values() for column in source_columns
)

# Integer codes for the jointly modelled measures.
MEASURE_CODES = {"xpop_total": 0, "xpop_m_0to9": 1, "xpop_m_10to19": 2}


def pack_bands(prefix: str) -> Column:
    """Pack the eight ten-year age bands for one sex into an array, youngest first."""
    return expr(array_of(f"{prefix}_{band}" for band in AGE_BANDS))
