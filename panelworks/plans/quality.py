"""Data quality queries that check the completeness and plausibility of the delivered population rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from panelworks.functions.text import dataset_name
from panelworks.functions.times import last_n_days, step_time
from panelworks.jobs.panels import BLOCKS, check_block_eligibility, extract_valid_totals
from panelworks.operators import completeness
from panelworks.operators.gaps import missing_steps, require_no_gaps
from panelworks.operators.numbering import number_rows
from panelworks.operators.sampling import DEFAULT_SEED, split_series
from panelworks.operators.series import filter_series, from_midnight, time_bounds
from panelworks.operators.sketches import approx_distinct, approx_quantiles
from panelworks.sources.tables import POP_ROWS, read_table


def _read_totals(spark: SparkSession, tables: str) -> DataFrame:
    return extract_valid_totals(read_table(spark, tables, POP_ROWS))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data type and the missing and present value counts for each column of the delivered rows."""
    return completeness.null_profile(read_table(spark, tables, POP_ROWS))


def calendar_day_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows, blocks and hours for every calendar day of the months that have data."""
    days = completeness.day_coverage(_read_totals(spark, tables), BLOCKS).selectExpr(
        "*", "replace(string(dt), '-') AS ymd"
    )
    coverage = days.withColumns(
        {
            "dataset_name": dataset_name("ymd"),
            "in_last_14": array_contains(last_n_days("dt"), col("dt")),
        }
    )
    return coverage.selectExpr(
        "dt",
        "ymd",
        "dataset_name",
        "in_last_14",
        "row_count",
        "series AS blocks",
        "hours",
    )


def incomplete_block_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return the block-days with fewer than 24 hours of data, along with their missing hours."""
    return completeness.incomplete_series_days(_read_totals(spark, tables), BLOCKS)


def eligible_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each block is complete enough to forecast under the lenient and strict eligibility rules."""
    return check_block_eligibility(_read_totals(spark, tables)).eligibility


def block_sample_split(
    spark: SparkSession,
    tables: str,
    train_fraction: float = 0.05,
    test_fraction: float = 0.003,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw deterministic, disjoint training and test samples of exact size from the eligible blocks."""
    eligible = completeness.eligible_series(eligible_blocks(spark, tables), BLOCKS)
    return split_series(eligible, train_fraction, test_fraction, seed)


def block_history_lookup(
    spark: SparkSession, tables: str, census_id: str | None = None
) -> DataFrame:
    """Return one block's rows, including corrections, numbered in time order. Defaults to the lowest ``census_id``."""
    totals = _read_totals(spark, tables)
    if census_id is None:
        census_id = totals.selectExpr("min(census_id)").collect()[0][0]
    columns = ("census_id", "time", "adm_id", "xpop_total", "received_at")
    history = filter_series(totals, BLOCKS, census_id).selectExpr(*columns)
    return number_rows(
        history, ["time", "received_at", "xpop_total", "adm_id"]
    ).selectExpr("pos", *columns)


def missing_step_report(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Report every gap in each block's hourly index. If ``strict``, raise an error on any gap."""
    totals = _read_totals(spark, tables)
    if strict:
        require_no_gaps(totals, BLOCKS)
    first_step = from_midnight(time_bounds(totals, BLOCKS)).first
    gaps = missing_steps(totals, BLOCKS).withColumn(
        "first_missing_time", step_time("first_missing")
    )
    index_exprs = (
        f"{column} - {first_step} AS {column}_idx"
        for column in ("first_missing", "last_missing")
    )
    return gaps.selectExpr(
        "census_id", *index_exprs, "first_missing_time", "missing_steps"
    )


def approx_distinct_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate distinct counts of blocks and block-hours per district and day."""
    distinct_columns = {
        "blocks": ["census_id"],
        "block_hours": ["census_id", "hour_of_day"],
    }
    return approx_distinct(
        _read_totals(spark, tables), ["adm_id", "dt"], distinct_columns
    )


def approx_population_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate block population quantiles per district and hour of day, at the seven forecast levels."""
    return approx_quantiles(
        _read_totals(spark, tables), ["adm_id", "hour_of_day"], "xpop_total"
    )
