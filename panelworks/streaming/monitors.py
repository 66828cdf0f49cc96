"""Streaming monitors for daily completeness per block, hourly usage per meter, and forecast error.

Each is a streaming aggregation without a watermark, so late data is never dropped and the result matches a batch run.
State holds one entry per key and is never evicted; use the RocksDB state store if it is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from panelworks.functions.times import HOURS_PER_DAY, step_time
from panelworks.jobs.panels import METERS, extract_valid_totals
from panelworks.jobs.scoring import BLOCK_HOUR_KEY, FORECAST_RUN_KEY, with_target_hour
from panelworks.operators.cleaning import filter_valid_rows
from panelworks.operators.gaps import resample_mean, zero_to_null
from panelworks.operators.joins import lookup_join
from panelworks.operators.metrics import forecast_mae
from panelworks.sources.meter_exports import parse_meter_readings
from panelworks.sources.store import Store, Table
from panelworks.streaming.sinks import UpdatedTable, start_idempotent_sink

_BLOCK_DAY_KEY = {"census_id": "string", "dt": "date"}
_COMPLETENESS_COLUMNS = {
    "row_count": "bigint",
    "hour_count": "int",
    "is_complete": "boolean",
    "completed_at": "timestamp_ntz",
}
DAY_STATUS = UpdatedTable(
    Table("day_status", _BLOCK_DAY_KEY | _COMPLETENESS_COLUMNS), tuple(_BLOCK_DAY_KEY)
)

_METER_HOUR_KEY = {"consumer_id": "string", "date": "timestamp_ntz"}
METER_HOURS = UpdatedTable(
    Table(
        "meter_hours", _METER_HOUR_KEY | {"readings": "bigint", "power_usage": "double"}
    ),
    tuple(_METER_HOUR_KEY),
)

_FORECAST_KEY = {
    "model_name": "string",
    "census_id": "string",
    "origin_time": "timestamp_ntz",
    "horizon": "int",
}
FORECAST_SCORES = UpdatedTable(
    Table("forecast_scores", _FORECAST_KEY | {"q50": "double", "actual": "double"}),
    tuple(_FORECAST_KEY),
)
_CHANGED_ACTUALS = Table(
    "changed_actuals",
    {"census_id": "string", "time": "timestamp_ntz", "actual": "double"},
)


def start_day_completeness(
    rows: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAY_STATUS``: per block and day, the number of hours received and when all 24 were first present."""
    first_arrival_exprs = ", ".join(
        f"min(IF(hour_of_day = {hour}, received_at, NULL))"
        for hour in range(HOURS_PER_DAY)
    )
    daily_stats = (
        filter_valid_rows(rows)
        .groupBy(*_BLOCK_DAY_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("bit_count(bit_or(shiftleft(1, hour_of_day))) AS hour_count"),
            expr(f"greatest({first_arrival_exprs}) AS last_arrival"),
        )
    )
    status = daily_stats.selectExpr("*", f"hour_count = {HOURS_PER_DAY} AS is_complete")
    return DAY_STATUS.start(
        status.selectExpr("*", "IF(is_complete, last_arrival, NULL) AS completed_at"),
        root,
        every,
    )


def start_meter_hourly(
    lines: DataFrame, headers: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``METER_HOURS``. ``headers`` comes from ``parse_meter_headers`` and is re-read for every batch."""
    hourly_usage = resample_mean(
        parse_meter_readings(lines, headers).filter("power_usage IS NOT NULL"), METERS
    )
    return METER_HOURS.start(
        zero_to_null(hourly_usage, METERS.target).withColumn("date", step_time("step")),
        root,
        every,
    )


def start_forecast_scoring(
    rows: DataFrame, issued_forecasts: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FORECAST_SCORES``. State holds the latest count per block and hour, so corrections replace it.

    Each batch scans only forecasts whose origin times could target its hours, based on the horizon range at stream
    start. The batch is the lookup side of the join, so a small batch never shuffles the forecasts.
    """
    forecasts = with_target_hour(issued_forecasts).filter("q50 IS NOT NULL")
    min_horizon, max_horizon = issued_forecasts.selectExpr(
        "coalesce(min(horizon), 0)", "coalesce(max(horizon), 0)"
    ).first()
    origin_bound_exprs = (
        f"timestampadd(HOUR, {-max_horizon}, min(time))",
        f"timestampadd(HOUR, {-min_horizon}, max(time))",
    )

    def score_batch(updates: DataFrame, name: str) -> None:
        with Store(updates.sparkSession, root).load(name) as load:
            load.write(_CHANGED_ACTUALS, updates)
            actuals = load.store.read(_CHANGED_ACTUALS, [load.number])
            bounds = actuals.selectExpr(
                *(f"string({bound})" for bound in origin_bound_exprs)
            ).first()
            min_origin, max_origin = (
                lit(bound).cast("timestamp_ntz") for bound in bounds
            )
            scored = lookup_join(
                forecasts.filter(col("origin_time").between(min_origin, max_origin)),
                actuals,
                BLOCK_HOUR_KEY,
            )
            load.write(
                FORECAST_SCORES.table, scored.dropDuplicates(list(_FORECAST_KEY))
            )

    latest_actual = expr("max(struct(received_at, xpop_total)).xpop_total AS actual")
    return start_idempotent_sink(
        extract_valid_totals(rows).groupBy(*BLOCK_HOUR_KEY).agg(latest_actual),
        root,
        score_batch,
        every,
        "update",
    )


def get_forecast_run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``scored`` row count and ``mae`` for each forecast run in ``FORECAST_SCORES``."""
    return forecast_mae(FORECAST_SCORES.read(spark, root), FORECAST_RUN_KEY).select(
        *FORECAST_RUN_KEY, "scored", "mae"
    )
