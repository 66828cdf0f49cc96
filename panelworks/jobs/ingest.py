"""Ingest population rows into Parquet stores: typed raw data, cleaned daily data and compacted monthly data.

A single pass converts raw bytes to Parquet and writes the side tables. Each daily input file goes to one Parquet file,
possibly shared with other inputs for that day; only oversized inputs are split across several.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from panelworks.folders import materialize, scratch_path
from panelworks.functions.bands import RAW_COUNT_COLUMNS, ROLLUP_COUNT_COLUMNS
from panelworks.functions.text import file_folder
from panelworks.functions.times import last_n_days
from panelworks.jobs.side_tables import (
    FILES,
    INVALID_ROWS,
    SIDE_ROUTES,
    validate_archives,
    validate_deliveries,
    validate_typed_rows,
    register_source,
    log_side_table_summary,
    with_month_source,
)
from panelworks.operators.cleaning import clean_counts, zero_fill_truncate
from panelworks.operators.series import union_all
from panelworks.sources.archives import ARCHIVE_KEY, find_archives
from panelworks.sources.catalog import find_unprocessed, get_published_months
from panelworks.sources.deliveries import (
    IS_ZIP,
    get_latest_deliveries,
    filter_by_folders,
)
from panelworks.sources.population_csv import CSV_COLUMNS
from panelworks.sources.store import Store, Table
from panelworks.sources.zip_files import BROKEN, EMPTY, MISSING

logger = logging.getLogger(__name__)

_ID_COLUMNS = {"adm_id": "string", "census_id": "string"}
_INTEGER_ROW_COLUMNS = (
    {"source": "string", "date": "date", "hour": "int"}
    | _ID_COLUMNS
    | dict.fromkeys(RAW_COUNT_COLUMNS, "bigint")
)

DAILY_ROWS = Table(
    "rows",
    {
        "source": "string",
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        "dt": "date",
        "time": "timestamp_ntz",
    }
    | _ID_COLUMNS
    | dict.fromkeys(ROLLUP_COUNT_COLUMNS, "double"),
    partition_by=("dt",),
)
MONTHLY_ROWS = Table(
    "rows", {"dataset": "string"} | _INTEGER_ROW_COLUMNS, partition_by=("dataset",)
)
FEED_MONTH_ROWS = Table(
    "rows",
    {"inf_seq": "string", "month": "string"} | _INTEGER_ROW_COLUMNS,
    partition_by=("month", "inf_seq"),
)
TYPED_FILE_ROWS = Table("rows", {"source": "string"} | CSV_COLUMNS)
TYPED_ARCHIVE_ROWS = Table(
    "rows",
    dict.fromkeys(["source", *ARCHIVE_KEY, "member_name"], "string") | CSV_COLUMNS,
)


def _store_typed(validated: DataFrame, table: Table, root: str) -> DataFrame:
    store = Store(validated.sparkSession, root)
    with store.load() as load:
        load.write_split(validated, {FILES: SIDE_ROUTES[FILES], table: "true"})
    log_side_table_summary(load)
    return store.read_current(table, FILES)


def type_deliveries(deliveries: DataFrame, root: str) -> DataFrame:
    """Store and return all data rows from the latest deliveries, including invalid rows, without imputation."""
    return _store_typed(
        validate_deliveries(get_latest_deliveries(deliveries)), TYPED_FILE_ROWS, root
    )


def type_archives(archives: DataFrame, root: str) -> DataFrame:
    """Store and return all data rows from the archives' CSV members, including invalid rows, without imputation."""
    with_source = archives.selectExpr("*", "to_json(array(inf_seq, seq_no)) AS source")
    return _store_typed(validate_archives(with_source), TYPED_ARCHIVE_ROWS, root).drop(
        "source"
    )


def ingest_daily(
    deliveries: DataFrame,
    root: str,
    folders: Sequence[str] | None = None,
    reload: bool = True,
    name: str = "files",
) -> None:
    """Load the latest deliveries from the given month ``folders`` (default: all) into the daily store.

    A file replaces all rows from the previous delivery of the same path, across all dates, even if it is unreadable.
    Deliveries older than the stored version are skipped, as are already loaded ones unless ``reload`` is set.
    """
    store = Store(deliveries.sparkSession, root)
    with store.load(name) as load:
        loaded_files = store.read(FILES) if load.earlier else None
        load.carry(FILES)
        validated = validate_deliveries(
            get_latest_deliveries(
                filter_by_folders(deliveries, folders), loaded_files, reload
            )
        )
        load.write_split(clean_counts(validated), SIDE_ROUTES | {DAILY_ROWS: "true"})
    log_side_table_summary(load)


def ingest_daily_archives(deliveries: DataFrame, root: str) -> None:
    """Load listed ZIP files of any size directly into the daily store, skipping those already loaded.

    A changed archive replaces all rows from the previous version of the same path, even if it is now corrupt.
    """
    store = Store(deliveries.sparkSession, root)
    with store.load("archives") as load:
        archives = deliveries.filter(IS_ZIP).withColumnRenamed("file_path", "source")
        pending = archives.join(
            store.read_current(FILES, FILES), ["source", "delivery_id"], "left_anti"
        )
        load.carry(FILES)
        load.write_split(
            clean_counts(validate_archives(pending)), SIDE_ROUTES | {DAILY_ROWS: "true"}
        )
    log_side_table_summary(load)


def write_daily_parquet(rows: DataFrame, root: str, source: str) -> None:
    """Clean typed rows and overwrite their ``source`` in the daily store. Invalid rows are quarantined."""
    cleaned = clean_counts(validate_typed_rows(rows, source)).hint("rebalance", "dt")
    with Store(rows.sparkSession, root).load() as load:
        load.write_split(
            cleaned, {INVALID_ROWS: SIDE_ROUTES[INVALID_ROWS], DAILY_ROWS: "true"}
        )
        register_source(load, source, DAILY_ROWS)
    log_side_table_summary(load)


def compact_days(spark: SparkSession, root: str) -> None:
    """Compact the daily store into a single load with few files per day, dropping superseded rows."""
    store = Store(spark, root)
    with store.rewrite() as load:
        files, invalid, rows = (
            store.read_current(table, FILES)
            for table in (FILES, INVALID_ROWS, DAILY_ROWS)
        )
        current = union_all(
            files.selectExpr("*", "true AS is_file"),
            invalid,
            rows.hint("rebalance", "dt"),
        )
        load.write_split(current, SIDE_ROUTES | {DAILY_ROWS: "true"})


def read_days(
    spark: SparkSession,
    root: str,
    days: Iterable[dt.date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``days`` (default: all) from the daily store. If ``strict``, raise when a requested day has no rows."""
    rows = Store(spark, root).read_current(DAILY_ROWS, FILES)
    if days is None:
        return rows
    days = list(days)
    if strict and (missing_days := find_missing_days(spark, root, days)):
        raise FileNotFoundError(
            f"{root} holds no rows of {', '.join(map(str, missing_days))}"
        )
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return rows.filter(f"dt IN ({date_literals})" if days else "false")


def find_missing_days(
    spark: SparkSession, root: str, days: Sequence[dt.date]
) -> list[dt.date]:
    """Return the ``days`` that have no rows in the daily store."""
    stored_days = read_days(spark, root, days).select("dt").distinct().collect()
    return sorted(set(days) - {row.dt for row in stored_days})


class MonthEnds(NamedTuple):
    """Stored rows for the requested days, and the requested days that have no data."""

    rows: DataFrame
    absent_days: list[dt.date]


def read_month_ends(spark: SparkSession, root: str, num_days: int = 14) -> MonthEnds:
    """Read the last ``num_days`` of each month within the daily store's date range. Missing days are logged."""
    months_expr = "sequence(trunc(min(dt), 'month'), max(dt), INTERVAL 1 MONTH)"
    requested_days = (
        read_days(spark, root)
        .selectExpr("collect_set(dt) AS stored", f"{months_expr} AS months")
        .selectExpr("stored", "explode(months) AS month")
        .select("stored", explode(last_n_days("month", num_days)).alias("dt"))
        .filter("dt BETWEEN array_min(stored) AND array_max(stored)")
        .selectExpr("dt", "array_contains(stored, dt) AS is_stored")
        .collect()
    )
    missing_days = [day.dt for day in requested_days if not day.is_stored]
    if missing_days:
        logger.warning(
            "%s lacks %d of the wanted days: %s",
            root,
            len(missing_days),
            ", ".join(map(str, missing_days)),
        )
    return MonthEnds(
        read_days(spark, root, [day.dt for day in requested_days if day.is_stored]),
        missing_days,
    )


def write_monthly_parquet(
    deliveries: DataFrame, root: str, folders: Sequence[str] | None = None
) -> None:
    """Compact each month folder into one dataset of integer counts, replacing the previous version."""
    validated = validate_deliveries(
        get_latest_deliveries(filter_by_folders(deliveries, folders))
    )
    folder = file_folder("file_path")
    rows = zero_fill_truncate(validated).withColumns(
        {"source": folder, "dataset": folder, "date": col("dt")}
    )
    with Store(deliveries.sparkSession, root).load() as load:
        load.write_split(rows, SIDE_ROUTES | {MONTHLY_ROWS: "true"})
    log_side_table_summary(load)


def read_months(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of ``write_monthly_parquet``. Filtering on ``dataset`` prunes other months' partitions."""
    return Store(spark, root).read_current(MONTHLY_ROWS, FILES).drop("source")


def backfill_months(
    pages: DataFrame,
    stored_objects: DataFrame,
    archives: DataFrame,
    root: str,
    months_per_load: int = 6,
) -> DataFrame:
    """Load published months missing from ``stored_objects``, oldest first, and return the status of each.

    Progress is committed after every ``months_per_load`` calendar months. A rerun skips months that have rows in the
    store and retries the rest.
    """
    store = Store(pages.sparkSession, root)
    published = get_published_months(pages)
    unprocessed = materialize(
        with_month_source(
            find_unprocessed(published, stored_objects).select(*published.columns)
        ),
        "due",
    )
    pending = unprocessed
    if store.finished():
        loaded = store.read(FEED_MONTH_ROWS).select("inf_seq", "month").distinct()
        pending = materialize(
            unprocessed.join(loaded, ["inf_seq", "month"], "left_anti"), "waiting"
        )
    downloaded = pending.join(archives.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_semi")
    months = sorted(
        row.month for row in downloaded.select("month").distinct().collect()
    )
    pending_archives = find_archives(pending, archives)
    if len(months) > months_per_load:
        # Any input file may contain any month. Partition by month once so each batch reads only its own archives.
        staging_path = scratch_path(store.spark, "archives")
        pending_archives.write.partitionBy("month").parquet(staging_path)
        pending_archives = store.spark.read.schema(pending_archives.schema).parquet(
            staging_path
        )
    for start in range(0, len(months), months_per_load):
        batch = pending_archives.filter(
            col("month").isin(months[start : start + months_per_load])
        )
        rows = zero_fill_truncate(validate_archives(batch)).withColumn(
            "date", col("dt")
        )
        with store.load(months[start]) as load:
            load.write_split(rows, SIDE_ROUTES | {FEED_MONTH_ROWS: "true"})
        log_side_table_summary(load)
    return _backfill_report(unprocessed, store)


def _backfill_report(target_months: DataFrame, store: Store) -> DataFrame:
    # Months that have rows are never reloaded, so there are no superseded rows to filter out.
    block_stats = (
        store.read(FEED_MONTH_ROWS)
        .groupBy("source", "census_id")
        .agg(expr("count(*) AS row_count"), expr("sum(xpop_total) AS total_sum"))
    )
    attempts = store.read_current(FILES, FILES).select("source", "status")
    summary = (
        union_all(target_months, block_stats, attempts)
        .groupBy("source")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("inf_seq", "month", "seq_no", "status")
            ),
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("count(census_id) AS blocks"),
            expr("coalesce(sum(total_sum), 0) AS total_sum"),
        )
    )
    status_expr = (
        f"CASE WHEN row_count > 0 THEN 'loaded' WHEN status IS NULL THEN '{MISSING}' "
        f"WHEN status IN ('{MISSING}', '{BROKEN}') THEN status ELSE '{EMPTY}' END AS status"
    )
    return summary.filter("month IS NOT NULL").selectExpr(
        "inf_seq", "month", "seq_no", status_expr, "row_count", "blocks", "total_sum"
    )
