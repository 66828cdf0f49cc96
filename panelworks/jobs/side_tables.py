"""Side tables written with every load: a ledger of processed files and a quarantine table of invalid rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from panelworks.functions.sql import literal, quoted, create_small_table
from panelworks.operators.cleaning import validate_rows
from panelworks.sources.archives import scan_archives
from panelworks.sources.population_csv import scan_deliveries
from panelworks.sources.store import Load, Table

logger = logging.getLogger(__name__)

# ``source`` is the unit that a later load overwrites in full: a file, a month or a batch. FILES is each store's ledger.
FILES = Table(
    "files",
    {
        "source": "string",
        "file_path": "string",
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        "status": "string",
        "encoding": "string",
    },
    carried=True,
)
INVALID_ROWS = Table(
    "invalid_rows",
    {"source": "string", "file_path": "string", "line": "string", "reason": "string"},
)

SIDE_ROUTES = {FILES: "is_file", INVALID_ROWS: "reason IS NOT NULL"}


def _validate_scan(scan: DataFrame) -> DataFrame:
    return validate_rows(scan, "date", "hour").selectExpr(
        "*", "line IS NULL AS is_file"
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Scan and validate deliveries for a load, treating each file as a separate source."""
    return _validate_scan(
        scan_deliveries(deliveries).selectExpr("*", "file_path AS source")
    )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Scan and validate archives for a load. The input must have a ``source`` column."""
    missing_cols = (
        name for name in ("delivery_id", "received_at") if name not in archives.columns
    )
    null_exprs = (
        f"CAST(NULL AS {FILES.columns[name]}) AS {name}" for name in missing_cols
    )
    return _validate_scan(
        scan_archives(archives).selectExpr("*", "member_name AS file_path", *null_exprs)
    )


def validate_typed_rows(rows: DataFrame, source: str) -> DataFrame:
    """Validate typed rows for a load as a single ``source``. Invalid rows are serialized to JSON in ``line``."""
    line_expr = f"IF(reason IS NULL, NULL, to_json(struct({', '.join(map(quoted, rows.columns))}))) AS line"
    null_exprs = ("string(NULL) AS file_path", "bigint(NULL) AS delivery_id")
    return validate_rows(rows).selectExpr(
        "*", line_expr, f"{literal(source)} AS source", *null_exprs
    )


def register_source(load: Load, source: str, data_table: Table) -> None:
    """Register a non-file source in the ledger so this load replaces its previous rows in ``data_table``."""
    columns = FILES.columns | {
        name: data_table.columns[name] for name in data_table.partition_by
    }
    record = dict.fromkeys(columns) | {"source": source, "status": "ok"}
    # The ledger must use the same partition layout as when it is written in one pass with the data table.
    load.write(
        Table(FILES.name, columns, data_table.partition_by),
        create_small_table(load.store.spark, [record.values()], columns),
    )


def with_month_source(months: DataFrame) -> DataFrame:
    """Add a ``source`` column that identifies the feed and month."""
    return months.selectExpr("*", "concat(inf_seq, '/', month) AS source")


def log_side_table_summary(load: Load) -> None:
    """Log a summary of a load's side tables. The tables are only read if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        status_counts = dict(
            load.store.read(FILES, [load.number]).groupBy("status").count().collect()
        )
        reason_counts = dict(
            load.store.read(INVALID_ROWS, [load.number])
            .groupBy("reason")
            .count()
            .collect()
        )
        logger.info(
            "Load %d of %s: files %s, invalid rows %s",
            load.number,
            load.store.root,
            status_counts,
            reason_counts,
        )
