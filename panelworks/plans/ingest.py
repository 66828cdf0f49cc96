"""Ingestion of archives and CSV files into Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelworks.folders import scratch_path
from panelworks.functions.bands import ROLLUP_COUNT_COLUMNS
from panelworks.jobs.extract import (
    audit_extracted,
    extract_months,
    extracted_deliveries,
)
from panelworks.jobs.ingest import (
    backfill_months,
    ingest_daily,
    read_days,
    read_month_ends,
    read_months,
    type_archives,
    type_deliveries,
    write_daily_parquet,
    write_monthly_parquet,
)
from panelworks.operators.cleaning import (
    validate_rows,
    impute_suppressed,
    pair_adjacent_bands,
    rollup_age_bands,
    filter_valid_rows,
)
from panelworks.sources.deliveries import with_source_file
from panelworks.sources.population_csv import (
    CSV_COLUMNS,
    audit_deliveries,
    header_mapping,
)
from panelworks.sources.store import Store, Table
from panelworks.sources.tables import (
    CATALOG_PAGES,
    POP_ARCHIVES,
    POP_FILES,
    POP_ROWS,
    STORED_OBJECTS,
    read_table,
)

QUARANTINE = Table("quarantine", POP_ROWS.columns | {"reason": "string"})


def archive_extract_months(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the published archives into one CSV directory per feed and month, and list the extracted files."""
    pages = read_table(spark, tables, CATALOG_PAGES)
    archives = read_table(spark, tables, POP_ARCHIVES)
    return extract_months(
        pages, archives, work_dir or scratch_path(spark, "unpacked"), months
    )


def archive_csv_rows(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the archives into typed rows. Corrupt archives and unreadable members are recorded in the files table."""
    return type_archives(
        read_table(spark, tables, POP_ARCHIVES),
        work_dir or scratch_path(spark, "archive-rows"),
    )


def csv_typed_rows(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Parse current CSV files into typed rows with a source file. Unreadable files are recorded in the files table."""
    rows = type_deliveries(
        read_table(spark, tables, POP_FILES),
        work_dir or scratch_path(spark, "csv-rows"),
    )
    return with_source_file(rows, "source").selectExpr("source_file", *CSV_COLUMNS)


def csv_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each delivered file is loadable, its encoding, and its ragged and invalid row counts."""
    return audit_deliveries(read_table(spark, tables, POP_FILES))


def csv_header_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Map each current file's header to column names, types and ten-year age bands to detect schema drift."""
    return header_mapping(read_table(spark, tables, POP_FILES))


def daily_parquet_ingest(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest CSV files into the cleaned daily store (single timestamp, ten-year age bands) and return its contents."""
    root = work_dir or scratch_path(spark, "daily")
    ingest_daily(read_table(spark, tables, POP_FILES), root, folders)
    rows = with_source_file(read_days(spark, root), "source")
    return rows.selectExpr(
        "source_file", "dt", "time", "adm_id", "census_id", *ROLLUP_COUNT_COLUMNS
    )


def archive_to_daily_ingest(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the archives to ``unpacked``, ingest the files into the ``daily`` store, and return daily aggregates."""
    run_dir = work_dir or scratch_path(spark, "archive-days")
    manifest = archive_extract_months(spark, tables, f"{run_dir}/unpacked", months)
    ingest_daily(
        extracted_deliveries(manifest, f"{run_dir}/unpacked"),
        f"{run_dir}/daily",
        reload=False,
    )
    agg_exprs = (
        "count(*) AS row_count",
        "count(DISTINCT census_id) AS blocks",
        "sum(xpop_total) AS total_sum",
    )
    return read_days(spark, f"{run_dir}/daily").groupBy("dt").agg(*map(expr, agg_exprs))


def unpacked_file_audit(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the archives and audit each file with Spark's built-in CSV reader, giving a reason if nothing is read."""
    root = work_dir or scratch_path(spark, "unpacked")
    return audit_extracted(archive_extract_months(spark, tables, root, months), root)


def monthly_parquet_compaction(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Compact each month's CSV files into one dataset of integer counts by five-year band; return the stored rows."""
    root = work_dir or scratch_path(spark, "monthly")
    write_monthly_parquet(read_table(spark, tables, POP_FILES), root, folders)
    return read_months(spark, root)


def incremental_month_backfill(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill published months missing from the store, from archive to Parquet, and report each month's status."""
    pages, stored_objects, archives = (
        read_table(spark, tables, table)
        for table in (CATALOG_PAGES, STORED_OBJECTS, POP_ARCHIVES)
    )
    return backfill_months(
        pages, stored_objects, archives, work_dir or scratch_path(spark, "backfill")
    )


def invalid_row_quarantine(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with an invalid date, hour or ID, storing all columns, and list them with a rejection reason."""
    store = Store(spark, work_dir or scratch_path(spark, "quarantine"))
    with store.rewrite() as writer:
        writer.write(
            QUARANTINE,
            validate_rows(read_table(spark, tables, POP_ROWS)).filter(
                "reason IS NOT NULL"
            ),
        )
    quarantined = store.read(QUARANTINE)
    return quarantined.selectExpr(
        "ymd",
        "hour_of_day",
        "adm_id",
        "census_id",
        "xpop_total",
        "received_at",
        "reason",
    )


def age_band_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Filter to valid rows, impute suppressed counts, and roll up each sex's fourteen age bands into eight."""
    rows = impute_suppressed(filter_valid_rows(read_table(spark, tables, POP_ROWS)))
    return rollup_age_bands(rows, pair_adjacent_bands(rows.columns)).selectExpr(
        "time", "adm_id", "census_id", *ROLLUP_COUNT_COLUMNS
    )


def month_end_days_read(
    spark: SparkSession, tables: str, work_dir: str | None = None, days: int = 14
) -> DataFrame:
    """Write rows partitioned by day, then read only the last ``days`` days of each month. Missing days are logged."""
    root = work_dir or scratch_path(spark, "by-day")
    write_daily_parquet(read_table(spark, tables, POP_ROWS), root, POP_ROWS.name)
    return read_month_ends(spark, root, days).rows.selectExpr(
        "dt", "time", "adm_id", "census_id", "xpop_total"
    )
