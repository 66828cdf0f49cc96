"""Jobs that process raw downloaded files. ``files`` is a directory of CSV files or ZIP archives of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import scratch_path
from panelworks.jobs.extract import extract_archives
from panelworks.jobs.ingest import (
    ingest_daily,
    ingest_daily_archives,
    read_days,
    read_months,
    write_monthly_parquet,
)
from panelworks.sources.archives import read_zipped_csv
from panelworks.sources.deliveries import list_deliveries
from panelworks.sources.population_csv import audit_deliveries


def csv_folder_audit(spark: SparkSession, files: str) -> DataFrame:
    """Report whether each file in a directory is loadable, its encoding, and its ragged and invalid row counts."""
    return audit_deliveries(list_deliveries(spark, files)).drop("delivery_id")


def csv_folder_ingest(
    spark: SparkSession,
    files: str,
    work_dir: str | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest new and changed CSV files into the cleaned daily store and return its contents."""
    root = work_dir or scratch_path(spark, "daily")
    ingest_daily(list_deliveries(spark, files), root, folders, reload=False)
    return read_days(spark, root).drop("delivery_id", "received_at")


def csv_folder_compaction(
    spark: SparkSession,
    files: str,
    work_dir: str | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Compact each monthly CSV directory into one dataset of integer counts and return the store's contents."""
    root = work_dir or scratch_path(spark, "monthly")
    write_monthly_parquet(list_deliveries(spark, files), root, folders)
    return read_months(spark, root)


def zip_folder_rows(spark: SparkSession, files: str) -> DataFrame:
    """Parse a directory's ZIP archives into typed rows, without dropping invalid rows or imputing values."""
    return read_zipped_csv(spark, files)


def zip_folder_ingest(
    spark: SparkSession, files: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest new and changed ZIP archives into the cleaned daily store without extracting them to disk."""
    root = work_dir or scratch_path(spark, "daily")
    ingest_daily_archives(list_deliveries(spark, files), root)
    return read_days(spark, root).drop("delivery_id", "received_at")


def zip_folder_extract(
    spark: SparkSession, files: str, work_dir: str | None = None
) -> DataFrame:
    """Extract each ZIP archive, including nested archives, into a CSV directory and list the extracted files."""
    return extract_archives(
        list_deliveries(spark, files), work_dir or scratch_path(spark, "unpacked")
    )
