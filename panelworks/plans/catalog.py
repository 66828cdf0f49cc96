"""Catalog queries for published datasets and months pending ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.functions.text import dataset_name
from panelworks.sources.catalog import (
    get_latest_catalog,
    extract_dataset_catalog,
    find_unprocessed,
    lookup_dataset,
    get_published_months,
)
from panelworks.sources.tables import CATALOG_PAGES, STORED_OBJECTS, read_table


def catalog_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the downloadable datasets listed on each stored download page, in page order."""
    return extract_dataset_catalog(read_table(spark, tables, CATALOG_PAGES))


def catalog_month_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the archive sequence number and target dataset name for each feed and published month."""
    months = lookup_dataset(
        get_latest_catalog(read_table(spark, tables, CATALOG_PAGES))
    )
    return months.select(
        "inf_seq",
        "month",
        "seq_no",
        dataset_name("month").alias("dataset_name"),
        "entries",
        "page_id",
    )


def unprocessed_months(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feed's published months that are missing from its store, queued oldest first."""
    published = get_published_months(read_table(spark, tables, CATALOG_PAGES))
    return find_unprocessed(published, read_table(spark, tables, STORED_OBJECTS)).drop(
        "seq_no"
    )
