"""Read and deduplicate deliveries: one row per received file, with its path and arrival time. Paths can be redelivered.

A row either stores the content inline as ``file_bytes`` or references the file by ``file_uri`` and ``size_bytes``.
All loads accept both forms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from panelworks.folders import Folder
from panelworks.functions.text import file_folder, file_stem
from panelworks.operators.joins import lookup_join

IS_CSV = "endswith(file_path, '.csv')"
IS_ZIP = "endswith(file_path, '.zip')"
_DELIVERY_KEY = ["file_path", "delivery_id"]


def _read_binary_files(
    spark: SparkSession, root: str, *content_exprs: str
) -> DataFrame:
    depth = Folder(spark, root).uri().rstrip("/").count("/") + 1
    return spark.read.load(root, "binaryFile", recursiveFileLookup=True).selectExpr(
        "xxhash64(path, modificationTime, length) AS delivery_id",
        f"regexp_replace(path, '^([^/]*/){{{depth}}}', '') AS file_path",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS received_at",
        "length AS size_bytes",
        *content_exprs,
    )


def list_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` as deliveries, using modification time as ``received_at``.

    Paths are relative to ``root`` and there is no file size limit. As in all Spark readers, empty files and names
    starting with ``_`` or ``.`` are skipped.
    """
    return _read_binary_files(spark, root, "_metadata.file_path AS file_uri")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Like ``list_deliveries``, but read each file's bytes (up to 2 GB). Works on file systems unsupported by Arrow."""
    return _read_binary_files(spark, root, "content AS file_bytes")


def is_file_listing(files: DataFrame) -> bool:
    """Return whether the rows reference files by URI instead of storing their content inline."""
    return "file_uri" in files.columns


def filter_by_folders(
    deliveries: DataFrame, folders: Sequence[str] | None
) -> DataFrame:
    """The deliveries of some month folders, such as ``local-202401``; of all folders if None."""
    if folders is None:
        return deliveries
    # Unlike the exact match, a prefix filter is pushed down to the Parquet scan, which then skips other months' bytes.
    prefix_filters = (
        col("file_path").startswith(folder and f"{folder}/") for folder in folders
    )
    return deliveries.filter(
        reduce(or_, prefix_filters, lit(False))
        & file_folder("file_path").isin(list(folders))
    )


def with_source_file(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``source_file``, the file name without its directory or extension."""
    return df.withColumn("source_file", file_stem(path_col))


def find_superseded_deliveries(
    deliveries: DataFrame, loaded: DataFrame | None = None, reload: bool = False
) -> DataFrame:
    """Return the keys of CSV deliveries that are not the latest for their path, by arrival time and then id.

    ``loaded`` lists deliveries already in the store. They supersede older deliveries and, unless ``reload`` is set,
    incoming copies of themselves. File contents are not read.
    """
    incoming = deliveries.filter(IS_CSV).selectExpr(
        *_DELIVERY_KEY, "received_at", "0 AS priority"
    )
    candidates = incoming
    if loaded is not None:
        candidates = incoming.unionByName(
            loaded.selectExpr(
                *_DELIVERY_KEY, "received_at", f"{-1 if reload else 1} AS priority"
            )
        )
    latest = candidates.groupBy("file_path").agg(
        expr("max(struct(received_at, delivery_id, priority)) AS last")
    )
    latest_incoming = latest.filter("last.priority = 0").select(
        "file_path", "last.delivery_id"
    )
    return incoming.join(latest_incoming, _DELIVERY_KEY, "left_anti").select(
        *_DELIVERY_KEY
    )


def get_latest_deliveries(
    deliveries: DataFrame, loaded: DataFrame | None = None, reload: bool = False
) -> DataFrame:
    """Return the CSV deliveries that are not superseded. The few superseded keys are the anti join's small side."""
    superseded = find_superseded_deliveries(deliveries, loaded, reload)
    return lookup_join(
        deliveries.filter(IS_CSV), superseded, _DELIVERY_KEY, "left_anti"
    )
