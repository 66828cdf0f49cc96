"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` (a file or a folder) in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.functions.bands import RAW_COUNT_COLUMNS
from panelworks.functions.quantiles import QUANTILES
from panelworks.sources.store import Table

POP_ROWS = Table(
    "pop_rows",
    {"ymd": "string", "hour_of_day": "int", "adm_id": "string", "census_id": "string"}
    | dict.fromkeys(RAW_COUNT_COLUMNS, "double")
    | {"received_at": "timestamp_ntz"},
)
POP_FILES = Table(
    "pop_files",
    {
        "delivery_id": "bigint",
        "file_path": "string",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
POP_ARCHIVES = Table(
    "pop_archives", {"inf_seq": "string", "seq_no": "string", "zip_bytes": "binary"}
)
POP_INFO = Table(
    "pop_info",
    {"pop_id": "bigint", "adm_id": "string", "census_id": "string"},
    carried=True,
)
CATALOG_PAGES = Table(
    "catalog_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
)
STORED_OBJECTS = Table(
    "stored_objects",
    {
        "inf_seq": "string",
        "object_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
)
ISSUED_FORECASTS = Table(
    "issued_forecasts",
    {
        "model_name": "string",
        "census_id": "string",
        "origin_time": "timestamp_ntz",
        "horizon": "int",
    }
    | dict.fromkeys(QUANTILES, "double"),
)
METER_LINES = Table(
    "meter_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def read_traffic_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the traffic sheet, inferring its schema from the file because a column is added every month."""
    return spark.read.parquet(f"{folder}/traffic_wide.parquet")


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")
