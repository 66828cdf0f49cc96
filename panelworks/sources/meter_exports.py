"""Parse wide meter exports: one line per timestamp, one column per meter, semicolon delimiters and decimal commas.

Each file's header lists its own meters, so exports are processed as numbered lines rather than with a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelworks.folders import materialize
from panelworks.functions.fields import parse_hour_steps, parse_numbers
from panelworks.functions.sql import evaluate_once, parse_number, quoted
from panelworks.functions.times import hour_step, parse_time
from panelworks.operators.joins import lookup_join
from panelworks.operators.partitions import MIN_FILE_BYTES, input_splits, spread

SEPARATOR = ";"
DECIMAL_MARK = ","

_FIELDS = f"""split(replace(line_text, '"'), '{SEPARATOR}')"""
# Adjacent lines share an hour, so keeping them in one partition allows partial aggregation before the next shuffle.
_LINES_PER_RUN = 256
_COLUMNS_SCHEMA = "consumer_id string, step array<bigint>, power_usage array<double>"


def parse_meter_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into a ``meters`` array of ids, with nulls for the timestamp and unnamed fields."""
    meters_expr = f"transform({_FIELDS}, (name, place) -> IF(place = 0, NULL, nullif(name, ''))) AS meters"
    return lines.filter("line_no = 1").selectExpr("file_name", meters_expr)


def get_distinct_meters(headers: DataFrame) -> DataFrame:
    """Return the distinct meter ids across all headers, including meters without readings."""
    return (
        headers.selectExpr("explode(meters) AS consumer_id")
        .filter("consumer_id IS NOT NULL")
        .distinct()
    )


def _with_time(lines: DataFrame) -> DataFrame:
    time_expr = (
        f"""replace(substring_index(line_text, '{SEPARATOR}', 1), '"') AS time"""
    )
    return (
        lines.filter("line_no != 1")
        .selectExpr("*", time_expr)
        .withColumn("time", evaluate_once(parse_time("time")))
    )


def find_invalid_time_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that do not start with a valid timestamp and therefore yield no readings."""
    return _with_time(lines).filter("time IS NULL").drop("time")


def _repartition_if_small(lines: DataFrame) -> DataFrame:
    """Repartition only if the input has fewer splits than cores; otherwise lines are parsed without a shuffle."""
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_files = 0 if lines.isStreaming else len(lines.inputFiles())
    # Unlike a partial split, a whole file is guaranteed to contain rows, so a lower size threshold applies.
    n_splits = max(
        input_splits(lines), min(n_files, input_splits(lines, MIN_FILE_BYTES))
    )
    return (
        lines
        if n_splits >= n_cores
        else spread(lines, "file_name", f"line_no DIV {_LINES_PER_RUN}")
    )


def _prepare_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``time`` and ``step`` columns."""
    return _with_time(_repartition_if_small(lines)).withColumn(
        "step", hour_step("time")
    )


def parse_export_cells(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Unpivot data lines to one row per header field, with ``time``, ``step``, ``consumer_id`` and ``power_usage``.

    No rows are filtered out. Invalid timestamps become null, and ``consumer_id`` is null for the timestamp field, so
    every data line yields at least one row, even in a file without a header.
    """
    headers = parse_meter_headers(lines) if headers is None else headers
    line_cols = ["file_name", "line_no", "time", "step"]
    cells = (
        lookup_join(
            _prepare_data_lines(lines),
            headers,
            ["file_name"],
            "left",
            split_by=["step"],
        )
        .selectExpr(*line_cols, "meters", f"{_FIELDS} AS fields")
        .selectExpr(
            *line_cols, "fields", "posexplode_outer(meters) AS (place, consumer_id)"
        )
        .selectExpr(
            *line_cols,
            "place + 1 AS column_no",
            "consumer_id",
            "get(fields, place) AS field",
        )
    )
    return cells.selectExpr(
        *line_cols,
        "column_no",
        "consumer_id",
        f"{parse_number('field', DECIMAL_MARK)} AS power_usage",
    )


def _transpose_batch(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Transpose a batch of (``header``, ``text``) lines into one row per field of each distinct header.

    Lines that do not start with a valid timestamp are dropped.
    """
    fields = pc.split_pattern(pc.replace_substring(lines["text"], '"', ""), SEPARATOR)
    numbers = parse_numbers(fields.values, DECIMAL_MARK)
    starts = fields.offsets.to_numpy()
    steps = parse_hour_steps(fields.values.take(starts[:-1]))
    valid_idx = np.flatnonzero(steps.is_valid())
    steps, starts, ends = steps.drop_null(), starts[valid_idx], starts[valid_idx + 1]

    headers = lines["header"].take(valid_idx).dictionary_encode()
    names = pc.split_pattern(headers.dictionary, SEPARATOR)
    line_header_idx = headers.indices.to_numpy()
    column_header_idx = pc.list_parent_indices(names).to_numpy()
    positions = (
        np.arange(len(column_header_idx)) - names.offsets.to_numpy()[column_header_idx]
    )
    offsets = pa.array(np.r_[0, np.bincount(line_header_idx).cumsum()], pa.int32())
    columns = pa.ListArray.from_arrays(
        offsets, np.argsort(line_header_idx, kind="stable")
    ).take(column_header_idx)

    line_idx = columns.values.to_numpy()
    cell_idx = starts[line_idx] + positions.repeat(columns.value_lengths().to_numpy())
    values = numbers.take(pa.array(cell_idx, mask=cell_idx >= ends[line_idx]))
    list_arrays = (
        pa.ListArray.from_arrays(columns.offsets, array)
        for array in (steps.take(line_idx), values)
    )
    return pa.record_batch(
        [names.values, *list_arrays], names=["consumer_id", "step", "power_usage"]
    )


def parse_export_columns(lines: DataFrame) -> DataFrame:
    """Return the ``parse_export_cells`` values with valid timestamps, packed into ``step`` and ``power_usage`` arrays.

    Each row holds one header field's values for one batch of lines, so a long column is chunked across several rows.
    """
    headers = parse_meter_headers(lines).selectExpr(
        "file_name", f"array_join(meters, '{SEPARATOR}', '') AS header"
    )
    data_lines = (
        _repartition_if_small(lines)
        .filter("line_no != 1")
        .selectExpr("*", f"line_no DIV {_LINES_PER_RUN} AS run")
    )
    # Extracting headers requires a full scan, so materialize them rather than rescan each time the join evaluates them.
    return (
        lookup_join(
            data_lines,
            materialize(headers, "meter-headers"),
            ["file_name"],
            "left",
            split_by=["run"],
        )
        .selectExpr(
            "coalesce(header, '') AS header", "binary(coalesce(line_text, '')) AS text"
        )
        .mapInArrow(lambda batches: map(_transpose_batch, batches), _COLUMNS_SCHEMA)
        .withColumn("consumer_id", expr("nullif(consumer_id, '')"))
    )


def parse_meter_readings(
    lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return one row per data line and meter in its file. ``power_usage`` is null unless the field is a plain number."""
    return parse_export_cells(lines, headers).filter(
        "time IS NOT NULL AND consumer_id IS NOT NULL"
    )


def read_export_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line_text``. Large files are split across tasks."""
    raw_lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths)
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    # The generated ids depend on the scan's partitioning, so materialize them to keep both passes below consistent.
    lines = materialize(raw_lines, "export-lines")
    splits = lines.groupBy("file_name", "split").agg(
        expr("min(serial) AS first"), expr("count(*) AS size")
    )
    offsets = splits.selectExpr(
        "file_name",
        "split",
        "sum(size) OVER (PARTITION BY file_name ORDER BY split) - size - first + 1 AS shift",
    )
    lines_with_offsets = lookup_join(lines, offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def read_wide_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = SEPARATOR,
    decimal: str = DECIMAL_MARK,
) -> DataFrame:
    """Read exports that share a header in wide format: ``time`` plus one double column per meter."""
    raw_df = spark.read.csv(
        paths if isinstance(paths, str) else list(paths), sep=sep, header=True
    )
    time_col, *meter_cols = map(quoted, raw_df.columns)
    typed_df = raw_df.selectExpr(
        f"{time_col} AS time",
        *(f"{parse_number(meter, decimal)} AS {meter}" for meter in meter_cols),
    )
    return typed_df.withColumn("time", parse_time("time")).filter("time IS NOT NULL")
