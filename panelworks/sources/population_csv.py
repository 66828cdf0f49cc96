"""Read population CSV files: mixed encodings, Korean headers in any order, ragged rows and ``*`` for suppressed counts.

Python only decodes file bytes into text blocks. Spark expressions parse the headers, lines, fields and types. The
result is a *scan*: one row per data line with the 33 typed columns, plus one metadata row per file with a null ``line``
and a ``status`` indicating whether the file was readable. A single pass therefore yields both the data and its report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.folders import materialize
from panelworks.functions.bands import RAW_COUNT_COLUMNS
from panelworks.functions.sql import (
    array_of,
    evaluate_once,
    literal,
    parse_number,
    quoted,
    with_expressions,
)
from panelworks.functions.text import translate_header, decode_uri_path
from panelworks.operators.cleaning import TYPE_RULES, cast_by_name, validate_rows
from panelworks.operators.joins import lookup_join
from panelworks.operators.partitions import flat_map
from panelworks.operators.placement import split_oversized_files
from panelworks.session import ARROW_BATCH_SETTINGS, temporary_settings
from panelworks.sources.decoding import BLOCK_COLUMNS, text_blocks
from panelworks.sources.deliveries import (
    IS_CSV,
    get_latest_deliveries,
    is_file_listing,
    list_deliveries,
    with_source_file,
)
from panelworks.sources.ranges import read_file_blocks, read_file_records

_KEYS = {"date": "string", "hour": "int", "adm_id": "string", "census_id": "string"}
CSV_COLUMNS = _KEYS | dict.fromkeys(RAW_COUNT_COLUMNS, "double")
_DELIVERY_COLUMNS = ["file_path", "delivery_id", "received_at"]


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Derive ``status`` and ``places`` (each expected column's index, or -1) from ``header`` and ``problem``."""
    expected_names = array_of(map(literal, CSV_COLUMNS))
    is_valid_header = f"size(names) = {len(CSV_COLUMNS)} AND array_min(places) >= 0"
    return (
        files.selectExpr("*", f"split({translate_header('header')}, ',') AS names")
        .selectExpr(
            "*",
            f"transform({expected_names}, name -> int(array_position(names, name)) - 1) AS places",
        )
        .selectExpr(
            "*",
            f"coalesce(problem, IF({is_valid_header}, 'ok', 'bad_header')) AS status",
        )
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse ``text_blocks`` output into a scan, passing through any columns not in ``BLOCK_COLUMNS``."""
    keep_cols = [
        quoted(name) for name in blocks.columns if name not in BLOCK_COLUMNS
    ] + ["encoding"]
    lines = "CASE WHEN body IS NULL THEN array(body) WHEN status = 'ok' THEN array_remove(split(body, '\\n'), '') END"
    tokenized = (
        _with_column_positions(blocks)
        .selectExpr(*keep_cols, "status", "places", f"explode({lines}) AS line")
        .withColumn(
            "fields", evaluate_once(F.expr("""split(replace(line, '"'), ',')"""))
        )
    )
    # Parse all count columns in a single transform to keep the generated code small.
    count_positions = f"slice(places, {len(_KEYS) + 1}, {len(RAW_COUNT_COLUMNS)})"
    counts = f"transform({count_positions}, at -> {parse_number('get(fields, at)')})"
    keys = (f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(_KEYS))
    rows = tokenized.selectExpr(
        *keep_cols,
        "status",
        "line",
        "array_size(fields) AS field_count",
        *keys,
        f"{counts} AS counts",
    )
    count_exprs = {name: f"counts[{i}]" for i, name in enumerate(RAW_COUNT_COLUMNS)}
    return with_expressions(cast_by_name(rows, _KEYS), count_exprs, drop=["counts"])


def scan_deliveries(deliveries: DataFrame) -> DataFrame:
    """Scan all given deliveries, keeping ``file_path``, ``delivery_id`` and ``received_at`` on each row.

    Each file is parsed by one task unless it is oversized. Files referenced by URI are read in byte ranges without a
    shuffle; inline ``file_bytes`` are shuffled only if oversized. Finding oversized files reads the bytes a second
    time, unless a ``size_bytes`` column allows data skipping.
    """
    if is_file_listing(deliveries):
        return parse_blocks(read_file_blocks(deliveries, _DELIVERY_COLUMNS))
    size_expr = (
        "size_bytes" if "size_bytes" in deliveries.columns else "length(file_bytes)"
    )
    to_blocks = partial(
        flat_map,
        helper=text_blocks,
        arguments=["file_bytes"],
        keep=_DELIVERY_COLUMNS,
        results=BLOCK_COLUMNS,
    )
    return parse_blocks(
        split_oversized_files(deliveries, size_expr, to_blocks, ["delivery_id"])
    )


def _materialize_file_summaries(summaries: DataFrame, label: str) -> DataFrame:
    """Materialize per-file summaries with small Arrow batches, so Python receives only a few files at a time."""
    with temporary_settings(summaries.sparkSession, ARROW_BATCH_SETTINGS):
        return materialize(summaries, label)


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's status, encoding, and number of ragged rows, invalid rows and missing counts."""
    scan = validate_rows(
        scan_deliveries(get_latest_deliveries(deliveries)), "date", "hour"
    )
    line_metrics = {
        "data_rows": "1",
        "long_rows": f"int(field_count > {len(CSV_COLUMNS)})",
        "short_rows": f"int(field_count < {len(CSV_COLUMNS)})",
        "invalid_rows": "int(reason IS NOT NULL)",
        "missing_counts": " + ".join(
            f"int({name} IS NULL)" for name in RAW_COUNT_COLUMNS
        ),
    }
    aggs = (
        f"sum(CASE WHEN line IS NOT NULL THEN {expr} WHEN status = 'ok' THEN 0 END) AS {name}"
        for name, expr in line_metrics.items()
    )
    stats = _materialize_file_summaries(
        scan.groupBy("delivery_id", "status", "encoding").agg(*map(F.expr, aggs)),
        "audit",
    )
    status_expr = f"coalesce(status, IF({IS_CSV}, 'superseded', 'not_csv')) AS status"
    audited = deliveries.select("delivery_id", "file_path").join(
        stats, "delivery_id", "left"
    )
    return audited.selectExpr(
        "delivery_id", "file_path", status_expr, "encoding", *line_metrics
    )


def _read_header(data: bytes) -> Iterator[tuple]:
    yield next(text_blocks(data))


def header_mapping(deliveries: DataFrame) -> DataFrame:
    """Return the raw name, column name, type and output column for each header field of the latest deliveries.

    Scanning left to right, a field for the first half of a ten-year age band is paired with the next field, whatever
    it is. This exposes shifted columns: the wrong adjacent field is mapped to the band's name.
    """
    headers = flat_map(
        get_latest_deliveries(deliveries),
        _read_header,
        ["file_bytes"],
        ["file_path"],
        BLOCK_COLUMNS,
    )
    headers = _materialize_file_summaries(
        headers.select("file_path", "header"), "headers"
    )
    # Encode each field as one letter; a non-overlapping left-to-right replace labels each pair's members 1 and 2.
    is_band_start = "contains(name, '0to') AND NOT contains(name, '9')"
    field_markers = (
        f"array_join(transform(names, name -> IF({is_band_start}, 'a', 'b')), '')"
    )
    type_cases = " ".join(
        f"WHEN contains(names[i], {literal(pattern)}) THEN {literal(dtype)}"
        for pattern, dtype in TYPE_RULES.items()
    )
    fields = (
        headers.selectExpr(
            "file_path", "header", f"split({translate_header('header')}, ',') AS names"
        )
        .selectExpr(
            "*", f"split(regexp_replace({field_markers}, 'a.', '12'), '') AS roles"
        )
        .selectExpr("*", "posexplode(split(header, ',')) AS (i, raw_name)")
        .selectExpr(
            "*",
            "CASE roles[i] WHEN '1' THEN names[i] WHEN '2' THEN names[i - 1] END AS first_half",
        )
    )
    band_name = "left(first_half, length(first_half) - 1) || '9'"
    return fields.selectExpr(
        "file_path",
        "i + 1 AS pos",
        "raw_name",
        "names[i] AS column_name",
        f"CASE {type_cases} ELSE 'string' END AS column_type",
        f"coalesce({band_name}, IF(names[i] IN ('date', 'hour'), 'time', names[i])) AS output_name",
    )


def read_mixed_encoding_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read typed rows from all readable CSV files under ``root``, of any size, supported encoding or column order."""
    scan = scan_deliveries(list_deliveries(spark, root).filter(IS_CSV))
    return with_source_file(scan.filter("line IS NOT NULL")).select(
        "source_file", *CSV_COLUMNS
    )


def read_ragged_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    **options: str,
) -> DataFrame:
    """Read CSV fields by position as strings, skipping the header. Extra fields are dropped; missing ones are null."""
    reader = spark.read.schema(
        ", ".join(f"{quoted(name)} string" for name in columns)
    ).options(**options)
    return reader.csv(
        paths if isinstance(paths, str) else list(paths), header=True, mode="PERMISSIVE"
    )


class CsvFolderScan(NamedTuple):
    """Per-file metadata (``file_uri``, ``status``, ``encoding``) and the readable files' typed rows with their URI."""

    files: DataFrame
    rows: DataFrame


def scan_csv_folder(spark: SparkSession, paths: str | Sequence[str]) -> CsvFolderScan:
    """Validate the encoding and header of every CSV file under ``paths``, then read them with Spark's CSV reader.

    Both steps split files across tasks, so there is no size limit. Fields are read by position as raw bytes; each
    file's detected header and encoding are then used to reorder them and decode the ids. Spark skips names starting
    with ``_`` or ``.`` and cannot open names containing a colon, which get the status ``bad_name``.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    uri_expr = "_metadata.file_path AS file_uri"
    has_colon = "contains(_metadata.file_name, ':')"
    listing = spark.read.load(paths, "binaryFile", **options)
    listing = listing.selectExpr(
        uri_expr, "length AS size_bytes", f"{has_colon} AS has_colon"
    )
    validated = _with_column_positions(
        read_file_records(listing, ["file_uri", "has_colon"])
    )
    status_expr = "IF(has_colon, 'bad_name', status) AS status"
    files = materialize(
        validated.selectExpr("file_uri", status_expr, "encoding", "places"), "layouts"
    )

    positional_cols = [f"field{i}" for i in range(len(CSV_COLUMNS))]
    raw = read_ragged_csv(
        spark, paths, positional_cols, encoding="ISO-8859-1", quote="", **options
    )
    fields = raw.filter(f"NOT {has_colon}").selectExpr(
        uri_expr, f"{array_of(positional_cols)} AS fields"
    )
    field_exprs = {
        name: f"""replace(fields[places[{i}]], '"')"""
        for i, name in enumerate(CSV_COLUMNS)
    }
    for name in ("date", "adm_id", "census_id"):
        raw_bytes = f"encode({field_exprs[name]}, 'ISO-8859-1')"
        field_exprs[name] = (
            f"IF(encoding = 'EUC-KR', decode({raw_bytes}, 'EUC-KR'), string({raw_bytes}))"
        )
    with temporary_settings(spark, {"spark.sql.legacy.javaCharsets": "true"}):
        decoded = with_expressions(
            lookup_join(fields, files.filter("status = 'ok'"), ["file_uri"]),
            field_exprs,
        )
    return CsvFolderScan(
        files.drop("places"),
        cast_by_name(decoded, CSV_COLUMNS).select("file_uri", *CSV_COLUMNS),
    )


def read_population_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the rows from ``scan_csv_folder`` with a ``source_file`` column."""
    rows = scan_csv_folder(spark, paths).rows.withColumn(
        "file_path", decode_uri_path("file_uri")
    )
    return with_source_file(rows).select("source_file", *CSV_COLUMNS)
