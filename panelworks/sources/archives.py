"""Read monthly ZIP archives of daily CSV files, with up to one level of nested archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelworks.operators.joins import lookup_join
from panelworks.operators.partitions import flat_map
from panelworks.operators.placement import split_oversized_files
from panelworks.sources.decoding import BLOCK_COLUMNS, text_blocks
from panelworks.sources.deliveries import is_file_listing
from panelworks.sources.population_csv import CSV_COLUMNS, parse_blocks
from panelworks.sources.zip_files import (
    BROKEN,
    EMPTY,
    MISSING,
    UNPACK_ERRORS,
    drain,
    open_archive,
    is_top_level_file,
    read_member_blocks,
)

ARCHIVE_KEY = ["inf_seq", "seq_no"]
# Cache limit for members decompressed during the integrity check. Members that do not fit are decompressed again.
KEPT_BYTES = 128 << 20
# Used to estimate the uncompressed size of an archive stored in a table, to decide whether it is oversized.
ESTIMATED_COMPRESSION_RATIO = 6


def _iter_entries(data: bytes) -> Iterator[tuple[zipfile.ZipFile, zipfile.ZipInfo]]:
    """Yield ``(archive, entry)`` for the outer archive's regular entries, then for those of its nested archives."""
    outer = open_archive(io.BytesIO(data))
    yield from (
        (outer, entry)
        for entry in outer.infolist()
        if not is_top_level_file(entry, ".zip")
    )
    for nested_zip in (
        entry for entry in outer.infolist() if is_top_level_file(entry, ".zip")
    ):
        inner = open_archive(io.BytesIO(outer.read(nested_zip)))
        yield from ((inner, entry) for entry in inner.infolist())


def get_csv_members(
    data: bytes | None,
) -> tuple[str | None, dict[str, Callable[[], bytes]]]:
    """Return the archive's error status (None on success) and a reader for each CSV member, keyed by name.

    For duplicate names the last entry is used, with nested archives read after the outer one. All entries are
    decompressed up front to detect corruption before any member is used.
    """
    if data is None:
        return MISSING, {}
    members, free_bytes = {}, KEPT_BYTES
    try:
        for archive, entry in _iter_entries(data):
            is_csv = is_top_level_file(entry, ".csv")
            if is_csv and entry.file_size <= free_bytes:
                members[entry.filename], free_bytes = (
                    partial(bytes, archive.read(entry)),
                    free_bytes - entry.file_size,
                )
                continue
            with archive.open(entry) as stream:
                drain(stream)
            if is_csv:
                members[entry.filename] = partial(archive.read, entry)
    except UNPACK_ERRORS:
        return BROKEN, {}
    return (None if members else EMPTY), members


def _iter_member_blocks(data: bytes | None) -> Iterator[tuple]:
    error, members = get_csv_members(data)
    if error:
        yield None, 0, error, None, None, None
    for name, read_member in members.items():
        yield from ((name, *block) for block in text_blocks(read_member()))


def scan_archives(archives: DataFrame) -> DataFrame:
    """Scan each archive's CSV members, adding ``member_name`` and passing the other columns through.

    Archives are either stored inline as ``zip_bytes`` or referenced by ``file_uri``, which has no size limit. An
    archive without members produces one row with the reason in ``status``. Each member is normally parsed by a single
    task; the members of an oversized archive are distributed across tasks.
    """
    keep_cols = [name for name in archives.columns if name != "zip_bytes"]
    if is_file_listing(archives):
        return parse_blocks(read_member_blocks(archives, keep_cols))
    schema = {"member_name": pa.string()} | BLOCK_COLUMNS
    to_blocks = partial(
        flat_map,
        helper=_iter_member_blocks,
        arguments=["zip_bytes"],
        keep=keep_cols,
        results=schema,
    )
    size_expr = f"{ESTIMATED_COMPRESSION_RATIO}L * length(zip_bytes)"
    return parse_blocks(
        split_oversized_files(
            archives, size_expr, to_blocks, [*keep_cols, "member_name"]
        )
    )


def _prune_archive_files(archives: DataFrame, requested: DataFrame) -> DataFrame:
    """Prune the table to the data files containing a requested archive, reading only key columns to find them."""
    if len(archives.inputFiles()) < 2:
        return archives
    file_path = archives.metadataColumn("_metadata")["file_path"]
    matched = archives.select(*ARCHIVE_KEY, file_path.alias("file")).join(
        requested, ARCHIVE_KEY, "left_semi"
    )
    return archives.filter(
        file_path.isin(
            [row.file for row in matched.select("file").distinct().collect()]
        )
    )


def find_archives(months: DataFrame, archives: DataFrame) -> DataFrame:
    """Join each catalog row to its archive's ``zip_bytes``, or null if the archive is missing.

    The binary column is read only from the data files of ``archives`` that contain a match.
    """
    unmatched = months.join(archives.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti")
    matched = lookup_join(_prune_archive_files(archives, months), months, ARCHIVE_KEY)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def read_zipped_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read typed rows from ZIP files of any size under ``paths``, adding ``archive_name`` and ``member_name``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    listing = files.selectExpr(
        "substring_index(path, '/', -1) AS archive_name",
        "_metadata.file_path AS file_uri",
    )
    return (
        scan_archives(listing)
        .filter("line IS NOT NULL")
        .select("archive_name", "member_name", *CSV_COLUMNS)
    )
