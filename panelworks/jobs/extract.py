"""Extract archives to CSV folders: published archives by feed and month, or arbitrary archives by path.

::

    root/feed=14/local-202311/BLOCKS_20231101.csv
    root/feed=14/local-202311/_FINISHED.json

Executors write the files. The manifest (``_FINISHED.json``) is written last and marks the folder as fully extracted.
"""

from __future__ import annotations

import hashlib
import io
import json
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, regexp_extract, xxhash64

from panelworks.folders import Folder, resolve_filesystem, materialize
from panelworks.functions.text import DATASET_PREFIX, decode_uri_path
from panelworks.operators.cleaning import validate_rows
from panelworks.operators.partitions import flat_map, spread
from panelworks.operators.series import union_all
from panelworks.sources.archives import get_csv_members, find_archives
from panelworks.sources.catalog import get_published_months
from panelworks.sources.deliveries import IS_ZIP
from panelworks.sources.population_csv import scan_csv_folder
from panelworks.sources.ranges import FETCH_BYTES
from panelworks.sources.zip_files import MEMBER_KEY, ArchiveReader, check_archives

LISTING_NAME = "_FINISHED.json"

_MONTH_KEY = ["inf_seq", "month"]
_LISTING_COLUMNS = {"listing": pa.string()}
_LISTING_TYPE = "array<struct<file_name: string, seq_no: string, status: string, size_bytes: bigint, sha256: string>>"
_LISTED_FILES = f"inline(from_json(listing, '{_LISTING_TYPE}'))"


def _month_folder(feed: str, month: str) -> str:
    return f"feed={quote(feed, safe='')}/{DATASET_PREFIX}-{month}"


class _FolderExtractor:
    """Executor-side file I/O for the extraction jobs. Folder paths are relative to the root."""

    def __init__(self, uri: str) -> None:
        self._uri = uri.rstrip("/")
        self._reader = ArchiveReader()
        self._files, self._root = resolve_filesystem(self._uri)

    def _write(self, folder: str, name: str, content: BinaryIO) -> dict[str, object]:
        """Copy a stream to a file and return its manifest entry."""
        self._files.create_dir(f"{self._root}/{folder}")
        # Task attempts can overlap, so write to a temporary file and rename it once complete.
        temp_path = f"{self._root}/{folder}/.{uuid.uuid4().hex}.part"
        digest = hashlib.sha256()
        size = 0
        with self._files.open_output_stream(temp_path) as stream:
            while chunk := content.read(FETCH_BYTES):
                size += stream.write(chunk)
                digest.update(chunk)
        self._files.move(temp_path, f"{self._root}/{folder}/{name}")
        return {
            "file_name": name,
            "status": "extracted",
            "size_bytes": size,
            "sha256": digest.hexdigest(),
        }

    def listing(self, folder: str) -> Iterator[tuple]:
        try:
            with self._files.open_input_stream(
                f"{self._root}/{folder}/{LISTING_NAME}"
            ) as stream:
                yield (stream.read().decode(),)
        except FileNotFoundError:
            yield (None,)

    def finish(self, folder: str, entries: Sequence[str]) -> Iterator[tuple]:
        manifest = f"[{', '.join(entries)}]"
        self._write(folder, LISTING_NAME, io.BytesIO(manifest.encode()))
        yield (manifest,)

    def copy_member(
        self, folder: str, name: str, *member_key: object
    ) -> Iterator[tuple]:
        with self._reader.open(*member_key) as content:
            yield (json.dumps(self._write(folder, name, content)),)

    def month_listing(self, feed: str, month: str) -> Iterator[tuple]:
        return self.listing(_month_folder(feed, month))

    def month_file(self, feed: str, month: str, name: str) -> Iterator[tuple]:
        yield (f"{self._uri}/{quote(_month_folder(feed, month))}/{quote(name)}",)

    def unpack_month(
        self, feed: str, month: str, seq_no: str, zip_bytes: bytes | None
    ) -> Iterator[tuple]:
        error_status, members = get_csv_members(zip_bytes)
        if error_status:
            yield (
                json.dumps(
                    [{"file_name": "", "seq_no": seq_no, "status": error_status}]
                ),
            )
            return
        folder = _month_folder(feed, month)
        entries = (
            self._write(folder, name, io.BytesIO(read()))
            for name, read in members.items()
        )
        yield from self.finish(
            folder, [json.dumps(entry | {"seq_no": seq_no}) for entry in entries]
        )


def extract_months(
    pages: DataFrame,
    archives: DataFrame,
    root: str,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the published ``months`` (default: all), skipping those already extracted under ``root``.

    Returns one row per file in the requested months, with its size and SHA-256 digest. A month that yields no files
    gets one row with an empty ``file_name`` and the reason in ``status``.
    """
    extractor = _FolderExtractor(Folder(pages.sparkSession, root).uri())
    published = get_published_months(pages, months)
    manifests = materialize(
        flat_map(
            published,
            extractor.month_listing,
            _MONTH_KEY,
            published.columns,
            _LISTING_COLUMNS,
        ),
        "months",
    )
    pending = spread(
        find_archives(manifests.filter("listing IS NULL").drop("listing"), archives),
        *_MONTH_KEY,
    )
    extracted = materialize(
        flat_map(
            pending,
            extractor.unpack_month,
            [*_MONTH_KEY, "seq_no", "zip_bytes"],
            _MONTH_KEY,
            _LISTING_COLUMNS,
        ),
        "files",
    )
    return extracted.unionByName(manifests.select(*extracted.columns)).selectExpr(
        *_MONTH_KEY, _LISTED_FILES
    )


def extract_archives(deliveries: DataFrame, root: str) -> DataFrame:
    """Extract each listed ZIP file, of any size, to a ``folder`` named after its path without the extension.

    Members are streamed from the archive to their output files by parallel tasks. Completed folders are skipped.
    Returns the file manifest for all folders, like ``extract_months``.
    """
    extractor = _FolderExtractor(Folder(deliveries.sparkSession, root).uri())
    archives = deliveries.filter(IS_ZIP).selectExpr(
        r"regexp_replace(file_path, r'\.zip\z', '') AS folder", "file_uri"
    )
    manifests = materialize(
        flat_map(
            archives, extractor.listing, ["folder"], archives.columns, _LISTING_COLUMNS
        ),
        "archives",
    )
    checked = check_archives(manifests.filter("listing IS NULL").drop("listing"))
    input_cols = ["folder", "member_name", *MEMBER_KEY]
    entry_schema = {"entry": pa.string()}
    copied = flat_map(
        checked.dealt(checked.members),
        extractor.copy_member,
        input_cols,
        ["folder"],
        entry_schema,
    )
    entries = copied.groupBy("folder").agg(
        expr("sort_array(collect_list(entry)) AS entries")
    )
    extracted = materialize(
        flat_map(
            entries, extractor.finish, entries.columns, ["folder"], _LISTING_COLUMNS
        ),
        "files",
    )
    files = (
        union_all(extracted, manifests)
        .selectExpr("folder", _LISTED_FILES)
        .drop("seq_no")
    )
    return union_all(
        files,
        checked.problems.selectExpr("folder", "'' AS file_name", "problem AS status"),
    )


def extracted_deliveries(manifest: DataFrame, root: str) -> DataFrame:
    """Convert the ``extract_months`` manifest for ``root`` to a delivery listing.

    Paths come from the manifest because Spark's readers skip or reject some file names. Extracted months are
    immutable, so ``received_at`` is set to the Unix epoch for every file.
    """
    extractor = _FolderExtractor(Folder(manifest.sparkSession, root).uri())
    files = manifest.filter("status = 'extracted'")
    return flat_map(
        files,
        extractor.month_file,
        [*_MONTH_KEY, "file_name"],
        files.columns,
        {"file_uri": pa.string()},
    ).select(
        xxhash64(*_MONTH_KEY, "file_name", "sha256").alias("delivery_id"),
        format_string(
            f"feed=%s/{DATASET_PREFIX}-%s/%s", *_MONTH_KEY, "file_name"
        ).alias("file_path"),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' AS received_at"),
        "size_bytes",
        "file_uri",
    )


def audit_extracted(manifest: DataFrame, root: str) -> DataFrame:
    """Audit each file in the ``extract_months`` manifest for ``root`` using ``scan_csv_folder``.

    Returns ``status``, ``encoding``, ``data_rows``, ``invalid_rows`` and the ``total_sum`` of valid rows. Files that
    Spark's reader treats as hidden get the status ``bad_name``.
    """
    spark = manifest.sparkSession
    join_keys = [*_MONTH_KEY, "file_name"]
    files, rows = scan_csv_folder(spark, [root] if Folder(spark, root).exists() else [])
    counts = (
        validate_rows(rows, "date", "hour")
        .groupBy("file_uri")
        .agg(
            expr("count(*) AS data_rows"),
            expr("count(reason) AS invalid_rows"),
            expr("sum(xpop_total) FILTER (WHERE reason IS NULL) AS total_sum"),
        )
    )
    path_pattern = rf"/feed=([^/]*)/{DATASET_PREFIX}-([^/]*)/([^/]*)\z"
    feed, month, name = (
        regexp_extract(decode_uri_path("file_uri"), path_pattern, group)
        for group in (1, 2, 3)
    )
    scanned = files.join(counts, "file_uri", "left").withColumns(
        dict(zip(join_keys, [decode_uri_path(feed), month, name]))
    )
    audited = (
        manifest.filter("status = 'extracted'")
        .select(*join_keys)
        .join(scanned.drop("file_uri"), join_keys, "left")
    )
    return audited.fillna({"status": "bad_name"}).fillna(0)
