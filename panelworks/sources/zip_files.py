"""Read ZIP archives of any size entry by entry, using their central directories.

Tasks first read only the central directories. Entries are then distributed by size and extracted in parallel, twice:
once to detect corruption and each member's encoding, and once to read the content. Each entry is streamed from its own
byte range, so no task loads a whole archive or member into memory. A compressed nested archive does not support random
access, so one task reads its members sequentially. A nested archive's checksum is also verified by a single task.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelworks.folders import materialize
from panelworks.functions.sql import quoted
from panelworks.operators.partitions import flat_map, spread
from panelworks.operators.placement import (
    FileLayout,
    split_oversized_files,
    plan_file_layout,
)
from panelworks.sources.decoding import (
    BLOCK_COLUMNS,
    BLOCK_LENGTH,
    ENCODING_CHECK_COLUMNS,
    EncodingCheck,
    check_range_encoding,
    decode_range,
)
from panelworks.sources.ranges import open_stored_file

# Reasons an archive yields no files: it was never downloaded, cannot be extracted, or contains no CSV file.
MISSING = "missing"
BROKEN = "broken"
EMPTY = "empty"
# Compressed nested archives up to this size are buffered in memory to avoid an extra pass for the central directory.
BUFFERED_BYTES = 32 << 20

UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# An entry is identified by its index in the outer central directory and, if nested, its index in the inner one.
MEMBER_KEY = ["file_uri", "outer_entry", "inner_entry"]

_ENTRY_COLUMNS = {
    "outer_entry": pa.int32(),
    "inner_entry": pa.int32(),
    "member_bytes": pa.int64(),
}
_CHECK_COLUMNS = (
    {"is_broken": pa.bool_()}
    | _ENTRY_COLUMNS
    | {"member_name": pa.string()}
    | ENCODING_CHECK_COLUMNS
)
# An entry's local header ends with the lengths of the file name and extra field, which precede the data.
_LOCAL_HEADER_FORMAT = "<26xHH"


def open_archive(stream: BinaryIO) -> zipfile.ZipFile:
    """Open an archive and read its central directory. Raises one of ``UNPACK_ERRORS`` if it has none."""
    has_zip_signature = stream.read(2) == b"PK"
    archive = zipfile.ZipFile(stream)
    # In a truncated download, the last central directory found may belong to a nested archive.
    if (
        has_zip_signature
        and min((entry.header_offset for entry in archive.infolist()), default=0) > 0
    ):
        raise zipfile.BadZipFile("the archive's own directory is missing")
    return archive


def is_top_level_file(entry: zipfile.ZipInfo, suffix: str) -> bool:
    return entry.filename.endswith(suffix) and "/" not in entry.filename


def drain(stream: BinaryIO) -> None:
    """Read an entry to EOF to trigger checksum verification."""
    while stream.read(BLOCK_LENGTH):
        pass


def _is_uncompressed(entry: zipfile.ZipInfo) -> bool:
    return entry.compress_type == zipfile.ZIP_STORED


class ArchiveReader:
    """Reads archive entries within a task, keeping the most recent outer and nested archives open between calls."""

    def __init__(self) -> None:
        self._open: dict[tuple[str, int | None], zipfile.ZipFile] = {}

    def _outer(self, uri: str) -> zipfile.ZipFile:
        if (uri, None) not in self._open:
            self._open = {(uri, None): open_archive(open_stored_file(uri))}
        return self._open[uri, None]

    def _inner(self, uri: str, number: int) -> zipfile.ZipFile:
        if (uri, number) not in self._open:
            outer_archive = self._outer(uri)
            entry = outer_archive.infolist()[number]
            if _is_uncompressed(entry):
                with open_stored_file(
                    uri, entry.header_offset, struct.calcsize(_LOCAL_HEADER_FORMAT)
                ) as header:
                    header_size = (
                        sum(struct.unpack(_LOCAL_HEADER_FORMAT, header.read()))
                        + header.tell()
                    )
                stream = open_stored_file(
                    uri, entry.header_offset + header_size, entry.file_size
                )
            else:
                stream = (
                    io.BytesIO(outer_archive.read(entry))
                    if entry.file_size <= BUFFERED_BYTES
                    else outer_archive.open(entry)
                )
            self._open = {
                (uri, None): outer_archive,
                (uri, number): open_archive(stream),
            }
        return self._open[uri, number]

    def _find(
        self, uri: str, outer_index: int, inner_index: int | None
    ) -> tuple[zipfile.ZipFile, zipfile.ZipInfo]:
        archive, number = (
            (self._outer(uri), outer_index)
            if inner_index is None
            else (self._inner(uri, outer_index), inner_index)
        )
        return archive, archive.infolist()[number]

    def open(self, uri: str, outer_index: int, inner_index: int | None) -> BinaryIO:
        """Open the entry identified by a ``MEMBER_KEY`` as a stream of decompressed bytes."""
        archive, entry = self._find(uri, outer_index, inner_index)
        return archive.open(entry)

    def entries(self, uri: str | None) -> list[tuple]:
        """List the independently readable entries, plus one row with null indexes for the central directories."""
        try:
            return [(None, None, 0), *(self._reachable(uri) if uri else ())]
        except UNPACK_ERRORS:
            return [(None, None, 0)]

    def _reachable(self, uri: str) -> Iterator[tuple]:
        for outer_index, entry in enumerate(self._outer(uri).infolist()):
            yield outer_index, None, entry.file_size
            if is_top_level_file(entry, ".zip") and _is_uncompressed(entry):
                self._outer(uri).open(entry).close()
                for inner_index, nested_entry in enumerate(
                    self._inner(uri, outer_index).infolist()
                ):
                    yield outer_index, inner_index, nested_entry.file_size

    def check(
        self, uri: str | None, outer_index: int | None, inner_index: int | None
    ) -> list[tuple]:
        """Extract and validate one of ``entries``. Return a row per CSV member, or one error row if it is corrupt."""
        null_fields = [None] * (len(_CHECK_COLUMNS) - 1)
        try:
            if outer_index is not None:
                return [
                    (False, *member)
                    for member in self._members(uri, outer_index, inner_index)
                ]
            if uri:
                list(self._reachable(uri))
        except UNPACK_ERRORS:
            return [(True, *null_fields)]
        return [(False, *null_fields)]

    def _members(
        self, uri: str, outer_index: int, inner_index: int | None
    ) -> Iterator[tuple]:
        archive, entry = self._find(uri, outer_index, inner_index)
        with archive.open(entry) as stream:
            if is_top_level_file(entry, ".csv"):
                yield outer_index, inner_index, entry.file_size, entry.filename, *check_range_encoding(
                    stream
                )
            drain(stream)
        if (
            inner_index is None
            and is_top_level_file(entry, ".zip")
            and not _is_uncompressed(entry)
        ):
            for number in range(len(self._inner(uri, outer_index).infolist())):
                yield from self._members(uri, outer_index, number)

    def blocks(
        self,
        uri: str,
        outer_index: int,
        inner_index: int | None,
        *encoding_check: object,
    ) -> Iterator[tuple]:
        with self.open(uri, outer_index, inner_index) as stream:
            yield from decode_range(stream, EncodingCheck(*encoding_check))


class ArchiveCheckResult(NamedTuple):
    """The selected ``members`` and the ``problem`` of each archive that has none, both with the archive columns."""

    members: DataFrame
    problems: DataFrame
    layout: FileLayout

    def dealt(self, members: DataFrame) -> DataFrame:
        """Distribute the given members across partitions by size and sort each partition in storage order."""
        return self.layout.deal(members).sortWithinPartitions("position", "inner_entry")


def check_archives(archives: DataFrame) -> ArchiveCheckResult:
    """Validate each archive and list its CSV members. A null ``file_uri`` means it was never downloaded.

    A corrupt entry anywhere marks the whole archive as broken. Members are deduplicated by name, keeping the last one,
    with files in nested archives ordered after those in the outer archive.
    """
    keep, reader = archives.columns, ArchiveReader()
    entries = flat_map(
        spread(archives, "file_uri"), reader.entries, ["file_uri"], keep, _ENTRY_COLUMNS
    )
    layout = plan_file_layout(
        materialize(entries, "entries"), MEMBER_KEY, "member_bytes"
    )
    checked = flat_map(
        layout.deal(layout.files),
        reader.check,
        MEMBER_KEY,
        [*keep, "position"],
        _CHECK_COLUMNS,
    )
    checked = materialize(checked, "members")

    problem_expr = (
        f"CASE WHEN file_uri IS NULL THEN '{MISSING}' WHEN bool_or(is_broken) THEN '{BROKEN}' "
        f"WHEN count(member_name) = 0 THEN '{EMPTY}' END AS problem"
    )
    problems = (
        checked.groupBy(*keep).agg(expr(problem_expr)).filter("problem IS NOT NULL")
    )
    member_fields = ", ".join([*_ENTRY_COLUMNS, "position", *ENCODING_CHECK_COLUMNS])
    last_member = expr(
        f"max_by(struct({member_fields}), struct(inner_entry IS NOT NULL, outer_entry, inner_entry)) AS last"
    )
    valid_members = checked.filter("member_name IS NOT NULL").join(
        checked.filter("is_broken"), "file_uri", "left_anti"
    )
    members = (
        valid_members.groupBy(*keep, "member_name")
        .agg(last_member)
        .select(*keep, "member_name", "last.*")
    )
    return ArchiveCheckResult(members, problems, layout)


def read_member_blocks(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each CSV member's metadata record and data lines as ``keep``, ``member_name`` and ``BLOCK_COLUMNS``.

    An archive without members yields one record with its ``problem``. Compressed data is not splittable, so an
    oversized member is extracted by one task and its blocks are then repartitioned across several.
    """
    check_result = check_archives(archives)
    member_columns = [*keep, "member_name"]
    reader = ArchiveReader()

    def decode_members(members: DataFrame) -> DataFrame:
        return flat_map(
            check_result.dealt(members),
            reader.blocks,
            [*MEMBER_KEY, *ENCODING_CHECK_COLUMNS],
            member_columns,
            BLOCK_COLUMNS,
        )

    blocks = split_oversized_files(
        check_result.members,
        "member_bytes",
        decode_members,
        member_columns,
        check_result.layout.tasks,
    )
    return blocks.unionByName(
        check_result.problems.selectExpr(*map(quoted, keep), "problem"),
        allowMissingColumns=True,
    )
