"""Reading stored files of any size by byte ranges. Only addresses and verdicts are shuffled, never a file's text.

The files are the rows of a table with a ``file_uri`` and ``size_bytes``, as from ``list_deliveries``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, min_by

from panelworks.folders import resolve_filesystem
from panelworks.operators.partitions import flat_map
from panelworks.operators.placement import FileLayout, plan_file_layout, get_split_bytes
from panelworks.sources.decoding import (
    BLOCK_COLUMNS,
    ENCODING_CHECK_COLUMNS,
    EncodingCheck,
    check_range_encoding,
    decode_range,
)

# The least that is fetched from storage at a time.
FETCH_BYTES = 1 << 20

_RANGE_COLUMNS = ["file_uri", "range_start", "range_end"]


class StorageError(Exception):
    """Stored bytes could not be fetched. That says nothing about the file, so it fails the task, to be tried again."""


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, uri: str, start: int, size: int | None) -> None:
        self._file: pa.NativeFile | None = None
        try:
            system, path = resolve_filesystem(uri)
            self._file = system.open_input_file(path)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{uri} cannot be opened: {error}") from error
        available = max(self._file.size() - start, 0)
        self._uri = uri
        self._start = start
        self._place = 0
        self._size = available if size is None else min(size, available)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        place = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
                whence
            ]
        )
        if place < 0:
            raise OSError("there is nothing before the start of a file")
        self._place = place
        return place

    def readinto(self, buffer: memoryview) -> int:
        wanted = min(len(buffer), self._size - self._place)
        try:
            data = (
                self._file.read_at(wanted, self._start + self._place)
                if wanted > 0
                else b""
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{self._uri} cannot be read: {error}") from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def open_stored_file(uri: str, start: int = 0, size: int | None = None) -> BinaryIO:
    """For use in tasks: a stored file, or ``size`` of its bytes from ``start``, fetched only where it is read."""
    return io.BufferedReader(_ByteRangeReader(uri, start, size), FETCH_BYTES)


def _check_file_range(uri: str, start: int, end: int) -> Iterator[tuple]:
    with open_stored_file(uri) as stream:
        yield check_range_encoding(stream, start, end)


def _decode_file_range(
    uri: str, start: int, end: int, *verdict: object
) -> Iterator[tuple]:
    with open_stored_file(uri) as stream:
        yield from decode_range(stream, EncodingCheck(*verdict), start, end)


def _build_file_record(*verdict: object) -> Iterator[tuple]:
    yield EncodingCheck(*verdict).record()


def _split_into_ranges(layout: FileLayout, files: DataFrame) -> DataFrame:
    """Each file's ranges, dealt out. An ordinary file, even an empty one, has just one."""
    length = get_split_bytes(files.sparkSession)
    starts = files.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {length}L)) AS range_start",
    )
    ranges = starts.selectExpr(
        "*", f"least(range_start + {length}, size_bytes) AS range_end"
    )
    return layout.deal(ranges, "position + range_start")


def _check_file_encodings(layout: FileLayout) -> DataFrame:
    """Check all ranges side by side, and merge the verdicts on each file's."""
    files = layout.files
    checked = flat_map(
        _split_into_ranges(layout, files),
        _check_file_range,
        _RANGE_COLUMNS,
        files.columns,
        ENCODING_CHECK_COLUMNS,
    )
    return checked.groupBy(*files.columns).agg(
        bit_and("fits").alias("fits"),
        F.min("header_start").alias("header_start"),
        min_by("header_line", "header_start").alias("header_line"),
    )


def read_file_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each file's own record as ``BLOCK_COLUMNS``, after its columns ``keep``."""
    verdicts = _check_file_encodings(
        plan_file_layout(files, ["file_uri"], "size_bytes")
    )
    return flat_map(
        verdicts, _build_file_record, list(ENCODING_CHECK_COLUMNS), keep, BLOCK_COLUMNS
    )


def read_file_blocks(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each file's record and data lines as ``BLOCK_COLUMNS``, after its columns ``keep``.

    Every range is read twice: to find out whether the file decodes and how, and then to decode it.
    """
    layout = plan_file_layout(files, ["file_uri"], "size_bytes")
    wanted = _split_into_ranges(layout, _check_file_encodings(layout)).filter(
        "fits > 0 OR range_start = 0"
    )
    return flat_map(
        wanted,
        _decode_file_range,
        [*_RANGE_COLUMNS, *ENCODING_CHECK_COLUMNS],
        keep,
        BLOCK_COLUMNS,
    )
