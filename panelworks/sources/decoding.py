"""Decode text files into UTF-8 blocks of complete lines, using byte ranges that tasks can process in parallel.

A line belongs to the range in which it starts. No supported encoding uses the line feed byte inside a multibyte
character, so a file is valid in an encoding if and only if all of its ranges are.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

# Supported encodings in detection order, mapped to their Python codecs.
ENCODINGS = {"EUC-KR": "euc_kr", "UTF-8": "utf-8"}
BLOCK_LENGTH = 128 << 10
# A file that has this many bytes without a line feed is treated as binary and reported as undecodable.
LONGEST_LINE = 64 << 20
END_OF_FILE = sys.maxsize

# Each file produces a metadata record with a null ``body``, followed by one record per block of data lines.
BLOCK_COLUMNS = {"offset": pa.int64()} | dict.fromkeys(
    ["problem", "encoding", "header", "body"], pa.string()
)
ENCODING_CHECK_COLUMNS = {
    "fits": pa.int32(),
    "header_start": pa.int64(),
    "header_line": pa.binary(),
}

_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
_BOM_ONLY_LINE = re.compile(rb"\xef\xbb\xbf(?=\r?\n|\Z)")


class EncodingCheck(NamedTuple):
    """A bitmask of the ``ENCODINGS`` that can decode the input, plus its first non-empty line and the line's offset."""

    fits: int
    header_start: int | None = None
    header_line: bytes | None = None

    @property
    def encoding(self) -> str | None:
        return next(
            (name for bit, name in enumerate(ENCODINGS) if self.fits >> bit & 1), None
        )

    def record(self) -> tuple:
        """Build the file's metadata record from this result, in the ``BLOCK_COLUMNS`` schema."""
        if self.encoding is None:
            return 0, "undecodable", None, None, None
        if self.header_line is None:
            return 0, None, self.encoding, None, None
        header = re.sub(
            r"\r?\n\Z", "", self.header_line.decode(ENCODINGS[self.encoding])
        )
        return (
            0,
            None,
            self.encoding,
            header if self.header_start else header.removeprefix("\ufeff"),
            None,
        )


def iter_line_blocks(
    stream: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` for lines starting in bytes ``[start, end)``, about ``BLOCK_LENGTH`` at a time."""
    stream.seek(max(start - 1, 0))
    offset = (
        start - 1 + len(stream.readline(end - start + 1)) if 0 < start < end else start
    )
    while offset < end and (block := stream.read(min(BLOCK_LENGTH, end - offset))):
        if not block.endswith(b"\n"):
            block += stream.readline(LONGEST_LINE)
        yield offset, block
        offset += len(block)


def _can_decode(block: bytes, codec: str) -> bool:
    try:
        block.decode(codec)
    except UnicodeDecodeError:
        return False
    return True


def check_range_encoding(
    stream: BinaryIO, start: int = 0, end: int = END_OF_FILE
) -> EncodingCheck:
    """Detect the valid encodings and first non-empty line of a byte range (the whole file by default)."""
    codecs, header = dict(enumerate(ENCODINGS.values())), ()
    for offset, block in iter_line_blocks(stream, start, end):
        if not block.isascii():
            codecs = {
                bit: codec for bit, codec in codecs.items() if _can_decode(block, codec)
            }
        if not codecs or len(block) > LONGEST_LINE:
            return EncodingCheck(0)
        if not header:
            bom_match = None if offset else _BOM_ONLY_LINE.match(block)
            line_start = _EMPTY_LINES.match(
                block, bom_match.end() if bom_match else 0
            ).end()
            if line_start < len(block):
                header = (
                    offset + line_start,
                    block[line_start : block.find(b"\n", line_start) + 1 or None],
                )
    return EncodingCheck(sum(1 << bit for bit in codecs), *header)


def decode_range(
    stream: BinaryIO, check: EncodingCheck, start: int = 0, end: int = END_OF_FILE
) -> Iterator[tuple]:
    """Yield the data lines of a byte range as ``BLOCK_COLUMNS`` records, using the whole file's encoding ``check``.

    The first range also yields the file's metadata record.
    """
    _, _, encoding, header, _ = metadata_record = check.record()
    if start == 0:
        yield metadata_record
    if header is None:
        return
    for offset, block in iter_line_blocks(
        stream, max(start, check.header_start + len(check.header_line)), end
    ):
        utf8_block = (
            block if block.isascii() else block.decode(ENCODINGS[encoding]).encode()
        )
        yield offset, None, encoding, header, utf8_block.replace(b"\r\n", b"\n")


def text_blocks(data: bytes) -> Iterator[tuple]:
    """Decode an in-memory file into its metadata record and blocks of data lines."""
    stream = io.BytesIO(data)
    return decode_range(stream, check_range_encoding(stream))
