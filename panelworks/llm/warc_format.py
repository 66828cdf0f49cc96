"""The ``.warc.zst`` binary format: WARC 1.1 records (ISO 28500) following the IIPC's "Zstandard Compression for WARC
Files". An archive may begin with a skippable frame containing a dictionary, followed by one frame per record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the dictionary frame.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
SKIPPABLE_FRAME_MAGICS = {
    magic.to_bytes(4, "little") for magic in range(0x184D2A50, 0x184D2A60)
}
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,19}"),
}
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
MAX_DICTIONARY_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised for malformed archive data."""


class Record(NamedTuple):
    """A record parsed from the frame at ``offset``. Field names are lowercase. Has no content if ``problem`` is set."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    payload: bytes | None = None
    problem: str | None = None


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"{VERSIONS[-1]}\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write compressed records and return their count. Trains a dictionary on the leading records if they suffice."""
    records, sample, size = iter(records), [], 0
    while size < TRAINING_BYTES and (record := next(records, None)) is not None:
        sample.append(record)
        size += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(DICTIONARY_BYTES, size // 8), sample, k=256, d=8, f=17, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            DICTIONARY_FRAME_MAGIC
            + len(compressed_dict).to_bytes(4, "little")
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(sample, records), start=1):
        stream.write(compressor.compress(record))
    return count


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().rstrip("=").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} does not match")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields and payload after validating its version, required fields, length and digests."""
    header, separator, body = data.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS or not separator:
        raise WarcError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError("a header line has no colon")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in REQUIRED_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"{name} is missing or malformed")
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError("content-length does not match")
    block = body[:length]
    payload = (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records declare the full payload's digest but contain only part or none of it.
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _read_exact(stream: BinaryIO, num_bytes: int) -> bytes:
    data = stream.read(num_bytes)
    if len(data) < num_bytes:
        raise WarcError("the archive is cut off")
    return data


def _iter_frame_parts(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the parts of a frame after its magic number by parsing block headers, without decompressing."""
    header = _read_exact(stream, 1)
    header += _read_exact(
        stream, zstandard.frame_header_size(FRAME_MAGIC + header) - len(FRAME_MAGIC) - 1
    )
    yield header
    is_last = False
    while not is_last:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        is_rle = bits >> 1 & 3 == 1
        size = bits >> 3
        yield block_header + _read_exact(stream, 1 if is_rle else size)
    if zstandard.get_frame_parameters(FRAME_MAGIC + header).has_checksum:
        yield _read_exact(stream, 4)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if max(len(frame), zstandard.frame_content_size(frame)) > max_bytes:
        raise WarcError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records in order. Corrupt records are reported and skipped; a framing error is reported and stops reading."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic in SKIPPABLE_FRAME_MAGICS:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                if size > MAX_DICTIONARY_BYTES:
                    raise WarcError(
                        f"a skippable frame holds more than {MAX_DICTIONARY_BYTES} bytes"
                    )
                content, length = _read_exact(stream, size), 8 + size
                if magic == DICTIONARY_FRAME_MAGIC:
                    if content.startswith(FRAME_MAGIC):
                        content = _decompress(
                            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
            elif magic == FRAME_MAGIC:
                parts, length = [magic], len(magic)
                for part in _iter_frame_parts(stream):
                    if length <= max_record_bytes:
                        parts.append(part)
                    length += len(part)
                try:
                    data = _decompress(decompressor, b"".join(parts), max_record_bytes)
                    yield Record(offset, length, *parse_record(data))
                except (WarcError, zstandard.ZstdError) as error:
                    yield Record(offset, length, problem=str(error))
            else:
                raise WarcError("no Zstandard frame begins here")
            offset += length
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(offset, 0, problem=str(error))
