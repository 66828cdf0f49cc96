"""Tests for reading and writing WARC archives. All pages and archives, including corrupt ones, are synthetic."""

import io

import pytest
import zstandard

from panelworks.folders import materialize
from panelworks.llm.queries import PAGES
from panelworks.llm.warc import read_warc, resolve_revisits, write_warc
from panelworks.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    build_record,
    read_archive,
    write_archive,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import prose

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
}
VALID_RECORD = build_record(FIELDS, b"hello")
PAYLOADS = [prose(seed).encode() for seed in range(60)]


def parse_records(data, limit=1 << 22):
    return list(read_archive(io.BytesIO(data), limit))


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def test_written_archive_requires_dictionary_and_has_one_frame_per_record():
    records = [build_record(FIELDS, payload) for payload in PAYLOADS]
    stream = io.BytesIO()
    assert write_archive(stream, records, level=3) == len(records)
    data = stream.getvalue()
    assert data.startswith(b"\x5d\x2a\x4d\x18")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    )
    frames = [data[record.offset :][: record.length] for record in parse_records(data)]
    assert [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ] == records
    assert all(record.problem for record in parse_records(b"".join(frames)))


def test_reads_uncompressed_dictionary_skippable_frames_and_multi_block_frames():
    dictionary = zstandard.train_dictionary(2000, PAYLOADS, k=64, d=8)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    payloads = [
        b"",
        b"\0" * 500_000,
        b"".join(PAYLOADS) * 5,
        b"WARC/1.1\r\n\r\n\x28\xb5\x2f\xfd",
    ]
    frames = [
        compress(build_record(FIELDS, payload))
        + make_skippable_frame(b"\x50\x2a\x4d\x18", b"note")
        for payload in payloads
    ]
    records = parse_records(
        make_skippable_frame(DICTIONARY_FRAME_MAGIC, dictionary.as_bytes())
        + b"".join(frames)
    )
    assert [record.payload for record in records] == payloads


def test_parses_case_insensitive_folded_and_repeated_headers():
    record = VALID_RECORD.replace(
        b"WARC-Type", b"Note: a\r\n  b\r\nnote:c\r\nwarc-TYPE"
    )
    (parsed,) = parse_records(zstandard.compress(record))
    assert (parsed.fields["note"], parsed.fields["warc-type"]) == ("a b, c", "resource")


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "colon"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "warc-date"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -5"), "malformed"),
        (
            VALID_RECORD.replace(b"Length: 5", b"Length: 4"),
            "content-length does not match",
        ),
        (
            VALID_RECORD.replace(b"Length: 5", b"Length: 6"),
            "content-length does not match",
        ),
        (VALID_RECORD + VALID_RECORD, "content-length does not match"),
        (
            build_record(FIELDS | {"WARC-Block-Digest": "sha1:AAAA"}, b"hello"),
            "warc-block-digest",
        ),
        (
            build_record(FIELDS | {"WARC-Payload-Digest": "sha256:00"}, b"hello"),
            "warc-payload-digest",
        ),
        (build_record(FIELDS, b"x" * 5000), "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, problem):
    invalid, valid = parse_records(
        zstandard.compress(record) + zstandard.compress(VALID_RECORD), limit=1000
    )
    assert (
        problem in invalid.problem
        and invalid.payload is None
        and valid.payload == b"hello"
    )


def test_detects_truncation_and_corruption_at_every_offset():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for offset in range(1, len(frame)):
        flipped_frame = (
            frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        )
        for corrupt_frame in (frame[:offset], flipped_frame):
            first, second, *_ = parse_records(frame + corrupt_frame)
            assert first.payload == b"hello" and second.problem


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_pages_round_trip_with_duplicates_stored_as_revisits(
    spark, tmp_path, many_partitions, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = prose(1, 200_000)
    pages = [(n, f"http://example.org/{n}", large_html) for n in range(30)] + [
        (3, "http://example.org/3", large_html)
    ]
    pages += [
        (40, None, small_html),
        (41, "", small_html),
        (42, "a\r\nb: ü", None),
        (43, "u", ""),
    ]
    pages += [(None, "u", long_html), (44, "u", long_html)]
    pages += [(44, "u", long_html)] + [(100 + n, "u", prose(n)) for n in range(60)]
    archive_dir = str(tmp_path / "web archive")
    manifest = write_warc(
        spark.createDataFrame(pages, PAGES.schema).selectExpr("*", "1 AS payload"),
        archive_dir,
    ).collect()
    assert len(manifest) > 1 and sum(row.records for row in manifest) == len(pages)

    records_df = read_warc(spark, archive_dir).selectExpr(
        "*", "bigint(fields['warc-page-id']) AS page_id"
    )
    records_df = materialize(records_df, "records")
    resolved_df = resolve_revisits(records_df, ["page_id", "payload"]).selectExpr(
        "page_id",
        "string(coalesce(original.payload, payload))",
        "original.page_id",
        "length(payload) > 0",
    )
    original_ids = [{large_html: 29, long_html: 44}.get(html) for _, _, html in pages]
    expected = [
        (
            page_id,
            html or "",
            None if original_id == page_id else original_id,
            bool(html) and original_id in (None, page_id),
        )
        for (page_id, _, html), original_id in zip(pages, original_ids)
    ]
    assert_same_rows(resolved_df, expected)
    assert_same_rows(
        records_df.filter("page_id = 42").select("target_uri"),
        [("a%0D%0Ab:%20%C3%BC",)],
    )
    location_cols = ["archive", "offset", "length", "record_id"]
    assert_same_rows(
        read_warc(spark, archive_dir, stream=False).select(*location_cols),
        records_df.select(*location_cols),
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGES.schema), archive_dir)


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(VALID_RECORD) * 2)[:-3])
    problems_df = read_warc(spark, str(tmp_path), strict=False).select("problem")
    assert_same_rows(problems_df, [(None,), ("the archive is cut off",)])
    with pytest.raises(
        Exception, match="cut.warc.zst, byte [0-9]+: the archive is cut off"
    ):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], PAGES.schema), str(tmp_path)).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []
