"""Tests for reading files and archives of any size. All test data, including the corrupt files, is synthetic."""

import hashlib
import io
import re
import tracemalloc
import zipfile

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from panelworks.cli import main
from panelworks.jobs.extract import LISTING_NAME
from panelworks.jobs.ingest import ingest_daily, read_days, write_monthly_parquet
from panelworks.jobs.side_tables import FILES
from panelworks.operators import partitions, placement
from panelworks.plans import downloads, ingest
from panelworks.sources import decoding, ranges, zip_files
from panelworks.sources.archives import scan_archives
from panelworks.sources.decoding import (
    EncodingCheck,
    check_range_encoding,
    decode_range,
)
from panelworks.sources.deliveries import list_deliveries, read_deliveries
from panelworks.sources.population_csv import scan_csv_folder, scan_deliveries
from panelworks.sources.ranges import StorageError
from panelworks.sources.store import Store
from panelworks.sources.tables import POP_ARCHIVES, POP_FILES, read_table
from panelworks.sources.zip_files import ArchiveReader
from tests import brute_force as brute
from tests.builders import csv_bytes, csv_line, hour, write_file, zip_bytes
from tests.compare import assert_same_rows, read_table_rows
from tests.test_scale import get_query_plan, get_partition_sizes

RANGE_SETTING = "spark.sql.files.maxPartitionBytes"
PIECES = [
    b"a",
    b"b,c",
    b"\n",
    b"\n",
    b"\r",
    b"\r\n",
    b"\xef\xbb\xbf",
    "한".encode(),
    "한".encode("euc_kr"),
]


def make_daily_csv(day, num_rows):
    return csv_bytes(
        [
            csv_line(f"202401{day:02}", str(i % 24), block=f"{i:06}")
            for i in range(num_rows)
        ]
    )


def deflated(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files_to_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def fetched(monkeypatch):
    """Record the size in bytes of each storage read during a test."""
    sizes = []
    readinto = ranges._ByteRangeReader.readinto
    monkeypatch.setattr(ranges, "FETCH_BYTES", 4096)
    monkeypatch.setattr(
        ranges._ByteRangeReader,
        "readinto",
        lambda *args: sizes.append(readinto(*args)) or sizes[-1],
    )
    return sizes


@hypothesis.settings(deadline=None, max_examples=1000, database=None)
@hypothesis.given(
    st.lists(st.sampled_from(PIECES), max_size=12).map(b"".join),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_decoding_by_byte_range_matches_decoding_whole_file(
    data, range_size, block_size
):
    stream = io.BytesIO(data)
    spans = [
        (start, start + range_size) for start in range(0, len(data) or 1, range_size)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decoding, "BLOCK_LENGTH", block_size)
        checks = [check_range_encoding(stream, *span) for span in spans]
        encoding_mask = sum(
            bit for bit in (1, 2) if all(check.fits & bit for check in checks)
        )
        merged = next(
            (check for check in checks if check.header_line), EncodingCheck(0)
        )._replace(fits=encoding_mask)
        record, *blocks = (
            row for span in spans for row in decode_range(stream, merged, *span)
        )
    _, _, encoding, header, _ = record
    lines = [header, *b"".join(block[-1] for block in blocks).decode().split("\n")]
    assert (encoding, list(filter(None, lines))) == brute.decode(data)


def test_file_without_line_breaks_is_undecodable(monkeypatch):
    monkeypatch.setattr(decoding, "LONGEST_LINE", 1 << 18)
    assert check_range_encoding(io.BytesIO(bytes(1 << 20))).record()[1] == "undecodable"


@pytest.mark.parametrize("kind", ["table", "listing"])
@pytest.mark.parametrize(
    "range_size", ["128m", "400k"], ids=["few tasks", "many tasks"]
)
def test_ingest_writes_one_parquet_file_per_day(
    spark, settings, monkeypatch, tmp_path, kind, range_size
):
    settings(RANGE_SETTING, range_size)
    monkeypatch.setattr(partitions, "SPLIT_BYTES", 20_000)
    files = {
        f"local-202401/{day}.csv": make_daily_csv(day, 2000) for day in range(1, 21)
    }
    for file_id, (path, content) in enumerate(files.items()):
        write_file(
            tmp_path / f"pop_files.parquet/{file_id}.parquet",
            "pop_files",
            [(file_id, path, hour(0), content)],
        )
    listing = list_deliveries(spark, write_files_to_folder(tmp_path / "in", files))
    deliveries = (
        listing if kind == "listing" else read_table(spark, str(tmp_path), POP_FILES)
    )
    ingest_daily(deliveries, str(tmp_path / "daily"))
    write_monthly_parquet(deliveries, str(tmp_path / "monthly"))
    daily, monthly = (
        list(tmp_path.glob(f"{store}/*/table=rows/*/*.parquet"))
        for store in ("daily", "monthly")
    )
    assert len(daily) == 20 and 1 < len(monthly) <= 20
    assert read_days(spark, str(tmp_path / "daily")).count() == 40_000


@pytest.mark.parametrize("deliver", [read_deliveries, list_deliveries])
def test_only_oversized_files_are_split_into_contiguous_ranges(
    spark, settings, tmp_path, deliver
):
    deliveries = deliver(
        spark,
        write_files_to_folder(
            tmp_path,
            {"huge.csv": make_daily_csv(1, 3000), "usual.csv": make_daily_csv(2, 1500)},
        ),
    )
    unsplit_rows = scan_deliveries(deliveries).collect()
    settings(RANGE_SETTING, "300k")
    scan = scan_deliveries(deliveries)
    assert_same_rows(scan, unsplit_rows)
    by_partition = scan.filter("line IS NOT NULL").groupBy(
        "file_path", spark_partition_id()
    )
    splits = by_partition.agg(
        expr(
            "max(int(census_id)) - min(int(census_id)) + 1 = count(*) AS is_contiguous"
        )
    )
    assert_same_rows(
        splits.select("file_path", "is_contiguous"),
        [("huge.csv", True)] * 2 + [("usual.csv", True)],
    )


def test_listed_file_contents_are_not_shuffled(spark, tmp_path):
    plan = get_query_plan(
        scan_deliveries(
            list_deliveries(
                spark, write_files_to_folder(tmp_path, {"a.csv": make_daily_csv(1, 9)})
            )
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(body|line)#", columns) for columns in shuffle_inputs
    )


def test_edge_case_files_load_identically_from_table_and_small_ranges(
    spark, settings, awkward_tables, tmp_path
):
    files = {
        file["file_path"]: file["file_bytes"]
        for file in brute.get_latest_files(awkward_tables)
    }
    folder = write_files_to_folder(tmp_path / "in", files)
    audit = ingest.csv_file_audit(spark, awkward_tables).filter(
        "status NOT IN ('superseded', 'not_csv')"
    )
    audit = [row[1:] for row in audit.collect() if files[row.file_path]]
    months = ingest.monthly_parquet_compaction(spark, awkward_tables).collect()
    settings(RANGE_SETTING, "20k")
    assert_same_rows(downloads.csv_folder_audit(spark, folder), audit)
    assert_same_rows(downloads.csv_folder_compaction(spark, folder), months)
    settings(RANGE_SETTING, "128m")
    for _ in range(2):
        days = downloads.csv_folder_ingest(spark, folder, str(tmp_path / "daily"))
    assert_same_rows(days.drop("source", "dt"), brute.clean_file_rows(awkward_tables))
    assert not list(tmp_path.glob("daily/load=2/table=*"))


def test_encoding_detection_includes_trailing_bytes_of_large_file(
    spark, settings, tmp_path
):
    settings(RANGE_SETTING, "100k")
    text = csv_bytes([csv_line()] * 3000, header=brute.FIELDS)
    files = {
        "plain.csv": text,
        "late.csv": text + "😀".encode(),
        "bad.csv": text + b"\xff",
    }
    actual = scan_csv_folder(spark, write_files_to_folder(tmp_path, files)).files
    expected = [
        ("plain.csv", "ok", "EUC-KR"),
        ("late.csv", "ok", "UTF-8"),
        ("bad.csv", "undecodable", None),
    ]
    assert_same_rows(
        actual.selectExpr("substring_index(file_uri, '/', -1)", "status", "encoding"),
        expected,
    )


def test_range_check_has_bounded_read_overhead(tmp_path, fetched):
    write_files_to_folder(tmp_path, {"a.csv": make_daily_csv(1, 5000)})
    (check,) = ranges._check_file_range((tmp_path / "a.csv").as_uri(), 400_000, 500_000)
    assert check.fits and 100_000 <= sum(fetched) < 110_000


def test_skewed_file_sizes_are_balanced_across_partitions(spark, settings, monkeypatch):
    settings(RANGE_SETTING, "1000")
    monkeypatch.setattr(placement, "OPENING_BYTES", 1)
    layout = placement.plan_file_layout(
        spark.range(900).selectExpr("id", "IF(id < 100, 99, 4) AS size"), ["id"], "size"
    )
    sizes = (
        layout.deal(layout.files)
        .groupBy(spark_partition_id())
        .agg(expr("sum(size + 1)"))
        .collect()
    )
    assert [size for _, size in sizes] == [1000] * 14


def test_edge_case_archives_scan_identically_from_table_and_storage(
    spark, settings, awkward_tables, tmp_path
):
    stored = [
        archive["zip_bytes"]
        for archive in read_table_rows(awkward_tables, "pop_archives")
    ]
    contents = [
        *stored,
        *(
            deflated(("in.zip", content), ("a.csv", make_daily_csv(1, 2)))
            for content in stored
        ),
        zip_bytes(),
    ]
    write_files_to_folder(
        tmp_path,
        {f"{seq_no} é.zip": content for seq_no, content in enumerate(contents)},
    )
    archives = [
        ("f", str(seq_no), content) for seq_no, content in enumerate([*contents, None])
    ]
    listing = [
        (*key, content and (tmp_path / f"{key[1]} é.zip").as_uri())
        for *key, content in archives
    ]
    archives = spark.createDataFrame(archives, POP_ARCHIVES.schema)
    expected = scan_archives(archives).collect()
    assert {row.status for row in expected} == {
        "ok",
        "undecodable",
        "missing",
        "broken",
        "empty",
    }
    scan = scan_archives(
        spark.createDataFrame(listing, "inf_seq string, seq_no string, file_uri string")
    )
    assert_same_rows(scan.drop("file_uri"), expected)
    settings(RANGE_SETTING, "1000")
    assert_same_rows(scan_archives(archives), expected)


@pytest.mark.parametrize(
    "pack",
    [deflated, lambda *members: zip_bytes(("in.zip", deflated(*members)))],
    ids=["flat", "nested"],
)
def test_archive_is_decoded_in_parallel_and_only_oversized_members_are_split(
    spark, settings, tmp_path, pack
):
    settings(RANGE_SETTING, "300k")
    members = {
        f"{day}.csv": make_daily_csv(day, 3000 if day == 1 else 1000)
        for day in range(1, 7)
    }
    df = downloads.zip_folder_rows(
        spark, write_files_to_folder(tmp_path, {"month.zip": pack(*members.items())})
    )
    splits = (
        df.groupBy("member_name", spark_partition_id().alias("task")).count().collect()
    )
    assert sorted(split.member_name for split in splits) == ["1.csv", *members]
    assert (
        sum(split["count"] for split in splits) == 8000
        and len(get_partition_sizes(df)) >= 5
    )


@pytest.mark.parametrize(
    "outer", [zip_bytes, deflated], ids=["stored", "compressed again"]
)
def test_archives_and_members_are_streamed_with_bounded_memory(
    monkeypatch, tmp_path, fetched, outer
):
    monkeypatch.setattr(zip_files, "BUFFERED_BYTES", 0)
    monkeypatch.setattr(zipfile.ZipExtFile, "MAX_SEEK_READ", 1 << 16)
    content = make_daily_csv(1, 20_000)
    write_files_to_folder(
        tmp_path,
        {
            "m.zip": outer(
                ("in.zip", zip_bytes(*((f"{name}.csv", content) for name in "abcd")))
            )
        },
    )
    reader = ArchiveReader()
    uri = (tmp_path / "m.zip").as_uri()
    tracemalloc.start()
    entries = reader.entries(uri)
    directory_bytes = sum(fetched)
    members = [
        record
        for entry in entries
        for record in reader.check(uri, *entry[:2])
        if record[4]
    ]
    fetched.clear()
    blocks = ArchiveReader().blocks(uri, *members[2][1:3], *members[2][5:])
    line_count = sum(block[-1].count(b"\n") for block in blocks if block[-1])
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(members), line_count) == (4, 20_000) and peak_memory < len(content) / 2
    assert directory_bytes < 20_000 and (
        outer is deflated or sum(fetched) < 1.01 * len(content)
    )


class SparseFile(io.FileIO):
    """File that seeks past each ``HOLE`` instead of writing it, so large files use almost no disk space."""

    HOLE = bytes(16 << 20)

    def write(self, data):
        if data is not self.HOLE:
            return super().write(data)
        self.seek(len(data), io.SEEK_CUR)
        return len(data)


def test_reads_zip64_members_beyond_4gb_offset(spark, tmp_path):
    with SparseFile(tmp_path / "huge.zip", "w") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr("1.csv", make_daily_csv(1, 10), zipfile.ZIP_DEFLATED)
        with archive.open("filler.bin", "w", force_zip64=True) as filler:
            for _ in range(2**32 // len(SparseFile.HOLE) + 1):
                filler.write(SparseFile.HOLE)
        archive.writestr("2.csv", make_daily_csv(2, 20), zipfile.ZIP_DEFLATED)
        archive.writestr("in.zip", deflated(("3.csv", make_daily_csv(3, 30))))
    assert (tmp_path / "huge.zip").stat().st_size > 2**32
    member_counts = (
        downloads.zip_folder_rows(spark, str(tmp_path)).groupBy("member_name").count()
    )
    assert_same_rows(member_counts, [("1.csv", 10), ("2.csv", 20), ("3.csv", 30)])


def test_storage_failure_raises_instead_of_marking_archive_broken(tmp_path):
    with pytest.raises(StorageError):
        ArchiveReader().check((tmp_path / "unreachable.zip").as_uri(), None, None)


def test_extraction_is_idempotent_and_includes_nested_archives(spark, tmp_path):
    outer_csv = make_daily_csv(1, 3)
    inner_csv = make_daily_csv(2, 4)
    archive = deflated(
        ("a.csv", outer_csv),
        ("_b.csv", outer_csv),
        ("in.zip", deflated(("a.csv", inner_csv))),
    )
    folder = write_files_to_folder(
        tmp_path / "in",
        {"14/local-202401.zip": archive, "cut.zip": archive[:-9], "notes.txt": b"x"},
    )
    target = tmp_path / "out" / "14" / "local-202401"
    write_files_to_folder(target, {"a.csv": b"left by a stopped run"})
    expected = [("cut", "", "broken", None, None)] + [
        (
            "14/local-202401",
            name,
            "extracted",
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for name, content in (("a.csv", inner_csv), ("_b.csv", outer_csv))
    ]
    assert_same_rows(
        downloads.zip_folder_extract(spark, folder, str(tmp_path / "out")), expected
    )
    finished_at = (target / LISTING_NAME).stat().st_mtime_ns
    assert_same_rows(
        downloads.zip_folder_extract(spark, folder, str(tmp_path / "out")), expected
    )
    assert (target / "a.csv").read_bytes() == inner_csv and (
        target / LISTING_NAME
    ).stat().st_mtime_ns == finished_at


def test_incremental_ingest_replaces_changed_archives_and_skips_unchanged(
    spark, tmp_path, restore_log_level
):
    files = {
        "a.zip": deflated(
            ("1.csv", make_daily_csv(1, 3)), ("2.csv", make_daily_csv(2, 3))
        )
    }
    folder = write_files_to_folder(
        tmp_path / "in",
        files
        | {"b.zip": deflated(("3.csv", make_daily_csv(3, 2))), "c.zip": b"<html>"},
    )
    store = Store(spark, str(tmp_path / "daily"))
    main(["zip_folder_ingest", folder, "--work-dir", store.root])
    write_files_to_folder(
        tmp_path / "in", {"a.zip": deflated(("1.csv", make_daily_csv(1, 5)))}
    )
    daily_counts = (
        downloads.zip_folder_ingest(spark, folder, store.root)
        .groupBy("source", F.day("dt"))
        .count()
    )
    assert_same_rows(daily_counts, [("a.zip", 1, 5), ("b.zip", 3, 2)])
    assert_same_rows(
        store.read(FILES, [2]).select("source", "file_path"), [("a.zip", "1.csv")]
    )
    assert (
        store.read_current(FILES, FILES).filter("status = 'broken'").first().source
        == "c.zip"
    )
