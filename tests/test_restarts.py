"""Tests that write jobs never lose or duplicate rows across interruptions, reruns and new deliveries."""

import pytest

from panelworks.jobs import ingest
from panelworks.jobs.extract import LISTING_NAME
from panelworks.jobs.side_tables import FILES, INVALID_ROWS
from panelworks.plans import ingest as ingest_queries
from panelworks.sources.store import Store, Table
from panelworks.sources.tables import (
    CATALOG_PAGES,
    POP_ARCHIVES,
    POP_FILES,
    STORED_OBJECTS,
    read_table,
)
from tests.builders import (
    csv_bytes,
    csv_line,
    hour,
    listing_page,
    write_tables,
    zip_bytes,
)
from tests.compare import assert_same_rows
from tests.stops import stop_before_finishing


@pytest.fixture
def deliver(spark):
    """Return a factory that builds deliveries from (id, path, lines) tuples, with arrival times ordered by id."""

    def build(*files):
        rows = [
            (
                file_id,
                path,
                hour(file_id),
                lines if isinstance(lines, bytes) else csv_bytes(lines),
            )
            for file_id, path, lines in files
        ]
        return spark.createDataFrame(rows, POP_FILES.schema)

    return build


@pytest.mark.parametrize(
    "query",
    [
        ingest_queries.daily_parquet_ingest,
        ingest_queries.monthly_parquet_compaction,
    ],
)
def test_reruns_after_interruption_are_idempotent(
    spark, awkward_tables, tmp_path, query
):
    expected = query(spark, awkward_tables).collect()
    with stop_before_finishing():
        query(spark, awkward_tables, str(tmp_path))
    query(spark, awkward_tables, str(tmp_path))
    assert_same_rows(query(spark, awkward_tables, str(tmp_path)), expected)


def test_redelivery_replaces_only_rows_from_same_source_across_all_days(
    spark, deliver, tmp_path
):
    def read_stored_rows():
        return ingest.read_days(spark, root).selectExpr(
            "source", "day(dt)", "xpop_total"
        )

    root = str(tmp_path)
    original = (2, "m1/a.csv", [csv_line(total="1"), csv_line("20240129", total="1")])
    ingest.ingest_daily(
        deliver(
            original,
            (3, "m2/a.csv", [csv_line(total="2")]),
            (4, "m3/a.csv", [csv_line()]),
        ),
        root,
        ["m1", "m2"],
    )
    ingest.ingest_daily(
        deliver((5, "m1/a.csv", [csv_line(total="3"), csv_line(hour="24")])), root
    )
    ingest.ingest_daily(deliver(original), root)
    assert_same_rows(read_stored_rows(), [("m1/a.csv", 30, 3.0), ("m2/a.csv", 30, 2.0)])
    store = Store(spark, root)
    assert_same_rows(
        store.read_current(INVALID_ROWS, FILES).select("file_path", "reason"),
        [("m1/a.csv", "bad_hour")],
    )
    ingest.ingest_daily(deliver((6, "m2/a.csv", b"\xff")), root)
    assert_same_rows(read_stored_rows(), [("m1/a.csv", 30, 3.0)])
    ingest.compact_days(spark, root)
    ingest.ingest_daily(deliver(original), root)
    assert_same_rows(read_stored_rows(), [("m1/a.csv", 30, 3.0)])
    assert store.obsolete_paths() == [
        f"{root}/load={load_id}" for load_id in range(1, 5)
    ]


def test_recompaction_overwrites_entire_month(spark, deliver, tmp_path):
    root = str(tmp_path)
    lines = [csv_line(total="7.9")]
    ingest.write_monthly_parquet(
        deliver((1, "m1/a.csv", lines), (2, "m1/b.csv", lines), (3, "m2/a.csv", lines)),
        root,
    )
    ingest.write_monthly_parquet(
        deliver((4, "m1/c.csv", [csv_line(total="*")]), (5, "m2/b.csv", lines)),
        root,
        ["m1"],
    )
    assert_same_rows(
        ingest.read_months(spark, root).select("dataset", "xpop_total"),
        [("m1", 0), ("m2", 7)],
    )


def test_backfill_resumes_after_completed_months(spark, awkward_tables, tmp_path):
    inputs = [
        read_table(spark, awkward_tables, table)
        for table in (CATALOG_PAGES, STORED_OBJECTS, POP_ARCHIVES)
    ]
    uninterrupted, resumed = (
        Store(spark, str(tmp_path / name)) for name in ("unbroken", "resumed")
    )
    expected = ingest.backfill_months(*inputs, uninterrupted.root)
    with stop_before_finishing(after=1):
        ingest.backfill_months(*inputs, resumed.root, months_per_load=4)
    assert_same_rows(ingest.backfill_months(*inputs, resumed.root), expected)
    df = resumed.read(ingest.FEED_MONTH_ROWS)
    assert_same_rows(
        df.drop("load"), uninterrupted.read(ingest.FEED_MONTH_ROWS).drop("load")
    )
    assert_same_rows(
        df.select("month", "load").distinct(), [("202301", 1), ("202399", 3)]
    )


def test_extraction_skips_only_folders_with_listing_file(
    spark, awkward_tables, tmp_path
):
    partial_dir = tmp_path / "feed=1" / "local-202399"
    partial_dir.mkdir(parents=True)
    (partial_dir / "a.csv").write_text("cut off")
    first_run = ingest_queries.archive_extract_months(
        spark, awkward_tables, str(tmp_path), ["202301"]
    )
    assert {row.month for row in first_run.collect()} == {"202301"}
    listing_path = tmp_path / "feed=1" / "local-202301" / LISTING_NAME
    written_at = listing_path.stat().st_mtime_ns
    second_run = ingest_queries.archive_extract_months(
        spark, awkward_tables, str(tmp_path)
    )
    assert_same_rows(
        second_run, ingest_queries.archive_extract_months(spark, awkward_tables)
    )
    assert listing_path.stat().st_mtime_ns == written_at
    assert (partial_dir / "a.csv").read_bytes() == csv_bytes([csv_line()])


def test_archive_members_with_special_file_names_are_loaded(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "b 10:00.csv", "100%+é.csv"]
    archive = zip_bytes(
        *((name, csv_bytes([csv_line(block=name[:2])])) for name in names)
    )
    pages = [(1, "u", hour(0), listing_page("a/b", ("202401", "5")))]
    tables = write_tables(
        tmp_path / "in", catalog_pages=pages, pop_archives=[("a/b", "5", archive)]
    )
    for _ in range(2):
        days = ingest_queries.archive_to_daily_ingest(
            spark, tables, str(tmp_path / "work")
        )
        assert_same_rows(days.select("row_count", "blocks"), [(5, 5)])
    audit = ingest_queries.unpacked_file_audit(spark, tables).select(
        "file_name", "status", "data_rows"
    )
    assert_same_rows(
        audit,
        [
            (name, "bad_name", 0) if name in names[1:4] else (name, "ok", 1)
            for name in names
        ],
    )


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("numbers", {"id": "bigint"})
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), store.load() as slow_writer:
        slow_writer.write(table, spark.range(5))
        with store.load() as fast_writer:
            fast_writer.write(table, spark.range(2))
    assert store.read(table).count() == 2
