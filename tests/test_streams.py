"""Streams that come in several batches, out of order and with a stop, end like those that come at once."""

import os
import random

import pytest
from pyspark.sql import DataFrameReader

from panelworks.plans import streams, streams_sql
from panelworks.sources import store
from panelworks.sources.store import Store
from panelworks.sources.tables import POP_ROWS, stream_table
from panelworks.streaming.loads import LateDistrictError
from panelworks.streaming.monitors import DAY_STATUS, start_day_completeness
from panelworks.streaming.sinks import UpdatedTable
from tests.builders import csv_bytes, csv_line, hour, pop_row, write_file
from tests.compare import assert_same_rows, run_sql, read_table_rows
from tests.stops import stop_before_finishing


def shuffled(rows):
    random.Random(7).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def newest_first(rows):
    rows.sort(key=lambda row: (row["received_at"], row["delivery_id"]), reverse=True)
    return [rows[:2], rows[2:9], rows[9:]]


def by_arrival(rows):
    times = sorted({row["received_at"] for row in rows})
    return [
        [row for row in rows if row["received_at"] in part]
        for part in map(set, (times[:15], times[15:210], times[210:]))
    ]


def write_batches(inputs, table, batches, start=0):
    for number, rows in enumerate(batches, start):
        path = inputs / f"{table}.parquet" / f"{number}.parquet"
        write_file(path, table, rows)
        os.utime(path, (number + 1, number + 1))


@pytest.mark.parametrize(
    ("query", "table", "batches"),
    [
        (streams.stream_daily_ingest, "pop_files", newest_first),
        (
            streams.stream_daily_ingest,
            "pop_files",
            lambda rows: newest_first(rows)[::-1],
        ),
        (streams.stream_star_load, "pop_rows", by_arrival),
        (streams.stream_star_load, "pop_rows", lambda rows: by_arrival(rows)[::-1]),
        (streams.stream_day_completeness, "pop_rows", shuffled),
        (streams.stream_meter_hourly, "meter_lines", shuffled),
        (streams.stream_forecast_scoring, "pop_rows", shuffled),
    ],
)
def test_batches_and_a_restart_change_nothing(
    spark, awkward_tables, tmp_path, query, table, batches
):
    inputs = tmp_path / "in"
    work = str(tmp_path / "work")
    write_batches(inputs, table, batches(read_table_rows(awkward_tables, table)))
    for known in ("pop_info", "issued_forecasts"):
        write_file(
            inputs / f"{known}.parquet", known, read_table_rows(awkward_tables, known)
        )

    with stop_before_finishing(after=1):
        query(spark, str(inputs), work, files_per_batch=1)
    result = query(spark, str(inputs), work, files_per_batch=1)
    assert list(Store(spark, work).finished().values()) == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert_same_rows(
        result.drop("pop_info_id"), query(spark, awkward_tables).drop("pop_info_id")
    )


def test_the_first_received_row_registers_a_block_and_a_later_rival_is_refused(
    spark, tmp_path
):
    def facts(**options):
        return streams.stream_star_load(
            spark, str(inputs), work, files_per_batch=1, **options
        ).select("adm_id")

    inputs = tmp_path / "in"
    work = str(tmp_path / "work")
    write_file(inputs / "pop_info.parquet", "pop_info", [])
    later = [pop_row("a", offset, 1.0, "B") for offset in (6, 7, 8)]
    write_batches(inputs, "pop_rows", [later, [pop_row("a", 5, 1.0, "A")]])
    assert_same_rows(facts(), [("A",)])
    write_batches(inputs, "pop_rows", [[pop_row("a", 4, 1.0, "C")]], start=2)
    with pytest.raises(Exception, match=LateDistrictError.__name__):
        facts()
    assert_same_rows(facts(accept_late=True), [("A",)])


@pytest.mark.parametrize(
    ("query", "table", "batches"),
    [
        (
            streams.stream_daily_ingest,
            "pop_files",
            [
                [
                    (
                        batch,
                        f"m/{batch % 5}.csv",
                        hour(batch % 7),
                        csv_bytes([csv_line()]),
                    )
                ]
                for batch in range(8)
            ],
        ),
        (
            streams.stream_star_load,
            "pop_rows",
            [[pop_row(f"b{batch}", batch, 1.0)] for batch in range(8)],
        ),
    ],
    ids=["ledger", "dimension"],
)
def test_the_files_that_a_batch_opens_stop_growing(
    spark, tmp_path, monkeypatch, query, table, batches
):
    inputs = tmp_path / "in"
    work = tmp_path / "work"
    opened = {}
    read = DataFrameReader.parquet

    def watch(reader, *paths):
        rows = read(reader, *paths)
        opened.setdefault(len(list(work.glob("_finished/[0-9]*"))), set()).update(
            rows.inputFiles()
        )
        return rows

    write_file(inputs / "pop_info.parquet", "pop_info", [])
    write_batches(inputs, table, batches)
    expected = query(spark, str(inputs)).drop("pop_info_id").collect()
    monkeypatch.setattr(store, "CARRY_AFTER_LOADS", 2)
    monkeypatch.setattr(DataFrameReader, "parquet", watch)
    assert_same_rows(
        query(spark, str(inputs), str(work), files_per_batch=1).drop("pop_info_id"),
        expected,
    )
    counts = [len(opened.get(batch, ())) for batch in range(len(batches))]
    assert 0 < max(counts[5:]) <= max(counts[:5])


def test_an_aggregate_reads_nothing_back_and_appends_only_what_changed(
    spark, tmp_path, monkeypatch
):
    inputs = tmp_path / "in"
    work = str(tmp_path / "work")
    batches = [
        [pop_row("a", 8 * batch + offset, 1.0) for offset in range(-4, 8)]
        for batch in range(7)
    ]
    write_batches(inputs, "pop_rows", batches)
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda *_: pytest.fail("a batch opened stored files"),
        )
        start_day_completeness(
            stream_table(spark, str(inputs), POP_ROWS, 1), work
        ).awaitTermination()
    touched_days = sum(len({row["ymd"] for row in rows}) for rows in batches)
    assert Store(spark, work).read(DAY_STATUS.table).count() == touched_days
    assert_same_rows(
        DAY_STATUS.read(spark, work),
        streams.stream_day_completeness(spark, str(inputs)),
    )


def test_headers_too_many_to_broadcast_give_the_same_hours(
    spark, settings, awkward_tables
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(awkward_tables, streams_sql.STREAM_METER_HOURLY)[1]
    assert_same_rows(streams.stream_meter_hourly(spark, awkward_tables), expected)


def test_a_replayed_batch_is_skipped_even_after_a_compaction(spark, tmp_path):
    inputs = tmp_path / "in"
    work = str(tmp_path / "work")
    write_file(
        inputs / "pop_rows.parquet" / "1.parquet",
        "pop_rows",
        [pop_row("a", offset, 1.0) for offset in range(23)],
    )
    update = UpdatedTable.append

    def update_and_stop(*arguments):
        update(*arguments)
        raise InterruptedError("stopped before the stream saved its progress")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(UpdatedTable, "append", update_and_stop)
        streams.stream_day_completeness(spark, str(inputs), work)
    DAY_STATUS.compact(spark, work)
    write_file(
        inputs / "pop_rows.parquet" / "2.parquet",
        "pop_rows",
        [pop_row("a", 23, 1.0), pop_row("a", 0, 2.0, late=99)],
    )
    assert_same_rows(
        streams.stream_day_completeness(spark, str(inputs), work),
        [("a", hour(0).date(), 25, 24, True, hour(53))],
    )


def test_a_stream_with_a_trigger_keeps_its_table_up_to_date(spark, tmp_path):
    inputs = tmp_path / "in"
    work = str(tmp_path / "work")
    write_file(
        inputs / "pop_rows.parquet" / "1.parquet", "pop_rows", [pop_row("a", 0, 1.0)]
    )
    write_file(tmp_path / "later.parquet", "pop_rows", [pop_row("a", 1, 1.0)])
    query = start_day_completeness(
        stream_table(spark, str(inputs), POP_ROWS), work, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert DAY_STATUS.read(spark, work).first().hour_count == 1
        (inputs / "pop_rows.parquet" / "2.parquet").hardlink_to(
            tmp_path / "later.parquet"
        )
        # The first wait may end with a poll that had listed the folder before the file was there.
        query.processAllAvailable()
        query.processAllAvailable()
        assert DAY_STATUS.read(spark, work).first().hour_count == 2
    finally:
        query.stop()
