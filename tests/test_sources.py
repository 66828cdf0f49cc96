"""Tests for the raw file and HTML page readers. All inputs, including the malformed ones, are synthetic."""

import pytest

from panelworks.folders import materialize
from panelworks.operators.reshape import unpivot_series
from panelworks.sources.archives import read_zipped_csv
from panelworks.sources.catalog import extract_dataset_catalog
from panelworks.sources.meter_exports import (
    parse_meter_readings,
    read_export_lines,
    read_wide_csv,
    find_invalid_time_lines,
)
from panelworks.sources.panel_csv import read_panel_csv, write_panel_csv
from panelworks.sources.population_csv import (
    read_mixed_encoding_csv,
    read_population_csv,
)
from panelworks.sources.tables import CATALOG_PAGES
from tests.brute_force import parse_typed_rows
from tests.builders import (
    HEADER,
    START,
    csv_bytes,
    csv_line,
    hour,
    listing_row,
    zip_bytes,
)
from tests.compare import assert_same_rows

LINES = [
    csv_line(),
    csv_line(total="*") + ["surplus"],
    csv_line(hour="x")[:8],
    csv_line() + ["", ""],
]
ROW = listing_row("202401", "5")
TABLE = f'<table class="dataset01">{ROW}</table>'


@pytest.mark.parametrize("reader", [read_population_csv, read_mixed_encoding_csv])
def test_reads_csv_directories_with_mixed_encodings(spark, tmp_path, reader):
    files = {
        "a": csv_bytes(LINES),
        "b 1+1": csv_bytes(LINES, "utf-8-sig", end="\r\n", quote='"'),
        "c": csv_bytes([]),
    }
    files["turned"] = csv_bytes([csv_line()[::-1]], header=HEADER[::-1])
    swapped_header = [*HEADER[:2], HEADER[3], HEADER[2], *HEADER[4:]]
    files["swapped"] = csv_bytes(
        [csv_line(district="007", block="d1")], header=swapped_header
    )
    files |= {
        encoding: csv_bytes([csv_line(block="한")], encoding)
        for encoding in ("euc_kr", "utf-8")
    }
    files |= {
        "short header": csv_bytes(LINES, header=HEADER[:-1]),
        "undecodable": csv_bytes(LINES) + b"\xff",
    }
    month_dir = tmp_path / "local-202401"
    month_dir.mkdir()
    (month_dir / "notes.txt").write_bytes(files["a"])
    for name, data in files.items():
        (month_dir / f"{name}.csv").write_bytes(data)
    assert_same_rows(
        reader(spark, str(tmp_path)),
        [
            (name, *row)
            for name, data in files.items()
            for row in parse_typed_rows(data) or []
        ],
    )


def test_reads_nested_zip_archives(spark, tmp_path):
    nested_zip = zip_bytes(("in.zip", zip_bytes(("a.csv", csv_bytes(LINES)))))
    (tmp_path / "m.zip").write_bytes(nested_zip)
    (tmp_path / "cut.zip").write_bytes(nested_zip[:-40])
    (tmp_path / "error.zip").write_text("<html>")
    assert_same_rows(
        read_zipped_csv(spark, str(tmp_path)),
        [("m.zip", "a.csv", *row) for row in parse_typed_rows(csv_bytes(LINES))],
    )


def test_export_line_numbers_are_preserved_across_input_splits(
    spark, settings, tmp_path
):
    lines = [
        '"";"A";"B.1"',
        *(f'"{hour(offset)}";{offset},5;1.5' for offset in range(200)),
        "",
        "sum;1;1",
    ]
    for name in ("x.txt", "y.txt"):
        (tmp_path / name).write_text("\n".join(lines))
    settings("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_export_lines(spark, str(tmp_path))
    assert_same_rows(lines_df.drop("file_name"), list(enumerate(lines, 1)) * 2)
    assert_same_rows(
        find_invalid_time_lines(lines_df).select("line_no"), [(202,), (203,)] * 2
    )
    expected = [
        (hour(offset), *cell)
        for offset in range(200)
        for cell in (("A", offset + 0.5), ("B.1", None))
    ] * 2
    assert_same_rows(
        parse_meter_readings(lines_df).select("time", "consumer_id", "power_usage"),
        expected,
    )
    assert_same_rows(
        unpivot_series(
            read_wide_csv(spark, str(tmp_path)), "time", "consumer_id", "power_usage"
        ),
        expected,
    )


def test_panel_csv_round_trips_and_rejects_mismatched_header(spark, tmp_path):
    rows = [
        (name, value)
        for name in ("007", "", " a ", '"', "a,b", "x\r\ny", "\\", "#", "지점")
        for value in (0.1 + 0.2, None)
    ]
    write_panel_csv(
        spark.createDataFrame(rows, "id string, y double"), str(tmp_path / "panel")
    )
    assert_same_rows(
        read_panel_csv(spark, str(tmp_path / "panel"), "id string, y double"),
        rows,
        tolerance=0,
    )
    with pytest.raises(Exception, match="header"):
        read_panel_csv(
            spark, str(tmp_path / "panel"), "name string, y double"
        ).collect()


def test_catalog_extraction_follows_html_parsing_rules(spark):
    single_entry = [("202401", "5")]
    cells_template = "<td><td>{}<td><td><td><td>{}"
    pages = [
        (
            f"<INPUT Value=7 ID=infSeq><input id=infSeq value=8><TABLE CLASS='x dataset01'>{ROW.upper()}",
            "7",
            single_entry,
        ),
        (
            f"<!-- <input id=infSeq value=1>{TABLE} --><script>'{TABLE}'</script>",
            None,
            [],
        ),
        (
            f"<table class=dataset01-top>{ROW}{ROW}</table>{TABLE}{TABLE}<input id=infSeq value='a&amp;b'>",
            "a&b",
            single_entry,
        ),
        (
            "<table class=dataset01>"
            + f"<tr>{cells_template.format('202401', '<a href=5>')}" * 2,
            None,
            single_entry * 2,
        ),
        (
            "<table class=dataset01>"
            + cells_template.format(
                "&#91;<b title='1>2'>20&#x32;4<!--9-->01</b>",
                "<a href='&#53;'><a href=6>",
            ),
            None,
            single_entry,
        ),
        (
            "<![odd]><table class=dataset01><tr><th>1"
            + cells_template.format("<table><tr><td>202401</table>", "<a href=5>"),
            None,
            single_entry,
        ),
        (
            "<table class=dataset01>"
            + cells_template.format("202401", "<a href=#></a><a href=6>")
            + ROW,
            None,
            single_entry,
        ),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, "u", START, page[0]) for page_id, page in enumerate(pages)],
        CATALOG_PAGES.schema,
    )
    expected = [
        (page_id, pos, feed, *entry, True)
        for page_id, (_, feed, entries) in enumerate(pages)
        for pos, entry in enumerate(entries, 1)
    ]
    assert_same_rows(extract_dataset_catalog(pages_df), expected)


def test_materialize_writes_to_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in name for name in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(3), "numbers")
