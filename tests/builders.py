"""Builders for small input tables. All data is synthetic, including the deliberately corrupt files."""

import datetime as dt
import io
import math
import random
import warnings
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from panelworks.functions.bands import RAW_COUNT_COLUMNS
from panelworks.functions.quantiles import QUANTILES
from panelworks.sources import tables as declared

NAN, INF = math.nan, math.inf
# Ranges starting here span a leap day and a daylight saving gap in the test session's time zone.
START = dt.datetime(2024, 2, 28)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
MONTH_COLUMNS = [
    f"m{year}_{month}" for year in range(2007, 2024) for month in range(1, 13)
]
COLUMNS = {
    table.name: table.columns
    for table in vars(declared).values()
    if isinstance(table, declared.Table)
}
COLUMNS["traffic_wide"] = {
    "station_id": "string",
    "route_name": "string",
    "section_name": "string",
    "lanes": "int",
    "address": "string",
} | dict.fromkeys(MONTH_COLUMNS, "double")

_AGES = (
    ["0세부터9세"]
    + [f"{age}세부터{age + 4}세" for age in range(10, 70, 5)]
    + ["70세이상"]
)
HEADER = ["기준일ID", "시간대구분", "행정동코드", "집계구코드", "총생활인구수"] + [
    f"{sex}{age}생활인구수" for sex in ("남자", "여자") for age in _AGES
]


def hour(offset):
    return START + dt.timedelta(hours=offset)


def write_file(path, table_name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows_by_table):
    """Write every input table as Parquet. Tables not passed as keyword arguments are written empty."""
    for name in COLUMNS:
        write_file(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def pop_row(block, offset, total, district="d1", late=0, **overrides):
    timestamp = hour(offset)
    bands = {
        name: None if (offset + index) % 9 == 0 else index + offset % 7 / 8
        for index, name in enumerate(RAW_COUNT_COLUMNS)
    }
    keys = {
        "ymd": f"{timestamp:%Y%m%d}",
        "hour_of_day": timestamp.hour,
        "adm_id": district,
        "census_id": block,
    }
    return (
        keys
        | bands
        | {"xpop_total": total, "received_at": hour(offset + 30 + late)}
        | overrides
    )


def daily_cycle_value(offset, level=100.0):
    return round(level * (1 + 0.4 * math.sin(offset * math.pi / 12)), 4)


def csv_line(
    date="20240130", hour="7", district="d1", block="007", total="10.5", bands=None
):
    return [
        date,
        hour,
        district,
        block,
        total,
        *(bands or [f"{index}.25" for index in range(28)]),
    ]


def csv_bytes(lines, encoding="euc_kr", header=HEADER, end="\n", quote=""):
    formatted_lines = (
        ",".join(quote + field + quote for field in fields) + end
        for fields in [header, *lines]
    )
    return "".join(formatted_lines).encode(encoding)


def zip_bytes(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_STORED
    ) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def listing_row(name, seq):
    return f"<tr><td>1</td><td>{name}</td><td>2</td><td>3</td><td>4</td><td><a href=\"get('{seq}')\">x</a></td></tr>"


def listing_page(feed, *entries):
    rows = "".join(listing_row(f"BLOCKS_{date}.zip", seq) for date, seq in entries)
    return f'<input id="infSeq" value="{feed}"><table class="dataset01">{rows}</table>'


def _pop_rows():
    all_offsets = range(13 * 24)
    offsets_by_block = {
        "007": all_offsets,
        "7": [offset for offset in all_offsets if offset // 24 not in (3, 4)],
        "Z ": [offset for offset in all_offsets if offset not in (23, 24, 100, 287)],
        "late": range(30, 13 * 24),
        "short": range(108),
        "shorter": range(107),
        "returns": [*range(24), *range(12 * 24, 13 * 24)],
        "한": range(96),
        "once": [50],
    }
    rows = [
        pop_row(block, offset, daily_cycle_value(offset, 3.0 * len(block) ** 3))
        for block, offsets in offsets_by_block.items()
        for offset in offsets
    ]
    rows += [pop_row("flat", offset, None, "d2") for offset in all_offsets]
    rows += [
        pop_row(
            "moves", offset, daily_cycle_value(offset), "d2" if offset < 200 else "d0"
        )
        for offset in all_offsets
    ]
    rows += [pop_row("007", 5, total, late=9) for total in (1.0, NAN, 1.5)] + [
        pop_row("007", 6, 0.0, late=9)
    ] * 3
    rows += [
        pop_row("007", 7, INF, late=1, xpop_m_0to9=-INF),
        pop_row("007", 8, 9999.0, "d9", late=-1),
    ]
    rows += [
        pop_row("tie", 9, 1.0, "b"),
        pop_row("tie", 9, 2.0, "a"),
        pop_row("tie", 1, 3.0, "0", late=20),
    ]
    invalid_dates = (
        None,
        "",
        "20230229",
        "2024-02-28",
        "2024022",
        "20240228\n",
        " 20240228",
        "２０２４０２２８",
        "00000101",
        "20241301",
    )
    rows += [pop_row("007", 1, 5.0, ymd=date) for date in invalid_dates]
    rows += [
        pop_row("007", 1, NAN, hour_of_day=value) for value in (None, -1, 24, 2**31 - 1)
    ]
    rows += [
        pop_row(block, -90, 5.0, district)
        for bad_id in (None, "", "*")
        for block, district in ((bad_id, "d1"), ("0", bad_id))
    ]
    random.Random(1).shuffle(rows)
    return rows


def _edge_case_lines():
    edge_case_values = [
        "*",
        "",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "NaN",
        "-7.9",
        "0",
        "1d",
        "３",
        "7.9",
        "1\r",
    ] * 2
    return [
        csv_line(),
        csv_line(),
        csv_line(hour="07", total="*", bands=edge_case_values[::-1]),
        csv_line(date="20240129", hour="23", district="d5", block="new"),
        csv_line(date="20240129", hour="23", district="d4", block="new"),
        csv_line(district="d2"),
        csv_line() + ["surplus"],
        csv_line() + ["", ""],
        csv_line()[:9],
        csv_line()[:3],
        [""],
        ['""'],
        csv_line(date="20240230"),
        csv_line(hour="24"),
        csv_line(hour="007"),
        csv_line(block="*"),
        csv_line(block="합계", date="20240310", hour="2"),
    ]


def _pop_files():
    valid_csv = csv_bytes([csv_line(block="7")])
    lines = _edge_case_lines()
    files = [
        ("local-202401/a.csv", 0, csv_bytes(lines)),
        ("local-202401/b.csv", 0, csv_bytes(lines, "utf-8-sig", end="\r\n", quote='"')),
        (
            "local-202401/c.csv",
            0,
            b"\n\r\n"
            + csv_bytes([line[::-1] for line in lines[:6]], "utf-8", HEADER[::-1])[:-1],
        ),
        (
            "local-202402/a.csv",
            0,
            csv_bytes([csv_line("20240201")], header=['?"기준일ID"', *HEADER[1:]]),
        ),
        ("no folder.csv.csv", 0, valid_csv),
        ("x/월=1/d.csv", 0, valid_csv),
        ("local-202402/again.csv", 5, valid_csv),
        ("local-202402/again.csv", 1, csv_bytes(lines)),
        ("local-202402/tied.csv", 1, valid_csv),
        ("local-202402/tied.csv", 1, valid_csv.decode("euc_kr").encode("utf-16")),
        ("local-202402/empty.csv", 0, b""),
        ("local-202402/header.csv", 0, csv_bytes([])),
        (
            "local-202402/lacks.csv",
            0,
            csv_bytes(lines, header=HEADER[:7] + HEADER[8:-2]),
        ),
        (
            "local-202402/twice.csv",
            0,
            csv_bytes(lines, header=[*HEADER[:-1], HEADER[0]]),
        ),
        ("local-202402/extra.csv", 0, csv_bytes(lines, header=[*HEADER, ""])),
        ("local-202402/upper.CSV", 0, valid_csv),
        (
            "local-202402/big.csv",
            0,
            csv_bytes(
                [csv_line(hour=str(i % 24), block=f"b{i // 24}") for i in range(2400)]
            ),
        ),
    ]
    return [
        (file_id, path, hour(offset), data)
        for file_id, (path, offset, data) in enumerate(files)
    ]


def _pop_archives():
    one_row_csv, two_row_csv, edge_case_csv = (
        csv_bytes(lines)
        for lines in ([csv_line()], [csv_line(total="20.9")] * 2, _edge_case_lines())
    )
    nested_zip = zip_bytes(
        ("a.csv", two_row_csv),
        ("sub/x.csv", one_row_csv),
        ("deep.zip", zip_bytes(("y.csv", one_row_csv))),
    )
    return [
        (
            "1",
            "01",
            zip_bytes(
                ("in.zip", nested_zip),
                ("a.csv", one_row_csv),
                ("b.csv", one_row_csv),
                ("b.csv", edge_case_csv),
                ("bad.csv", b"\xff\xfe"),
            ),
        ),
        ("1", "1", zip_bytes(("a.csv", one_row_csv))),
        ("1", "2", zip_bytes(("a.csv", one_row_csv))[:-9]),
        ("1", "3", zip_bytes(("a.csv", one_row_csv), ("in.zip", b"no archive"))),
        (
            "1",
            "4",
            zip_bytes(
                ("notes.txt", b"n"),
                ("sub/a.csv", one_row_csv),
                ("sub/in.zip", b"ignored"),
            ),
        ),
        ("1", "5", zip_bytes(("a.csv", csv_bytes([csv_line(hour="x")])))),
        (
            "1",
            "6",
            zip_bytes(("a.csv", one_row_csv), ("notes.txt", b"checksum")).replace(
                b"checksum", b"CHECKSUM"
            ),
        ),
        ("../x y", "01", zip_bytes(("일.csv", two_row_csv))),
        ("", "1", zip_bytes(("a.csv", one_row_csv))),
    ]


def _catalog_pages():
    entries = [("202301", "01"), ("202301", "1"), ("20230102", "1")] + [
        (f"20230{n}", str(n)) for n in range(2, 8)
    ]
    pages = [
        (2, listing_page("1", ("199901", "1"))),
        (2, listing_page("1", *entries, ("202399", "1"), ("202308", "1"))),
        (1, listing_page("1", ("199902", "1"))),
        (0, listing_page("../x y", ("202301", "01"))),
        (0, listing_page("", ("202301", "1"))),
        (0, listing_page("gone", ("202301", "1"))),
        (1, '<input id="infSeq" value="gone">'),
        (9, f'<table class="dataset01">{listing_row("202301", "1")}</table>'),
        (9, None),
    ]
    return [
        (page_id, "u", hour(offset), html)
        for page_id, (offset, html) in enumerate(pages)
    ]


def _issued_forecasts():
    rows = []
    runs = [("a", "007", origin) for origin in (2, 200, 210)] + [
        ("b", "7", 110),
        ("b", "late", 20),
        ("b", "Z ", 255),
    ]
    for model, block, origin in runs:
        for horizon in range(-1, 25):
            values = [
                daily_cycle_value(origin + horizon, 80.0) * (0.5 + level)
                for level in QUANTILES.values()
            ]
            values[horizon % 7] = (None, NAN, INF, 1.0, 500.0)[horizon % 5]
            rows += [(model, block, hour(origin), horizon, *values)] * (1 + horizon % 2)
    exact_forecasts = [("flat", "flat", hour(100), 1, *[2.0] * 7)]
    return (
        rows
        + exact_forecasts
        + [
            ("never", "nowhere", hour(9), 1, *[1.0] * 7),
            ("a", "007", hour(180.5), 1, *[1.0] * 7),
        ]
    )


def _meter_lines():
    def make_line(quarter_hour):
        usage = f"{daily_cycle_value(quarter_hour / 4, 18.0)}".replace(".", ",")
        fields = [
            usage,
            (
                "0"
                if not 40 <= quarter_hour < 1100 or 500 <= quarter_hour < 530
                else usage
            ),
            "0",
            "9",
            "2,5",
            usage if quarter_hour >= 4 * 124 else "",
            usage if quarter_hour > 1190 else "ERR",
            usage if quarter_hour < 4 * 108 else "0,0",
        ]
        return f'"{hour(quarter_hour / 4)}";' + ";".join(fields)

    files = {
        "main": [
            '"";"A";"b";zero;;stuck;"from124";newcomer;early',
            *(make_line(q) for q in range(1, 1200) if q // 4 != 60),
        ],
        "odd": [
            "time;A;A;cancels;B",
            f"{hour(3)};1,5;1.5;0,1;-2",
            f"{hour(3)};1,5;;0,2",
            f"{hour(3.5)};,5;5,;-0,3;1e1;7;7",
            f"{hour(5)};;;4",
            "",
            "sum;1;1;1",
            "2024-02-30 00:00:00;1",
            "2024-02-28 24:00:00;1",
            "2024-02-28 1:00:00;1",
            f"{hour(1)} ;1",
            f"{hour(305)}",
        ],
        "silent": [";unheard"],
    }
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [*rows, ("headless", 2, f"{hour(307)};5")]


def _traffic_rows():
    def make_row(
        station_id,
        months=range(204),
        value_fn=lambda i: 1000.0 + 3 * i + 90 * (i % 12),
        **overrides,
    ):
        return (
            {"station_id": station_id, "lanes": 2, "address": "길"}
            | {MONTH_COLUMNS[i]: value_fn(i) for i in months}
            | overrides
        )

    station_ids = [
        "007",
        "7",
        "",
        " padded ",
        'say "x", y',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#1",
        "null",
        "한글",
        None,
    ]
    return [make_row(station_id) for station_id in station_ids] + [
        make_row("flat", value_fn=lambda i: 0.1),
        make_row("jumps", value_fn=lambda i: 0.0, m2023_5=7.0),
        make_row("late", range(72, 204)),
        make_row("nan", m2020_2=NAN, m2021_1=INF),
        make_row("none", []),
        *[make_row("copy")] * 2,
        make_row("split", range(150)),
        make_row("split", range(150, 204)),
        make_row("shifted", range(151)),
        make_row("shifted", range(150, 203)),
    ]


def write_edge_case_tables(data_dir):
    """Write input tables in which nearly every row covers an edge case."""
    object_names = [
        "local-202308.parquet",
        "LOCAL-202301.parquet",
        "local-202302.parquet.tmp",
        "local-202303.parquet\n",
        "_SUCCESS",
    ]
    return write_tables(
        data_dir,
        pop_rows=_pop_rows(),
        pop_files=_pop_files(),
        pop_archives=_pop_archives(),
        catalog_pages=_catalog_pages(),
        stored_objects=[("1", name, 0, START) for name in object_names]
        + [("other", "local-202301.parquet", 1, START)],
        pop_info=[
            (5, "d1", "007"),
            (90, "old", "7"),
            (-3, "d2", "moves"),
            (11, "d1", "retired"),
        ],
        issued_forecasts=_issued_forecasts(),
        meter_lines=_meter_lines(),
        traffic_wide=_traffic_rows(),
    )
