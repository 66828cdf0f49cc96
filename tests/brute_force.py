"""Row-by-row Python reference implementations of the file, archive and star load logic, to verify the Spark jobs."""

import datetime as dt
import html
import io
import math
import re
import zipfile

from panelworks.functions.bands import RAW_COUNT_COLUMNS
from panelworks.functions.text import HEADER_RULES
from tests.compare import read_table_rows

FIELDS = ["date", "hour", "adm_id", "census_id", *RAW_COUNT_COLUMNS]


def decode(data):
    for name, codec in (("EUC-KR", "euc_kr"), ("UTF-8", "utf-8")):
        try:
            return name, [
                line
                for line in re.split("\r?\n", data.decode(codec).removeprefix("\ufeff"))
                if line
            ]
        except UnicodeDecodeError:
            pass
    return None, []


def normalize_column_name(name):
    for old, new in HEADER_RULES:
        name = name.replace(old, new)
    return name


def _parse_field(name, text):
    if name == "hour":
        return int(text) if re.fullmatch("[0-9][0-9]?", text) else None
    if name.startswith("xpop"):
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    return None if text in ("", "*") else text


def parse_typed_rows(data):
    """Parse a file's data rows into tuples of ``FIELDS``, or return None if the file is unreadable."""
    header, *lines = decode(data)[1] or [""]
    columns = [normalize_column_name(raw_name) for raw_name in header.split(",")]
    if sorted(columns) != sorted(FIELDS):
        return None
    records = (dict(zip(columns, line.replace('"', "").split(","))) for line in lines)
    return [
        tuple(_parse_field(name, record.get(name, "")) for name in FIELDS)
        for record in records
    ]


def row_time(row):
    """Return the row's hourly timestamp, or None if the row is invalid."""
    date, hour, *ids = row[:4]
    if (
        not re.fullmatch("[0-9]{8}", date or "")
        or hour is None
        or {None, "", "*"} & set(ids)
    ):
        return None
    try:
        return dt.datetime(int(date[:4]), int(date[4:6]), int(date[6:]), hour)
    except ValueError:
        return None


def clean_rows(rows):
    """Yield each valid row as a tuple of time, district, block and 17 counts."""
    for row in filter(row_time, rows or []):
        total, *bands = (
            2.0 if count is None or not math.isfinite(count) else count
            for count in row[4:]
        )
        counts = [total]
        for age_bands in (bands[:14], bands[14:]):
            counts += [
                age_bands[0],
                *(age_bands[i] + age_bands[i + 1] for i in range(1, 13, 2)),
                age_bands[13],
            ]
        yield (row_time(row), *row[2:4], *(round(count, 4) for count in counts))


def to_integer_rows(rows):
    return [
        (row_time(row).date(), *row[1:4], *(int(count or 0) for count in row[4:]))
        for row in filter(row_time, rows or [])
    ]


def get_latest_files(folder):
    deliveries = sorted(
        read_table_rows(folder, "pop_files"),
        key=lambda file: (file["received_at"], file["delivery_id"]),
    )
    return list(
        {
            file["file_path"]: file
            for file in deliveries
            if file["file_path"].endswith(".csv")
        }.values()
    )


def clean_file_rows(folder):
    return [
        row
        for file in get_latest_files(folder)
        for row in clean_rows(parse_typed_rows(file["file_bytes"]))
    ]


def members(data):
    """Return an archive's CSV members keyed by name, or None if the archive is corrupt."""

    def extract_top_level_files(zip_bytes):
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        extracted = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
        return [(name, content) for name, content in extracted if "/" not in name]

    try:
        outer_files = extract_top_level_files(data)
        inner_files = [
            file
            for name, content in outer_files
            if name.endswith(".zip")
            for file in extract_top_level_files(content)
        ]
    except zipfile.BadZipFile:
        return None
    return {
        name: content
        for name, content in outer_files + inner_files
        if name.endswith(".csv")
    }


def _get_attribute(tag, name):
    match = re.search(rf"""\s{name}=(["'])(.*?)\1""", tag, re.I)
    return match and html.unescape(match[2])


def parse_page(text):
    """Parse a catalog page into its feed and (date, archive number) entries. Assumes all tags are closed."""
    text = re.sub("(?s)<!--.*?-->", "", text or "")
    feeds = [
        _get_attribute(tag, "value")
        for tag in re.findall("(?i)<input[^>]*>", text)
        if _get_attribute(tag, "id") == "infSeq"
    ]
    tables = re.findall("(?is)(<table[^>]*>)(.*?)</table>", text)
    listing = next(
        (
            body
            for tag, body in tables
            if "dataset01" in (_get_attribute(tag, "class") or "").split()
        ),
        "",
    )
    entries = []
    for row in re.findall("(?is)<tr.*?</tr>", listing):
        cells = re.findall("(?is)<td[^>]*>(.*?)</td>", row)
        if len(cells) > 5 and (link := re.search(r"(?i)<a\s[^>]*>", cells[5])):
            texts = (
                html.unescape(re.sub("<[^>]*>", "", cells[1])),
                _get_attribute(link[0], "href") or "",
            )
            date, number = (re.search("[0-9]+", part) for part in texts)
            entries += [(date[0], number[0])] if date and number else []
    return next(iter(feeds), None), entries


def get_published_entries(folder):
    """Map each (feed, month) to the feed's latest page ID and the archive numbers listed for that month."""
    pages = sorted(
        read_table_rows(folder, "catalog_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    latest_pages = {parse_page(page["html"])[0]: page for page in pages}
    months = {}
    for feed, page in latest_pages.items():
        for date, number in parse_page(page["html"])[1]:
            if feed is not None and len(date) == 6:
                months.setdefault((feed, date), (page["page_id"], []))[1].append(number)
    return months


def get_month_archives(folder):
    """Yield (feed, month, archive number, problem, members), where problem is set if the archive has no members."""
    archives = {
        (row["inf_seq"], row["seq_no"]): members(row["zip_bytes"])
        for row in read_table_rows(folder, "pop_archives")
    }
    for (feed, month), (_, (number, *_)) in get_published_entries(folder).items():
        files = archives.get((feed, number))
        if files is None:
            problem = "broken" if (feed, number) in archives else "missing"
        else:
            problem = None if files else "empty"
        yield feed, month, number, problem, files or {}


def assign_districts(folder, rows):
    """Map each block to its district in ``pop_info``, falling back to that of its earliest clean row by hour."""
    earliest_districts = {
        block: district for _, district, block, *_ in sorted(rows, reverse=True)
    }
    return earliest_districts | {
        row["census_id"]: row["adm_id"] for row in read_table_rows(folder, "pop_info")
    }
