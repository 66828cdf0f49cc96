"""Parse snapshots of the download pages into a catalog of each feed's published archives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, transform

from panelworks.functions.text import dataset_month, first_digits
from panelworks.operators.partitions import flat_map, spread

# Page selectors: the listing table's CSS class, the id of the input that identifies the feed, and the zero-based
# indices of the cells containing the file name and download link.
TABLE_CLASS = "dataset01"
FEED_INPUT = "infSeq"
NAME_CELL = 1
LINK_CELL = 5

_ROW_END_TAGS = ("tr", "thead", "tbody", "tfoot", "table")
_PAGE_COLUMNS = {
    "inf_seq": pa.string(),
    "rows": pa.list_(pa.struct({"name": pa.string(), "link": pa.string()})),
}


class _ListingParser(HTMLParser):
    """Collect the feed input values, and the text fragments and links of each cell in the first listing table."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.feeds: list[str | None] = []
        self.rows: list[list[tuple[list, list]]] | None = None
        self._open_tables = 0
        self._row = self._cell = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "input" and attributes.get("id") == FEED_INPUT:
            self.feeds.append(attributes.get("value"))
        elif tag == "a" and self._cell:
            self._cell[1].append(attributes.get("href"))
        elif tag == "table" and self._open_tables:
            self._open_tables += 1
        elif (
            tag == "table"
            and self.rows is None
            and TABLE_CLASS in attributes.get("class", "").split()
        ):
            self.rows, self._open_tables = [], 1
        elif self._open_tables == 1:
            # Row and cell end tags are optional: the next start tag of the same kind closes them implicitly.
            self._close(tag)
            if tag == "td":
                if self._row is None:
                    self._row = []
                    self.rows.append(self._row)
                self._cell = ([], [])
                self._row.append(self._cell)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tables == 1:
            self._close(tag)
        if tag == "table" and self._open_tables:
            self._open_tables -= 1

    def _close(self, tag: str) -> None:
        if tag in _ROW_END_TAGS:
            self._row = self._cell = None
        elif tag in ("td", "th"):
            self._cell = None

    def handle_data(self, data: str) -> None:
        if self._cell and not self.cdata_elem:
            self._cell[0].append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as HTML does. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def _parse_page(html: str | None) -> Iterator[tuple]:
    parser = _ListingParser()
    parser.feed(html or "")
    parser.close()
    link_rows = (
        row for row in parser.rows or [] if len(row) > LINK_CELL and row[LINK_CELL][1]
    )
    yield next(iter(parser.feeds), None), [
        ("".join(row[NAME_CELL][0]), row[LINK_CELL][1][0]) for row in link_rows
    ]


def _extract_page_entries(pages: DataFrame) -> DataFrame:
    """Extract each page's feed and ``entries``, keeping only rows with digits in both the name and the link."""
    parsed = flat_map(
        spread(pages, "page_id"),
        _parse_page,
        ["html"],
        ["page_id", "fetched_at"],
        _PAGE_COLUMNS,
    )
    extracted_digits = transform(
        "rows",
        lambda row: struct(
            first_digits(row["name"]).alias("date"),
            first_digits(row["link"]).alias("seq_no"),
        ),
    )
    entries_expr = "filter(rows, row -> row.date IS NOT NULL AND row.seq_no IS NOT NULL) AS entries"
    return parsed.withColumn("rows", extracted_digits).selectExpr(
        "page_id", "fetched_at", "inf_seq", entries_expr
    )


def _explode_entries(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "page_id", "inf_seq", "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "page_id",
        "place + 1 AS pos",
        "inf_seq",
        "entry.date",
        "entry.seq_no",
        "length(entry.date) = 6 AS is_monthly",
    )


def extract_dataset_catalog(pages: DataFrame) -> DataFrame:
    """Return one row per page entry: ``page_id``, ``pos``, ``inf_seq``, ``date``, ``seq_no`` and ``is_monthly``."""
    return _explode_entries(_extract_page_entries(pages))


def get_latest_catalog(pages: DataFrame) -> DataFrame:
    """Return the entries of each feed's most recently fetched page."""
    latest_expr = expr(
        "max_by(struct(page_id, entries), struct(fetched_at, page_id)) AS page"
    )
    latest_pages = (
        _extract_page_entries(pages)
        .filter("inf_seq IS NOT NULL")
        .groupBy("inf_seq")
        .agg(latest_expr)
    )
    return _explode_entries(latest_pages.select("inf_seq", "page.*"))


def filter_monthly_datasets(catalog: DataFrame) -> DataFrame:
    """Keep monthly entries and drop daily ones."""
    return catalog.filter("is_monthly")


def lookup_dataset(
    catalog: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Return the first entry's ``seq_no`` and the ``entries`` count per feed and ``month`` (all months by default)."""
    monthly = filter_monthly_datasets(catalog).withColumnRenamed("date", "month")
    if months is not None:
        monthly = monthly.filter(col("month").isin(list(months)))
    first_seq_no = expr("min_by(seq_no, pos) AS seq_no")
    return monthly.groupBy("inf_seq", "month", "page_id").agg(
        first_seq_no, expr("count(*) AS entries")
    )


def get_published_months(
    pages: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Return ``inf_seq``, ``month`` and ``seq_no`` for the months listed on each feed's latest page."""
    return lookup_dataset(get_latest_catalog(pages), months).select(
        "inf_seq", "month", "seq_no"
    )


def find_unprocessed(published: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Return published months missing from their feed's store. ``queue_pos`` ranks them per feed, oldest first."""
    month = dataset_month("object_name", ".parquet").alias("month")
    stored_months = stored_objects.select("inf_seq", month).filter("month != ''")
    unprocessed = published.join(stored_months, ["inf_seq", "month"], "left_anti")
    return unprocessed.selectExpr(
        "*", "row_number() OVER (PARTITION BY inf_seq ORDER BY month) AS queue_pos"
    )
