"""Read Zstandard-compressed WARC archives into a DataFrame and write pages to them. Both run on the executors."""

from __future__ import annotations

import base64
import io
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    length,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from panelworks.folders import Folder, resolve_filesystem, materialize, write_table
from panelworks.llm.batches import column, to_utf8_bytes
from panelworks.llm.warc_format import build_record, read_archive, write_archive
from panelworks.operators.joins import fits_broadcast
from panelworks.operators.partitions import flat_map, materialize_summary

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
MAX_RECORD_BYTES = 512 << 20
BUFFER_BYTES = 1 << 20

_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_COLUMNS = {
    "offset": pa.int64(),
    "length": pa.int64(),
    "fields": pa.map_(pa.string(), pa.string()),
    "payload": pa.binary(),
    "problem": pa.string(),
}


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    stream: bool = True,
    largest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path``, returning one row per record.

    The columns are ``archive``, the frame's ``offset`` and ``length``, ``record_type``, ``record_id``, ``date``,
    ``target_uri``, ``refers_to``, all header ``fields`` keyed by lowercase name, ``payload`` and ``problem``.

    The job fails on an invalid checksum, header, length or digest, a record larger than ``largest_record`` bytes, or a
    truncated archive. With ``strict=False``, each error instead yields a row with only its location and ``problem``,
    and reading continues after a corrupt record. A folder with no archives gives an empty result.

    Tasks stream each file through Arrow, holding one record in memory at a time. For storage that only Spark can
    access, set ``stream=False``: Spark then loads each file in full, which limits file size to 2 GB.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = files.select(col("_metadata.file_path").alias("archive"), "content")

    def read_from_uri(uri: str) -> Iterator[tuple]:
        fs, file_path = resolve_filesystem(uri)
        with fs.open_input_stream(
            file_path, compression=None, buffer_size=BUFFER_BYTES
        ) as source:
            yield from read_archive(source, largest_record)

    def read_from_bytes(content: bytes) -> Iterator[tuple]:
        return read_archive(io.BytesIO(content), largest_record)

    reader, input_col = (
        (read_from_uri, "archive") if stream else (read_from_bytes, "content")
    )
    records = flat_map(files, reader, [input_col], ["archive"], _RECORD_COLUMNS)
    if strict:
        message = format_string("%s, byte %d: %s", "archive", "offset", "problem")
        records = records.filter(assert_true(col("problem").isNull(), message).isNull())
    header_cols = [
        col("fields")[field].alias(name) for name, field in _FIELD_COLUMNS.items()
    ]
    return records.select(
        "archive", "offset", "length", *header_cols, "fields", "payload", "problem"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response each revisit refers to; null for other records.

    It is also null if the response is missing from ``records``, which is scanned three times, so materialize it first.
    Only revisits and the selected columns are shuffled, and Spark splits partitions skewed by heavily duplicated pages.
    """
    records = records.drop("original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to"),
        struct(*map(column, columns)).alias("original"),
    )
    originals = materialize(responses.dropDuplicates(["refers_to"]), "originals")
    resolved = records.filter(is_revisit).join(originals, "refers_to", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page's ``record`` to the record and URL of the highest-id page with the same payload."""
    # SHA-1 collisions can be crafted, so duplicate payloads must also match on a second hash.
    digests = pages.filter(length("payload") >= min_bytes).withColumn(
        "check", xxhash64("payload")
    )
    digests = materialize(digests.drop("payload"), "digests")
    groups = digests.groupBy("digest", "check").agg(
        F.max(struct("page_id", "record", "url")).alias("original"),
        F.count("*").alias("pages"),
    )
    duplicates = digests.join(
        materialize(groups.filter("pages > 1"), "originals"), ["digest", "check"]
    )
    revisits = duplicates.filter("record != original.record")
    return revisits.selectExpr(
        "record", "original.record AS original", "original.url AS original_url"
    ).distinct()


def _build_page_record(page: dict, date: str) -> bytes:
    def format_record_id(record_hash: bytes) -> str:
        return f"<{uuid.UUID(bytes=record_hash, version=3).urn}>"

    def format_target_uri(url: str | None) -> str:
        return quote(url or DEFAULT_TARGET_URI, safe=string.punctuation)

    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": format_record_id(page["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    if not page["original"]:
        return build_record(
            fields, http_header % len(page["payload"]) + page["payload"]
        )
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = format_record_id(page["original"])
    fields["WARC-Refers-To-Target-URI"] = format_target_uri(page["original_url"])
    fields["WARC-Refers-To-Date"] = date
    return build_record(fields, http_header % len(page["payload"]))


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new ``folder``. Return each ``archive`` name and its number of ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id becomes
    the response and the others become revisits. Each task writes one archive to a temporary file and renames it when
    complete, so a retry overwrites it. The returned table is written last, as ``manifest``, and is the commit marker.

    Null HTML becomes an empty payload, and a null or empty URL becomes about:blank. A null id is omitted from its
    record and sorts lowest. Duplicate rows are each written with the same record id. Other columns are ignored, and
    empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(
            f"{folder} is not empty; archives are never overwritten, so name a new folder"
        )
    uri = target.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if (first := next(records, None)) is None:
            return
        fs, root = resolve_filesystem(uri)
        fs.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05}{SUFFIX}"
        temp_path = f"{root}/.{uuid.uuid4().hex}.part"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as sink:
            count = write_archive(sink, chain([first], records), level)
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"archive": [name], "records": [count]})

    page_id = column(id_col).cast("bigint").alias("page_id")
    hashed_pages = (
        pages.select(
            page_id,
            column(url_col).alias("url"),
            to_utf8_bytes(html_col).alias("payload"),
        )
        .withColumn("digest", unhex(sha1("payload")))
        .withColumn("record", unhex(md5(to_json(struct("page_id", "url", "digest")))))
    )
    revisits = materialize_summary(
        _find_revisits(hashed_pages, min_revisit_bytes), "revisits"
    )
    # Pages are shuffled only if the revisits table is too large to broadcast.
    joined = hashed_pages.join(
        revisits.hint("broadcast" if fits_broadcast(revisits) else "merge"),
        "record",
        "left",
    )
    return write_table(
        joined.mapInArrow(write_partition, "archive string, records long"),
        f"{target.path}/manifest",
    )
