"""Utilities for directories on the session's configured file system and for shared scratch storage."""

from __future__ import annotations

import logging
import re
import string
import tempfile
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 10
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """Hadoop FileSystem wrapper for listing a directory and managing small marker files. Spark handles table I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return (
            self._files.makeQualified(self._at(""))
            .toUri()
            .toASCIIString()
            .replace(":///", ":/", 1)
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def _paths(self, statuses) -> list[str]:
        """Convert Hadoop file statuses to paths, fetching them from the JVM in a single transfer."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined_paths.split("\0") if joined_paths else []

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entry names non-recursively. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._files.listStatus(self._at(name)))
        ]

    def subfolders_with(self, name: str) -> list[str]:
        """List the subdirectories that contain an entry matching ``name``."""
        return [
            path.split("/")[-2]
            for path in self._paths(self._files.globStatus(self._at(f"*/{name}")))
        ]

    def create(self, name: str, text: str = "") -> None:
        """Write a new file. Fails if the file exists."""
        stream = self._files.create(self._at(name), False)
        try:
            if text:
                stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def make_temporary(self, label: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = f"panelworks-{label}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for use in tasks. Supports local, HDFS, S3, GCS and Azure."""
    # Spark does not percent-encode non-ASCII characters in file URIs.
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    )


_scratch_roots: dict[tuple[str, str], str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch root in the shared checkpoint directory."""
    cache_key = (spark.sparkContext.applicationId, _get_checkpoint_dir(spark))
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = Folder(spark, cache_key[1]).make_temporary(
            "scratch"
        )
    return f"{_scratch_roots[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_run_folder(spark: SparkSession, work_dir: str | None, label: str) -> str:
    """Return the directory for a run's write-once outputs. Fails fast if ``work_dir`` is not empty."""
    if work_dir is None:
        return scratch_path(spark, label)
    if Folder(spark, work_dir).names():
        raise FileExistsError(
            f"{work_dir} is not empty; models and reports are never overwritten, so name a new folder"
        )
    return work_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path exists."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a report with ``write_table`` and log its path, row count and first rows."""
    report_df = write_table(rows, path)
    if logger.isEnabledFor(logging.INFO):
        preview_rows = [row.asDict() for row in report_df.head(LOGGED_REPORT_ROWS)]
        logger.info(
            "%s holds %d rows, beginning with %s", path, report_df.count(), preview_rows
        )
    return report_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, so the result is computed once and survives executor loss."""
    return write_table(rows, scratch_path(rows.sparkSession, label))
