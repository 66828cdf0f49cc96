"""SparkSession helpers and recommended settings for these jobs. The library itself works with any session."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and Spark's generated code exceeds that at about 30 columns.
# This limit makes Spark split those methods, which more than doubles the speed of wide loads.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Arrow batches default to 64 MB and a Python worker buffers several. Rows containing whole files reach that limit.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

RECOMMENDED_SETTINGS = CODEGEN_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark rebuilds the plan description after each stage and retains 1,000 of them, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # One open writer per table or day of a load lets a task skip sorting its rows by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site costs about ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Allows generated classes to be reused across training rounds and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_BYTE_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("panelworks").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``64MB`` in bytes, or a negative value if it is disabled."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) << _BYTE_UNITS[unit]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to jobs run inside the ``with`` block, then restore the original values."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
