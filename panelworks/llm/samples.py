"""Size-bounded sampling for model fitting and rule profiling."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from panelworks.llm.batches import to_utf8_bytes


@dataclass(frozen=True)
class SampleSize:
    """Sample limits: ``texts`` distinct texts or ``text_bytes`` bytes. The last text may overshoot the byte limit."""

    texts: int
    text_bytes: int


def _collect_smallest_hashes(hashed: DataFrame, count: int) -> list[Row]:
    """Collect the ``count`` smallest distinct hashes and their text lengths.

    Hashes are uniform, so only rows below a threshold need to be sorted. The threshold is raised if too few rows remain
    after deduplication.
    """
    range_width = 4 * count * 2**64 // max(hashed.count(), 1)
    while True:
        candidates = hashed.filter(
            col("draw") <= min(range_width, 2**64 - 1) - 2**63
        ).select("draw", F.length("text"))
        smallest = candidates.distinct().orderBy("draw").limit(count).collect()
        if len(smallest) == count or range_width >= 2**64:
            return smallest
        range_width *= 16


def sample_texts(
    df: DataFrame, text_column: str, size: SampleSize, seed: int = 0
) -> DataFrame:
    """Return the distinct texts with the smallest hashes, untruncated, in a ``text`` column.

    Nulls are treated as empty strings. The sample is independent of ids, row order and partitioning, and duplicates do
    not make a text more likely to be sampled. Selection uses only hashes and lengths; only selected texts are shuffled.
    """
    hashed = df.select(to_utf8_bytes(text_column).alias("text")).withColumn(
        "draw", xxhash64(lit(seed), "text")
    )
    smallest = _collect_smallest_hashes(hashed, size.texts)
    byte_offsets = accumulate((length for _, length in smallest), initial=0)
    selected_hashes = [
        text_hash
        for (text_hash, _), offset in zip(smallest, byte_offsets)
        if offset < size.text_bytes
    ]
    in_sample = col("draw") <= selected_hashes[-1] if selected_hashes else lit(False)
    return hashed.filter(in_sample).select(col("text").cast("string")).distinct()
