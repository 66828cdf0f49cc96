"""Filter rows against a table of ids without shuffling the entire input.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) rules out most non-matching rows map-side. Only possible
matches go through the exact join, so the filter size affects shuffle volume but never the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, lit, pmod, xxhash64

from panelworks.folders import materialize
from panelworks.llm.arrays import matrix_to_lists

# This many ids per 64-bit word gives a false positive rate of about 0.5%.
IDS_PER_WORD = 4
BITS_PER_ID = 4
# Caps the filter at 32 MB, as it is collected and sent to every task. False positives increase beyond about 16M ids.
MOST_WORDS = 1 << 22


class IdFilter:
    """Bloom-filtered semi and anti joins against a materialized ``ids`` table, on the bigint join key ``key``."""

    def __init__(self, ids: DataFrame, key: str = "id") -> None:
        self._ids, self._key = ids.select(key), key
        n_words = min(ids.count() // IDS_PER_WORD + 1, MOST_WORDS)
        word_idx = pmod(xxhash64(key), lit(n_words)).cast("int")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, hash({key}, {salt}) & 63)"
                for salt in range(BITS_PER_ID)
            )
        )
        nonzero_words = (
            ids.groupBy(word_idx.alias("place"))
            .agg(bit_or(bitmask).alias("word"))
            .toArrow()
        )
        words = np.zeros((1, n_words), np.int64)
        words[0, nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        # Probe in SQL: a Python UDF ahead of the caller's own would double the Python workers on each executor.
        bloom_df = materialize(
            ids.sparkSession.createDataFrame(
                pa.table({"words": matrix_to_lists(words)})
            ),
            "filter",
        )
        self.may_match: Column = (
            get(bloom_df.scalar(), word_idx).bitwiseAND(bitmask) == bitmask
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.may_match).join(self._ids, self._key, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the unmatched rows (anti join), including those with a null id. ``rows`` is scanned twice."""
        false_positives_df = rows.filter(self.may_match).join(
            self._ids, self._key, "left_anti"
        )
        return rows.filter(~self.may_match).unionByName(false_positives_df)
