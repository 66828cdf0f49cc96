"""Top-k inner product search within score ranges (windows), using zone maps to prune blocks.

A block's zone map holds the minimum and maximum of each dimension. Interval arithmetic turns it into bounds on a
query's inner product with any row of the block. All values are integers, so bounds and scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from panelworks.llm.arrays import concat_ranges

# Sentinel for an open-ended window; no score reaches this magnitude.
UNBOUNDED = 2**62
# Matrix multiplication is fast in float64, which represents every integer below this limit exactly.
MAX_EXACT_DOUBLE_INT = 2**53


class ZoneMaps(NamedTuple):
    """Per-block statistics: ``low`` and ``high`` per dimension, minimum id (``least_id``) and distinct ``labels``."""

    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray
    labels: Sequence[np.ndarray]


class VectorRows(NamedTuple):
    """A batch of vectors with their ids and labels, used for both block rows and queries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class ScoreWindows(NamedTuple):
    """Inclusive score ranges from ``low`` to ``high``, sorted by ``query``. Every query must have at least one."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Hits(NamedTuple):
    """Matching rows, sorted by window, then by descending score, then by id."""

    window: np.ndarray
    score: np.ndarray
    id: np.ndarray


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each query with each row."""
    max_abs_score = (
        queries.shape[1] * int(np.abs(queries).max()) * int(np.abs(rows).max())
    )
    dtype = np.float64 if max_abs_score < MAX_EXACT_DOUBLE_INT else np.int64
    return (queries.astype(dtype) @ rows.astype(dtype).T).astype(np.int64)


def score_bounds(queries: np.ndarray, zones: ZoneMaps) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper score bounds for each (query, block) pair."""
    signed_parts = np.hstack([queries.clip(min=0), queries.clip(max=0)])
    corners = np.hstack([zones.low, zones.high]), np.hstack([zones.high, zones.low])
    return inner_products(signed_parts, corners[0]), inner_products(
        signed_parts, corners[1]
    )


class _TopKAccumulator:
    """Track the top-k rows per window. Once a window is full, its ``low`` bound is raised to the k-th best score."""

    def __init__(self, windows: ScoreWindows, count: int) -> None:
        self.low = windows.low.copy()
        self.high = windows.high
        self._count = count
        self._last_id = np.full(len(self.low), np.iinfo(np.int64).max)
        self.hits = Hits(*np.zeros((3, 0), np.int64))

    def reached_by(
        self, window: np.ndarray | slice, score: np.ndarray, row_id: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that meet their window's lower bound, breaking ties by id."""
        return (score > self.low[window]) | (
            (score == self.low[window]) & (row_id <= self._last_id[window])
        )

    def offer(self, candidates: Hits) -> None:
        in_range = self.reached_by(*candidates) & (
            candidates.score <= self.high[candidates.window]
        )
        if not in_range.any():
            return
        window, score, row_id = (
            np.concatenate([old, new[in_range]])
            for old, new in zip(self.hits, candidates)
        )
        order = np.lexsort((row_id, -score, window))
        rank = concat_ranges(0, np.bincount(window))
        top_k = order[rank < self._count]
        kth = order[rank == self._count - 1]
        self.hits = Hits(window[top_k], score[top_k], row_id[top_k])
        self.low[window[kth]], self._last_id[window[kth]] = score[kth], row_id[kth]


def search_blocks(
    queries: VectorRows,
    windows: ScoreWindows,
    zones: ZoneMaps,
    read_block: Callable[[int], VectorRows],
    count: int,
    same_label: bool,
) -> Hits:
    """Return the top ``count`` rows per window, by descending score and then by id, excluding the query's own id.

    Rows must match the query's label if ``same_label`` is true, and differ from it otherwise. Blocks are scanned in
    descending order of estimated score, so that windows fill and their bounds tighten early. A block is read only if it
    could still improve some window, and is scored only against the queries that have such a window.
    """
    lower_bounds, upper_bounds = score_bounds(queries.vectors, zones)
    block_priority = ((lower_bounds + upper_bounds) // 2).mean(axis=0)
    top_k = _TopKAccumulator(windows, count)
    window_counts = np.bincount(windows.query)
    window_offsets = window_counts.cumsum() - window_counts
    for block in np.argsort(-block_priority, kind="stable"):
        has_label = np.isin(queries.labels, zones.labels[block])
        label_eligible = (
            has_label if same_label else ~has_label | (len(zones.labels[block]) > 1)
        )
        is_active = label_eligible[windows.query] & (
            lower_bounds[windows.query, block] <= top_k.high
        )
        is_active &= top_k.reached_by(
            slice(None), upper_bounds[windows.query, block], zones.least_id[block]
        )
        is_active &= top_k.low <= top_k.high
        thresholds = np.minimum.reduceat(
            np.where(is_active, top_k.low, UNBOUNDED), window_offsets
        )
        active_queries = np.flatnonzero(thresholds < UNBOUNDED)
        if not len(active_queries):
            continue
        rows = read_block(block)
        scores = inner_products(queries.vectors[active_queries], rows.vectors)
        active_idx, row = np.nonzero(scores >= thresholds[active_queries, None])
        query = active_queries[active_idx]
        is_match = ((rows.labels[row] == queries.labels[query]) == same_label) & (
            rows.ids[row] != queries.ids[query]
        )
        repeats = window_counts[query] * is_match
        score = scores[active_idx, row].repeat(repeats)
        row_id = rows.ids[row].repeat(repeats)
        top_k.offer(Hits(concat_ranges(window_offsets[query], repeats), score, row_id))
    return top_k.hits
