"""Audit how many documents each filter in a chain removes, for every permutation of the chain.

Documents are aggregated once by the set of filters they fail. For each corpus subset (``part``), the counts form a
contingency tensor with one axis of length two per filter. Every per-step metric is then a tensor contraction, with a
selector on each axis for passing, failing or all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    unhex,
    when,
)

from panelworks.folders import materialize
from panelworks.functions.sql import quoted
from panelworks.llm.arrays import owners_of
from panelworks.llm.batches import column, to_utf8_bytes, with_kernel_columns
from panelworks.llm.measures import TextStats

# Selector vectors for one tensor axis, where index 0 counts the passing documents.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
# The report has one row per step per permutation, so seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7
REPORT_ROWS_PER_BATCH = 65_536
# Characters that indicate residual markup or spam.
MARKUP = b"#$%&*|"

# Default filter chain: SQL predicates on the ``compute_text_stats`` columns that are true when a document fails.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_markup > 0",
    "E": "is_copy",
}
_COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_markup",
)


def _count(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    stats = TextStats(texts)
    n_markup = stats.words.count_bytes(
        np.logical_or.reduce([stats.words.data == byte for byte in MARKUP])
    )
    n_code_points = pc.utf8_length(texts.view(pa.large_string()))
    return dict(
        zip(
            _COUNT_COLUMNS,
            (
                stats.n_words,
                stats.n_distinct_words,
                stats.n_capitals,
                n_code_points,
                n_markup,
            ),
        )
    )


def compute_text_stats(
    documents: DataFrame,
    part: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute the per-document statistics used by ``STANDARD_FILTERS`` in a single pass over the full texts.

    Returns ``doc_id``, ``part``, ``n_words``, ``n_distinct_words``, ``n_capitals``, ``n_code_points``, ``n_markup`` and
    ``is_copy``, which flags exact duplicates of a document with a smaller id anywhere in the table. The text column is
    never shuffled, and duplicates of a text are never gathered into a single task.

    Null text is treated as an empty string. Rows with a null id are excluded from duplicate detection. Duplicate rows
    get identical statistics, other columns are ignored, and empty input produces empty output.
    """
    docs_df = documents.select(
        column(id_column).alias("doc_id"),
        column(part).alias("part"),
        column(text).alias("text"),
    )
    docs_df = docs_df.withColumn("digest", unhex(sha2(to_utf8_bytes("text"), 256)))
    counts_df = with_kernel_columns(
        docs_df, "text", lambda: _count, dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    )
    stats_df = materialize(counts_df.drop("text"), "facts")
    originals_df = stats_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    flagged_df = stats_df.join(originals_df, ["doc_id", "digest"], "left")
    return flagged_df.selectExpr(
        "doc_id",
        "part",
        *_COUNT_COLUMNS,
        "doc_id IS NOT NULL AND is_original IS NULL AS is_copy",
    )


def contract_tensors(tensors: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sum the counts selected by each row of ``selectors``, which holds one selector per trailing tensor axis."""
    axes = ascii_uppercase[: selectors.shape[1]]
    subscripts = f"...{axes},{','.join(f's{axis}' for axis in axes)}->...s"
    return np.einsum(
        subscripts, tensors, *selectors.swapaxes(0, 1), optimize=("greedy", 2**24)
    )


def step_counts(tensors: np.ndarray, orders: np.ndarray) -> list[np.ndarray]:
    """Compute the report metrics, each indexed by part and step, with the steps of all ``orders`` concatenated.

    The axes of ``tensors`` are part, population and then one per filter. Population 0 is all documents; each additional
    population adds a metric counting how many of its documents a step removes.
    """
    n_filters = orders.shape[1]
    # Position of each filter relative to the current step, indexed by (step, filter). Positive means it runs later.
    step_offsets = (
        orders.argsort(axis=1)[:, None] - np.arange(n_filters)[:, None]
    ).reshape(-1, n_filters)

    def build_selectors(before: tuple, current: tuple, after: tuple) -> np.ndarray:
        return np.array([before, current, after])[np.sign(step_offsets) + 1]

    all_docs = tensors[:, 0]
    is_current = step_offsets == 0
    removed, *losses = contract_tensors(
        tensors, build_selectors(PASS, FAIL, ALL)
    ).swapaxes(0, 1)
    kept = contract_tensors(all_docs, build_selectors(PASS, PASS, ALL))
    redundant = contract_tensors(all_docs, build_selectors(ALL, FAIL, ALL)) - removed
    unique_fails = contract_tensors(all_docs, build_selectors(PASS, FAIL, PASS))
    return [
        kept,
        removed,
        redundant,
        unique_fails,
        *losses,
        removed @ is_current @ is_current.T,
    ]


def contingency_table(
    rows: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    flags: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``part`` and ``cell`` into ``counts``: the total row count, then the count for each flag.

    ``cell`` is a bitmask of the failed filters, with the first filter in the most significant bit.
    """
    cell = sum(
        when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(reversed(fail_conditions))
    )
    counts = array(count("*"), *(count_if(flag) for flag in flags))
    group_keys = coalesce(part.cast("string"), lit("")).alias("part"), cell.alias(
        "cell"
    )
    return rows.groupBy(*group_keys).agg(counts.alias("counts"))


def audit_filters(
    rows: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Report per-step metrics for every permutation of the filters, grouped by ``part``. ``rows`` is scanned once.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it. The output has one row per
    ``part``, ``filter_order`` and ``step`` (1-based), including zero counts. ``filter_order`` is the filter names
    joined with ``>``, or with no separator if all are single characters. The metrics are:

    - ``kept``: rows remaining after this step;
    - ``removed``: rows removed by this step;
    - ``redundant``: rows that fail this step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``losses``: rows removed by this step that satisfy its condition;
    - ``shapley``: this filter's ``removed``, summed over all permutations. Divide by the number of permutations to get
      the filter's Shapley value, its average marginal contribution to the rows removed by the chain.

    Null conditions are treated as false and a null part as an empty string. Duplicate rows are all counted, and empty
    input produces empty output. Only the given expressions are evaluated, so column names cannot collide. Partial
    aggregation limits each task's shuffle output to one row per part and cell, regardless of part size.
    """
    names = list(fail_conditions)
    losses = dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(
            f"all orders can be listed for 1 to {MAX_FILTERS} filters, not for {len(names)}"
        )
    metric_names = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    n_populations = 1 + len(losses)
    separator = "" if all(len(name) == 1 for name in names) else ">"

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = np.array(list(permutations(range(len(names)))))
        order_labels = pa.array(
            [separator.join(names[idx] for idx in order) for order in orders]
        )
        chunk_size = max(REPORT_ROWS_PER_BATCH // orders.size, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            cell, counts = chunk["cells"].flatten().flatten()
            tensors = np.zeros((len(chunk), n_populations, 2 ** len(names)), np.int64)
            part_idx = owners_of(chunk["cells"].value_lengths().to_numpy())
            tensors[part_idx, :, cell.to_numpy()] = (
                counts.flatten().to_numpy().reshape(-1, n_populations)
            )
            metrics = step_counts(
                tensors.reshape(len(chunk), n_populations, *[2] * len(names)), orders
            )
            part_idx, order, step = np.indices(
                (len(chunk), *orders.shape), np.int32
            ).reshape(3, -1)
            keys = {
                "part": chunk["part"].take(part_idx),
                "filter_order": order_labels.take(order),
                "step": step + 1,
            }
            yield pa.record_batch(
                keys
                | {name: values.ravel() for name, values in zip(metric_names, metrics)}
            )

    contingency_df = contingency_table(
        rows, list(fail_conditions.values()), part, list(losses.values())
    )
    cells_by_part_df = contingency_df.groupBy("part").agg(
        expr("collect_list(struct(cell, counts)) AS cells")
    )
    metrics_ddl = ", ".join(f"{quoted(name)} bigint" for name in metric_names)
    return cells_by_part_df.mapInArrow(
        build_report, f"part string, filter_order string, step int, {metrics_ddl}"
    )


def audit_standard_filters(
    documents: DataFrame, labels: DataFrame, part: str = "lang"
) -> DataFrame:
    """Run ``audit_filters`` on ``STANDARD_FILTERS``, adding ``good_lost`` and ``toxic_lost`` counts for each step.

    A document is good if any of its rows in ``labels`` has ``quality`` 1, and toxic if any has ``toxic`` 1. Null,
    duplicate and unmatched labels have no effect. See ``compute_text_stats`` for how documents are handled.
    """
    flags_df = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    stats_df = compute_text_stats(documents, part).join(flags_df, "doc_id", "left")
    fail_conditions = {
        name: expr(condition) for name, condition in STANDARD_FILTERS.items()
    }
    return audit_filters(
        stats_df,
        fail_conditions,
        col("part"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )
