"""Quality rules as a short-circuit cascade: each rule is evaluated only on texts that passed all earlier rules.

Rules are profiled on a sample and ordered greedily by how many of the remaining texts they reject per second
(Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004). The order affects the filter's runtime, but
never which texts it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelworks.llm.batches import with_kernel_columns
from panelworks.llm.measures import TextStats
from panelworks.llm.samples import SampleSize, sample_texts


class Rule(NamedTuple):
    """A quality rule. ``rejects`` returns a boolean mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[TextStats], np.ndarray]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its CPU time per text and its rejection rate among texts that passed earlier rules."""

    rule: Rule
    seconds: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda stats: stats.n_words < 50),
    Rule(
        "repeated_phrases",
        lambda stats: 100 * stats.n_repeat_words > 50 * stats.n_words,
    ),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda stats: 100 * stats.n_symbols > 25 * stats.n_words),
    Rule("repeated_lines", lambda stats: 100 * stats.n_dup_lines > 40 * stats.n_lines),
    Rule(
        "odd_word_length",
        lambda stats: (stats.word_chars < 2 * stats.n_words)
        | (stats.word_chars > 15 * stats.n_words),
    ),
    Rule(
        "mostly_capitals", lambda stats: 100 * stats.n_capitals > 50 * stats.word_chars
    ),
    Rule("mostly_digits", lambda stats: 100 * stats.n_digits > 50 * stats.word_chars),
)
PROFILE_SAMPLE = SampleSize(texts=2_000, text_bytes=8 << 20)
# Lower bound on rule cost, for timings below the clock's resolution.
MIN_COST_SECONDS = 1e-12


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcome_counts: Mapping[tuple, int]
) -> list[CascadeStep]:
    """Order rules greedily by rejection rate divided by cost, in seconds per text.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to its number of sampled texts. Texts rejected by an
    earlier rule do not count towards later rates. Ties are broken by lower cost, then by input order.
    """
    pending, remaining, cascade = list(range(len(rules))), dict(outcome_counts), []
    while pending:
        num_remaining = max(sum(remaining.values()), 1)
        rejection_rates = {
            i: sum(n for rejected, n in remaining.items() if rejected[i])
            / num_remaining
            for i in pending
        }
        best = min(
            (-rejection_rates[i] / max(costs[i], MIN_COST_SECONDS), costs[i], i)
            for i in pending
        )[-1]
        cascade.append(CascadeStep(rules[best], costs[best], rejection_rates[best]))
        pending.remove(best)
        remaining = {
            rejected: n for rejected, n in remaining.items() if not rejected[best]
        }
    return cascade


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    text_column: str = "text",
    sample_size: SampleSize = PROFILE_SAMPLE,
) -> list[CascadeStep]:
    """Profile the rules over a sample on the executors, and order them. Empty input preserves the given order.

    The cascade splits each text into words once regardless of rule order, so that time is excluded from rule costs.
    """
    rejection_columns = [f"rejected_{i}" for i in range(len(rules))]
    timing_columns = [f"seconds_{i}" for i in range(len(rules))]

    def profile_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        results, stats = {}, TextStats(texts)
        all_rows_mask = np.ones_like(stats.n_words, bool)
        for rule, rejection_column, timing_column in zip(
            rules, rejection_columns, timing_columns
        ):
            start_time = time.thread_time()
            results[rejection_column] = rule.rejects(stats.subset(all_rows_mask))
            results[timing_column] = np.full(
                len(texts), (time.thread_time() - start_time) / len(texts)
            )
        return results

    output_schema = dict.fromkeys(rejection_columns, pa.bool_()) | dict.fromkeys(
        timing_columns, pa.float64()
    )
    profiled = with_kernel_columns(
        sample_texts(documents, text_column, sample_size),
        "text",
        lambda: profile_batch,
        output_schema,
    )
    aggregations = [
        count("*").alias("texts"),
        *(F.sum(name).alias(name) for name in timing_columns),
    ]
    groups = profiled.groupBy(*rejection_columns).agg(*aggregations).collect()
    outcome_counts = {tuple(group[: len(rules)]): group.texts for group in groups}
    num_sampled = max(sum(outcome_counts.values()), 1)
    return order_rules(
        rules,
        [sum(group[name] for group in groups) / num_sampled for name in timing_columns],
        outcome_counts,
    )


def find_first_rejection(stats: TextStats, rules: Sequence[Rule]) -> np.ndarray:
    """Return the index of the first rule that rejects each text, or -1 if none do. Later rules skip rejected texts."""
    rejected_by = np.full(len(stats), -1)
    remaining_indices = np.arange(len(stats))
    for rule_index, rule in enumerate(rules):
        rejected = rule.rejects(stats)
        rejected_by[remaining_indices[rejected]] = rule_index
        if rejected.all():
            break
        if rejected.any():
            remaining_indices = remaining_indices[~rejected]
            stats = stats.subset(~rejected)
    return rejected_by


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    text_column: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first failed rule) to every row without a shuffle.

    ``report`` lists ``TextStats`` counts to add as columns; these are also computed for rejected texts.

    Texts are never truncated. Nulls are treated as empty strings, which have zero counts and fail the standard rules
    as too short. Duplicate rows get the same result, empty input returns no rows, and existing columns with the same
    names as the output columns are replaced.
    """
    rules = [step.rule for step in cascade]

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        stats = TextStats(texts)
        report_columns = {name: getattr(stats, name) for name in report}
        rule_index = find_first_rejection(stats, rules)
        rule_names = pa.array([rule.name for rule in rules], pa.string())
        return report_columns | {
            "kept": rule_index < 0,
            "rejected_by": rule_names.take(pa.array(rule_index, mask=rule_index < 0)),
        }

    output_schema = dict.fromkeys(report, pa.int64()) | {
        "kept": pa.bool_(),
        "rejected_by": pa.string(),
    }
    return with_kernel_columns(
        documents, text_column, lambda: evaluate_batch, output_schema
    )
