import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from panelworks.llm import filter_audit
from panelworks.llm.filter_audit import (
    audit_filters,
    audit_standard_filters,
    compute_text_stats,
)
from panelworks.llm.queries import LABELS
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose
from tests.test_scale import get_partition_sizes


def replay_filter_orders(rows, filter_names, separator=""):
    """Apply the filters sequentially in every order. Each input row is ``(group, failed_filters, *label_flags)``."""
    for group in {row[0] for row in rows}:
        group_rows, steps, shapley = (
            [row for row in rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[1]], [
                    row for row in remaining if name not in row[1]
                ]
                failure_sets = [row[1] for row in group_rows if name in row[1]]
                removed_by_label = [
                    sum(row[index] for row in removed)
                    for index in range(2, len(group_rows[0]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                steps.append((name, (group, separator.join(order), step, *counts)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


def standard_failures(text, is_duplicate):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_uppercase = len(re.findall("[A-Z]", text))
    failed = (
        len(words) < 200,
        2 * len(set(words)) < len(words),
        100 * n_uppercase > 3 * len(text),
    )
    return {
        name
        for name, fails in zip(
            "ABCDE", (*failed, re.search("[#$%&*|]", text), is_duplicate)
        )
        if fails
    }


def test_audit_matches_sequential_filtering_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "REPORT_ROWS_PER_BATCH", 40)
    rng = random.Random(0)
    filter_names = ["short", "kept", "part"]
    rows = [
        (rng.choice([None, "", *"abcdefg"]), *rng.choices([True, False, None], k=4))
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        rows, "cell string, short boolean, kept boolean, part boolean, counts boolean"
    )
    actual_df = audit_filters(
        df,
        {name: col(name) for name in filter_names},
        col("cell"),
        {"lost": col("counts")},
    )
    filter_results = [
        (
            group or "",
            {n for n, fails in zip(filter_names, flags) if fails},
            bool(label),
        )
        for group, *flags, label in rows
    ]
    assert_same_rows(actual_df, replay_filter_orders(filter_results, filter_names, ">"))


def test_standard_filters_handle_edge_case_texts_duplicates_and_labels(spark):
    unique_words = [f"w{index}" for index in range(200)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        " ".join(unique_words * 2),
        " ".join(unique_words * 2 + ["w0"]),
    ]
    boundary_texts += [
        "AAA" + "é" * 97,
        "AAA" + "é" * 96,
        "<b>",
        prose(1, 200_000) + " |",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *map(junk, range(4)),
        prose(2, 300),
        prose(2, 300),
        *EDGE_CASE_TEXTS[:4],
    ]
    rows = [
        (doc_id, text, ("en", None, "")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], rows[-1], (None, "one", "fr")]
    labels = [
        (doc_id, doc_id % 2, (1, 0, None)[doc_id % 3])
        for doc_id in (*range(20), 3, 999)
    ] + [(None, 1, 1)]
    filter_results = []
    for doc_id, text, lang in rows:
        is_duplicate = doc_id is not None and (text or "") in [
            other or "" for other in texts[:doc_id]
        ]
        label_flags = (
            doc_id is not None
            and any(row[0] == doc_id and row[index] == 1 for row in labels)
            for index in (1, 2)
        )
        filter_results.append(
            (lang or "", standard_failures(text or "", is_duplicate), *label_flags)
        )
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    name_collision_df = docs_df.selectExpr(
        "*",
        *(f"7 AS {name}" for name in ("part", "digest", "n_words", "good", "is_copy")),
    )
    actual_df = audit_standard_filters(
        name_collision_df, spark.createDataFrame(labels, LABELS.schema)
    )
    assert_same_rows(actual_df, replay_filter_orders(filter_results, "ABCDE"))


def test_duplicate_texts_do_not_cause_partition_skew(spark, settings, many_partitions):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    stats_df = compute_text_stats(
        spark.range(4000).selectExpr("id AS doc_id", "'same' AS text", "'en' AS lang")
    )
    assert stats_df.filter("NOT is_copy").select("doc_id").collect() == [(0,)]
    assert max(get_partition_sizes(stats_df.filter("is_copy"))) < 1000


def test_returns_no_rows_for_empty_input_and_rejects_too_many_filters(spark):
    assert (
        audit_standard_filters(documents(spark, []), LABELS.empty(spark)).collect()
        == []
    )
    with pytest.raises(ValueError, match="not for 8"):
        audit_filters(spark.range(1), dict.fromkeys("abcdefgh", lit(True)), lit(""))
