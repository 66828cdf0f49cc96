import math
import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelworks.llm import length_patterns
from panelworks.llm.length_patterns import (
    MIN_GAIN,
    best_fit_decreasing,
    fit_repeats,
    enumerate_exact_patterns,
    plan_patterns,
)
from panelworks.llm.packing import (
    assemble_sequences,
    interleave_index,
    pack_documents,
    pack_in_order,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_token_counts import whole_text_encoder

TOKENIZER = "byte_bpe_50k.json"


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        boundaries = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [piece.offset for piece in pieces] == boundaries[:-1] and boundaries[
            -1
        ] <= capacity
    assert [pieces[0].sequence_id for pieces in sequences] == list(
        range(len(sequences))
    )
    return len(sequences)


def test_enumerates_each_exact_pattern_once():
    histogram = np.array([0, 1, 1, 0, 1, 1, 1, 0, 1, 1, 1])
    lengths = np.flatnonzero(histogram).tolist()[::-1] + [0]
    expected = [
        list(pattern)
        for pattern in combinations_with_replacement(lengths, 3)
        if sum(pattern) == 10
    ]
    assert sorted(enumerate_exact_patterns(histogram).tolist()) == sorted(expected)


@pytest.mark.parametrize("seed", range(3))
def test_fit_repeats_satisfies_nnls_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 10_000, 64))
    patterns = enumerate_exact_patterns(histogram)
    selected, repeats = fit_repeats(patterns, histogram)
    residuals = np.linspace(0, 1, 65) * (
        histogram - np.bincount(selected.ravel(), np.repeat(repeats, 3), 65)
    )
    assert (repeats > 0).all() and len(selected) <= 64
    assert residuals[selected].sum(axis=1) == pytest.approx(0, abs=1e-4)
    assert residuals[patterns].sum(axis=1).max() < MIN_GAIN


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 5), st.integers(0, 10**11)), min_size=1, max_size=24
    )
)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_patterns(np.array([0, *counts]))
    slot_counts = Counter()
    for pattern, repeats in plan.items():
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            slot_counts[length] += repeats
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = np.bincount([51, 27, 26, 23, 23, 50], minlength=101) * 600
    assert (
        sum(plan_patterns(histogram).values())
        == 1200
        < sum(best_fit_decreasing(histogram).values())
    )


def test_long_sequences_are_packed_using_exact_lengths(monkeypatch):
    assert plan_patterns(np.bincount([1025, 1023], minlength=2049) * 1000) == {
        (1025, 1023): 1000
    }
    monkeypatch.setattr(length_patterns, "MOST_FITTED_LENGTHS", 3)
    assert sum(plan_patterns(np.array([0, *[10] * 99, 0])).values()) == 495


def test_pack_in_order_is_efficient_and_preserves_window_order(spark):
    rng = random.Random(6)
    rows = [(serial, rng.randint(1, 100), -serial) for serial in range(3000)]
    pieces_df = spark.createDataFrame(rows, "serial bigint, length bigint, slot int")
    packed = (
        pack_in_order(pieces_df, 100, ["slot"], 1000)
        .join(pieces_df, "serial")
        .orderBy("slot")
        .collect()
    )
    assert (
        len(packed) == 3000
        and validate_and_count_sequences(packed, 100)
        < 1.03 * sum(row[1] for row in rows) / 100
    )
    windows = [
        [row.sequence_id for row in packed[start : start + 1000]]
        for start in (0, 1000, 2000)
    ]
    assert max(windows[0]) < min(windows[1]) and max(windows[1]) < min(windows[2])
    assert np.corrcoef(windows[0], range(1000))[0, 1] > 0.6


def test_document_tokens_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "a" + " a" * 62,
        "a" + " a" * 63,
        "a" + " a" * 126,
        prose(1, 5_000),
        prose(2),
        prose(2),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), TOKENIZER, 64, end_id=2), 64
    )
    pieces = sorted(packed_df.collect())
    validate_and_count_sequences(pieces, 64)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for doc_id, text in enumerate(texts):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        token_ids = [
            id_
            for piece in doc_pieces
            for id_ in sequences[piece.sequence_id][piece.offset :][: piece.length]
        ]
        assert token_ids == whole_text_encoder(TOKENIZER)(text or "") + [2]
        assert [piece.start for piece in doc_pieces] == list(
            accumulate((piece.length for piece in doc_pieces[:-1]), initial=0)
        )
        assert all(piece.length == 64 for piece in doc_pieces[1:])


@pytest.mark.parametrize("capacity", [100, 2500])
def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark, capacity):
    rng = random.Random(5)
    lengths = [capacity // 4] * 400 + [
        rng.randint(1, 50) * capacity // 50 - 1 for _ in range(800)
    ]
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id int, length int"
    ).selectExpr("*", "0 AS piece")
    packed = pack_pieces(pieces_df, capacity).collect()
    assert len(packed) == len(lengths)
    assert validate_and_count_sequences(packed, capacity) <= 1.03 * math.ceil(
        sum(lengths) / capacity
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(3), capacity), packed)


def test_source_mix_is_uniform_across_sequence_ranges(spark):
    rows = [(100, "books")] * 300 + [(50, "news")] * 1000 + [(25, "chat")] * 800
    pieces_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id int, length int, source string",
    )
    token_counts = Counter()
    for row in pack_pieces(pieces_df, 100, keys=["doc_id"]).collect():
        token_counts[row.sequence_id // 100, row.source] += row.length
    for source, share in {"books": 0.3, "news": 0.5, "chat": 0.2}.items():
        assert [
            token_counts[decile, source] / 10_000 for decile in range(10)
        ] == pytest.approx([share] * 10, abs=0.03)


@pytest.mark.parametrize("total", [1, 2, 12, 10**15])
def test_interleave_index_is_a_permutation(spark, total):
    tail_df = spark.range(max(total - 12, 0), total).select(
        interleave_index(col("id"), total)
    )
    indices = {index for (index,) in tail_df.collect()}
    assert len(indices) == min(total, 12) and all(
        0 <= index < total for index in indices
    )


def test_pack_pieces_handles_edge_cases_and_column_name_collisions(spark):
    rows = (
        [(1, 0, 4, "a", "b")] * 3
        + [(None, None, 8, None, None)]
        + [(2, 0, n, "a", "b") for n in (None, 0, 9)]
    )
    pieces_df = spark.createDataFrame(
        rows, "doc_id int, piece int, length int, rank string, Offset string"
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    actual = packed_df.collect()
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in rows])
    assert all((row.sequence_id is None) == (row.doc_id == 2) for row in actual)
    assert (
        validate_and_count_sequences([row for row in actual if row.doc_id != 2], 8) == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), TOKENIZER, 64, 2), 64
        ).collect()
        == []
    )
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), TOKENIZER, 64, 2)
        ).collect()
        == []
    )
