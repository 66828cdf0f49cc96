import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from panelworks.llm import id_filter, hyperminhash, minhash_dedup
from panelworks.llm.components import connected_components
from panelworks.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    mutate_text,
    prose,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(texts, shingle_size, min_pct):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER_CASE))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    sets = [get_shingles(text) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= min_pct * len(left | right)
    ]
    return [
        (i, len(sets[i]), root, i == root)
        for i, root in find_connected_components(range(len(sets)), edges).items()
    ]


def sketch_pairs(size, shared, trials):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (trials, 2, size), np.uint64
    )
    hashes[:, 1, :shared] = hashes[:, 0, :shared]
    sets = hyperminhash.ShingleSets(hashes.ravel(), np.full(2 * trials, size))
    return hyperminhash.sketch(sets).reshape(trials, 2, -1)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    smallest = 0b0001_1010101011 << 50 | 7
    larger = 0b01 << 62 | 7
    (registers,) = hyperminhash.sketch(
        hyperminhash.ShingleSets(np.array([smallest, larger], np.uint64), np.array([2]))
    )
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101011
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize(("size", "shared"), [(20, 18), (300, 200), (5000, 4500)])
def test_jaccard_estimate_is_unbiased(size, shared):
    pairs = sketch_pairs(size, shared, 300)
    estimates = [
        hyperminhash.estimate_jaccard(pair[0], size, pair[1:], np.array([size]))[0]
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(shared / (2 * size - shared), abs=0.006)


def test_observed_register_collisions_match_expected_collisions():
    pairs = sketch_pairs(1000, 0, 5000)
    mean_collisions = (
        ((pairs[:, 0] == pairs[:, 1]) & (pairs[:, 0] != hyperminhash.EMPTY))
        .sum(axis=1)
        .mean()
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(1000, np.array([1000]))[0], rel=0.2
    )


@pytest.mark.parametrize("size", [9, 45, 900])
def test_lsh_bands_match_at_threshold_but_not_for_disjoint_sets(size):
    width = hyperminhash.registers_per_band(0.8, 1e-4)
    for shared, expected in ((size * 8 // 9, 1), (0, 0)):
        keys = hyperminhash.band_keys(
            sketch_pairs(size, shared, 1000).reshape(2000, -1), width
        ).reshape(1000, 2, -1)
        assert (keys[:, 0] == keys[:, 1]).any(axis=1).mean() == pytest.approx(
            expected, abs=0.002
        )


def test_edge_cases_chains_and_borderline_pairs_match_brute_force(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 60, 6)]
    borderline = [
        " ".join(f"{prefix}{word}" for word in words[:n])
        for prefix, n in zip("aabb", (22, 19, 22, 18))
    ]
    long_text = prose(5, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "two one",
        *chain[::-1],
        *borderline,
        long_text,
        mutate_text(long_text, 300, 1),
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "0 AS id", "0 AS n_shingles", "0 AS component_id"
    )
    components_df = near_duplicate_components(
        docs_df, MinHashSettings(shingle_words=3, threshold=0.85)
    )
    assert_same_rows(components_df, brute_force_dedup(texts, 3, 85))


def test_groups_split_across_tasks_match_brute_force(spark):
    base = prose(1, 150)
    outliers = [mutate_text(base, 5, seed) for seed in range(30)]
    texts = (
        [base] * 100
        + [mutate_text(base, 1 + seed % 3, 100 + seed) for seed in range(90)]
        + outliers
    )
    texts += [
        mutate_text(outlier, 2, 200 + seed) for seed, outlier in enumerate(outliers)
    ]
    texts += [prose(seed) for seed in range(2, 40)]
    random.Random(1).shuffle(texts)
    components_df = near_duplicate_components(
        documents(spark, texts), MinHashSettings(part_shingles=12_000)
    )
    assert_same_rows(components_df, brute_force_dedup(texts, 5, 80))


def test_shared_boilerplate_does_not_trigger_all_pairs_tiling(spark, monkeypatch):
    assignment_counts = []
    original_link_tiles = minhash_dedup._link_tiles

    def spy_link_tiles(assignments_df, *args):
        assignment_counts.append(assignments_df.selectExpr("explode(tiles)").count())
        return original_link_tiles(assignments_df, *args)

    monkeypatch.setattr(minhash_dedup, "_link_tiles", spy_link_tiles)
    texts = [f"{prose(0, 160)} {prose(seed, 22)}" for seed in range(1, 301)]
    texts += [f"{text} more" for text in texts[:5]]
    components_df = near_duplicate_components(
        documents(spark, texts), MinHashSettings(part_shingles=12_500)
    )
    assert_same_rows(components_df, brute_force_dedup(texts, 5, 80))
    assert len(assignment_counts) == 2 and max(assignment_counts) <= 2 * len(texts)


def test_dedup_drops_repeated_ids_and_preserves_null_ids_and_columns(spark):
    text = prose(1)
    rows = [
        (None, text, "a"),
        (1, text, "b"),
        (1, text, "b"),
        (2, text, "c"),
        (2, text, "c"),
        (3, None, None),
    ]
    rows += [
        (None, text, "a"),
        (3, None, None),
        (4, "one text", "d"),
        (4, "another text", "e"),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string, id string")
    )
    assert_same_rows(
        deduped_df,
        [(None, text, "a")] * 2
        + [(1, text, "b"), (3, None, None), (4, "one text", "d")],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_connected_components_assigns_min_id_to_paths_stars_and_cycles(spark):
    ids = random.Random(2).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((ids[100], other) for other in ids[100:300]),
        *combinations(ids[300:306], 2),
    ]
    expected = [
        pair
        for pair in find_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize(
    ("most_words", "passing"), [(id_filter.MOST_WORDS, 1200), (1, 10_001)]
)
def test_id_filter_is_exact_even_when_saturated(
    spark, monkeypatch, most_words, passing
):
    monkeypatch.setattr(id_filter, "MOST_WORDS", most_words)
    membership_filter = id_filter.IdFilter(spark.range(0, 10_000, 10))
    df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS id")
    assert_same_rows(membership_filter.matching(df), df.filter("id % 10 = 0"))
    assert_same_rows(
        membership_filter.others(df), df.filter("id % 10 != 0 OR id IS NULL")
    )
    assert df.filter(membership_filter.may_match).count() <= passing
