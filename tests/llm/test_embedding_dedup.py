import math

import numpy as np
import pytest

from panelworks.llm import embedding_dedup
from panelworks.llm.binary_codes import (
    Quantizer,
    squared_error_norms,
    estimate_products,
    standard_errors,
)
from panelworks.llm.direction_buckets import plan_buckets
from panelworks.llm.embedding_dedup import EmbeddingSettings, embedding_components
from tests.compare import assert_same_rows
from tests.llm.corpus import find_connected_components

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_id, n == component_id)
        for n, component_id in components.items()
    ]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def make_anisotropic_vectors(directions, cosine):
    """Return unit vectors with a shared component, so unrelated pairs have a similarity of about ``cosine``."""
    return np.column_stack(
        [
            np.full(len(directions), math.sqrt(cosine)),
            math.sqrt(1 - cosine) * directions,
        ]
    )


def make_anisotropic_pairs(n_pairs, dimension, baseline_cosine, cosine, rng):
    """Return two matrices of anisotropic vectors whose corresponding rows have similarity ``cosine``."""
    directions = unit(rng.standard_normal((n_pairs, dimension - 1)))
    paired_directions = make_vectors_at_cosine(
        directions, (cosine - baseline_cosine) / (1 - baseline_cosine), rng
    )
    return make_anisotropic_vectors(
        directions, baseline_cosine
    ), make_anisotropic_vectors(paired_directions, baseline_cosine)


@pytest.fixture
def placements(monkeypatch):
    """Record ``map_tiles`` input row counts for each run: candidate screening first, then exact cosine verification."""
    counts, map_tiles = [], embedding_dedup.map_tiles

    def map_tiles_spy(df, *args):
        counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    return counts


@pytest.mark.parametrize(("dimension", "cosine"), [(16, 0.9), (64, 0.9), (64, 0.2)])
def test_estimates_are_unbiased_and_match_predicted_standard_error(dimension, cosine):
    base_vector = np.eye(dimension)[:1]
    pair = np.vstack(
        [
            base_vector,
            make_vectors_at_cosine(base_vector, cosine, np.random.default_rng(0)),
        ]
    )
    z_scores = []
    for seed in range(400):
        quantizer = Quantizer(dimension, seed)
        left, right = np.split(quantizer.decode(*quantizer.encode(pair)), 2)
        std_error = standard_errors(
            squared_error_norms(left), squared_error_norms(right), dimension, cosine
        )
        z_scores.append((estimate_products(left, right) - cosine) / std_error)
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15) and np.std(
        z_scores
    ) == pytest.approx(1, abs=0.15)


def test_error_bound_prunes_unrelated_pairs_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(1)
    quantizer = Quantizer(64, 0)
    vectors = unit(rng.standard_normal((1000, 64)))
    left, right = (
        quantizer.decode(*quantizer.encode(side))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    )
    margin = EmbeddingSettings().standard_errors * standard_errors(
        squared_error_norms(left), squared_error_norms(right), 64, 0.9
    )
    candidate_mask = estimate_products(left, right) + margin >= 0.9
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1010


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    vectors = unit(rng.standard_normal((1500, 64)))
    cosines = np.where(np.arange(1500) < 1000, 0.900001, 0.899999)[:, None]
    actual = embedding_components(
        table(
            spark,
            np.vstack([vectors, 3 * make_vectors_at_cosine(vectors, cosines, rng)]),
        )
    ).collect()
    linked_pair_ids = {row.vec_id % 1500 for row in actual if row.n_links}
    assert max(linked_pair_ids) < 1000 and len(linked_pair_ids) >= 990


def test_clusters_spanning_multiple_tasks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = unit(rng.standard_normal((150, 32)))
    chain = [centres[2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.92, rng))
    near_duplicates = make_vectors_at_cosine(
        np.tile(centres[0], (150, 1)), rng.uniform(0.92, 1, (150, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [centres, np.tile(near_duplicates[0], (150, 1)), near_duplicates, chain]
        )
    )
    actual_df = embedding_components(
        table(spark, vectors), EmbeddingSettings(miss=1e-7, tile_rows=25)
    )
    assert_same_rows(actual_df, brute_force_dedup(vectors))


def test_dense_cluster_matches_brute_force_without_tiling_all_pairs(spark, placements):
    rng = np.random.default_rng(4)
    settings = EmbeddingSettings(miss=1e-7, tile_rows=50)
    base_vectors = unit(rng.standard_normal((200, 32)))
    cosines = np.concatenate([np.full(1500, 0.995), rng.uniform(0.88, 0.98, 12)])[
        :, None
    ]
    near_duplicates = make_vectors_at_cosine(
        np.tile(base_vectors[0], (len(cosines), 1)), cosines, rng
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, near_duplicates[:20]])
    )
    assert_same_rows(
        embedding_components(table(spark, vectors), settings),
        brute_force_dedup(vectors),
    )
    assert placements[0] < 51 * len(vectors)


@pytest.mark.parametrize(
    ("dimension", "typical"), [(8, 0), (64, 0), (64, 0.5), (64, 0.7), (256, 0.7)]
)
def test_lsh_plan_has_high_recall_at_threshold_and_small_buckets(dimension, typical):
    left, right = make_anisotropic_pairs(
        20_000, dimension, typical, 0.9, np.random.default_rng(5)
    )
    plan = plan_buckets(left[:1000], len(left), 0.9, 0.01, 256)
    directions = [plan.residuals(side)[0] for side in (left, right)]
    buckets = np.array(
        [
            [plan.buckets(side, table_index) for side in directions]
            for table_index in range(plan.tables)
        ]
    )
    assert (buckets[:, 0] == buckets[:, 1]).any(axis=0).mean() > 0.98
    assert (
        np.mean(
            [np.bincount(bucket_ids)[bucket_ids].mean() for bucket_ids in buckets[:, 0]]
        )
        < 2 * 256
    )
    assert [plan.buckets(row[None], 0)[0] for row in directions[0][:200]] == buckets[
        0, 0, :200
    ].tolist()


def test_anisotropic_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.vstack(
        make_anisotropic_pairs(700, 64, 0.7, rng.uniform(0.89, 0.92, (700, 1)), rng)
    )
    vectors[:, 0] *= rng.uniform(0.8, 1.2, len(vectors))
    vectors = np.vstack([vectors, np.eye(64)[:1], -vectors[:3], -vectors[700:703]])
    actual_df = embedding_components(
        table(spark, vectors), EmbeddingSettings(miss=1e-7, bucket_rows=64)
    )
    assert_same_rows(actual_df, brute_force_dedup(vectors))


def test_anisotropic_vectors_have_high_recall_at_subquadratic_cost(spark, placements):
    for size in (2000, 8000):
        left, right = make_anisotropic_pairs(
            2 * size, 64, 0.7, 0.900001, np.random.default_rng(7)
        )
        actual_df = embedding_components(
            table(spark, np.vstack([left[:-1000], right[:1000]]))
        )
        assert (
            actual_df.filter(f"vec_id - component_id = {2 * size - 1000}").count()
            >= 990
        )
    assert placements[2] < 7 * placements[0] and placements[3] < placements[2] / 4


def test_compares_vectors_whose_dimension_is_missing_from_sample(spark):
    rows = [(n, [1.0] * (2 + n // 2) + [n % 2 / 10]) for n in range(6)]
    actual_df = embedding_components(
        spark.createDataFrame(rows, SCHEMA), EmbeddingSettings(sample_vectors=1)
    )
    assert_same_rows(actual_df, [(n, 1, n - n % 2, n % 2 == 0) for n in range(6)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, -1.0]),
    ]
    rows += [
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0]),
        (26, [5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    actual_df = embedding_components(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS id", "0 AS n_links")
    )
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (25, 1, 25, True),
    ]
    expected += [
        (26, 1, 25, False),
        *((n, 0, n, True) for n in (23, 24, None, *range(len(invalid_vectors)))),
    ]
    assert_same_rows(actual_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []
