"""Near-duplicate detection for embeddings, using binary codes to select candidates for exact cosine similarity.

1. Exact duplicates are collapsed. Each distinct vector's residual from a shared centre is quantized to binary codes and
   hashed to a bucket in each of several LSH tables.
2. Only the codes are shuffled into buckets. Within a bucket, a pair is a candidate if the upper confidence bound of its
   estimated cosine similarity reaches the threshold.
3. Full vectors are joined back only for rows in a candidate pair. They identify the first table in which the pair
   collides, and its similarity is recomputed in double precision in that table only.

Tasks return counts and spanning edges rather than all matching pairs. In a bucket too large for one task, the vectors
within half the threshold angle of a pivot form a ball. By the triangle inequality they all match each other, so a dense
cluster of near-duplicates is counted in linear time. The bucket's remaining pairs are split into tiles, so bucket sizes
are never capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    sqrt,
    xxhash64,
)

from panelworks.folders import materialize
from panelworks.llm.arrays import matrix_from_binary, matrix_to_binary, matrix_to_lists
from panelworks.llm.batches import column
from panelworks.llm.binary_codes import (
    MIN_CODE_BITS,
    Quantizer,
    squared_error_norms,
    estimate_products,
    standard_errors,
)
from panelworks.llm.components import connected_components
from panelworks.llm.direction_buckets import BucketPlan, plan_buckets
from panelworks.llm.tiles import map_tiles
from panelworks.operators.partitions import materialize_summary

BUCKET_KEY = ["dimension", "table", "bucket"]
TILE_KEY = [*BUCKET_KEY, "x", "y"]
# Small residuals narrow the margin between matches and non-matches, so their codes are lengthened by up to this factor.
MAX_CODE_GROWTH = 4
# Allows for rounding error from decoding in single precision.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class EmbeddingSettings:
    """Deduplication settings. Two vectors match if their cosine similarity is at least ``threshold``.

    The centre and LSH tables are fitted on at most ``sample_vectors`` distinct vectors, targeting about ``bucket_rows``
    non-matching vectors per bucket and a false negative rate of about ``miss`` for pairs exactly at the threshold. The
    upper confidence bound is ``standard_errors`` standard errors above the estimate. A task compares at most about
    ``tile_rows`` by ``tile_rows`` vectors.
    """

    threshold: float = 0.9
    miss: float = 1e-3
    standard_errors: float = 4.5
    bucket_rows: int = 256
    tile_rows: int = 768
    seed: int = 0
    sample_vectors: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _residual_cosine_thresholds(distances: np.ndarray, threshold: float) -> np.ndarray:
    """Convert ``threshold`` to pairwise residual cosine thresholds for unit vectors at ``distances`` from a centre."""
    row_distances = distances[:, None]
    return 1 - (1 - threshold - (row_distances - distances) ** 2 / 2) / (
        row_distances * distances
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _fit_plans(
    hashed: DataFrame, n_distinct: int, settings: EmbeddingSettings
) -> dict[int, BucketPlan]:
    """Fit an LSH plan per dimension on the vectors with the smallest hashes. Only rows below a cutoff are sorted."""
    hash_cutoff = (
        min(2 * settings.sample_vectors * 2**64 // max(n_distinct, 1), 2**64 - 1)
        - 2**63
    )
    sample_pool = (
        hashed.filter(col("high") <= hash_cutoff)
        .dropDuplicates(["high"])
        .orderBy("high")
    )
    sample = (
        sample_pool.limit(settings.sample_vectors)
        .selectExpr("vector", "size(vector) AS dimension")
        .toArrow()
    )
    dimensions = sample["dimension"].to_numpy()
    plans = {}
    for dimension in np.unique(dimensions).tolist():
        unit_vectors = _to_unit_vectors(
            sample["vector"].filter(dimensions == dimension)
        )
        targets = settings.threshold, settings.miss, settings.bucket_rows
        plans[dimension] = plan_buckets(
            unit_vectors,
            n_distinct * len(unit_vectors) / len(sample),
            *targets,
            settings.seed,
        )
    return plans


class _Kernels:
    """Executor-side kernels. Rotations and axes are derived from the seed, so only the fitted plans are serialized."""

    def __init__(
        self, settings: EmbeddingSettings, plans: dict[int, BucketPlan]
    ) -> None:
        self.settings, self.plans = settings, plans
        self._quantizers: dict[int, Quantizer] = {}

    def _plan(self, dimension: int) -> BucketPlan:
        """Return the plan for ``dimension``, falling back to a single bucket if it was too rare to be sampled."""
        return self.plans.get(dimension) or BucketPlan(np.zeros(dimension))

    def _quantizer(self, dimension: int) -> Quantizer:
        if dimension not in self._quantizers:
            growth = min(
                max(round(1 / self._plan(dimension).spread), 1), MAX_CODE_GROWTH
            )
            self._quantizers = {
                dimension: Quantizer(
                    dimension, self.settings.seed, growth * MIN_CODE_BITS
                )
            }
        return self._quantizers[dimension]

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows = pa.table(batch.filter(dimensions == dimension))
                plan = self._plan(dimension)
                directions, distances = plan.residuals(_to_unit_vectors(rows["vector"]))
                codes, factors = self._quantizer(dimension).encode(directions)
                factors = np.column_stack([factors, distances]).astype("<f4")
                buckets = np.column_stack(
                    [plan.buckets(directions, table) for table in range(plan.tables)]
                )
                columns = {
                    "id": rows["id"].combine_chunks(),
                    "dimension": rows["dimension"].combine_chunks(),
                    "codes": matrix_to_binary(codes).cast(pa.binary()),
                    "factors": matrix_to_binary(factors).cast(pa.binary()),
                    "buckets": matrix_to_lists(buckets),
                }
                yield pa.record_batch(columns)

    def _suspects(
        self, tile: pa.Table, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and symmetric adjacency matrix of this tile's pairs that may reach the threshold."""
        dimension = tile["dimension"][0].as_py()
        threshold = self.settings.threshold

        def compute_cutoffs(errors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
            std_errors = standard_errors(
                errors, errors, dimension, np.clip(thresholds, 0, 1)
            )
            return thresholds - self.settings.standard_errors * std_errors

        codes = matrix_from_binary(tile["codes"], "u1")
        factors = matrix_from_binary(tile["factors"], "<f4")
        decoded = self._quantizer(dimension).decode(codes, factors[:, :2])
        distances = factors[:, 2]
        estimates = estimate_products(decoded, decoded)
        errors = squared_error_norms(decoded)
        np.fill_diagonal(estimates, -np.inf)
        # Prune most rows with the tile's loosest bound to avoid computing a bound for each of their pairs.
        min_threshold = _residual_cosine_thresholds(
            distances.min(keepdims=True), threshold - 2 * tolerance
        )
        rows = np.flatnonzero(
            estimates.max(axis=1)
            >= compute_cutoffs(errors.max(axis=0, keepdims=True), min_threshold)
        )
        thresholds = _residual_cosine_thresholds(distances[rows], threshold - tolerance)
        candidates = np.triu(
            estimates[np.ix_(rows, rows)] >= compute_cutoffs(errors[rows], thresholds)
        )
        if tile["x"][0] != tile["y"][0]:
            part = tile["part"].to_numpy()[rows]
            candidates &= part[:, None] != part
        if tile["ball"].null_count < len(tile):
            ball = tile["ball"].fill_null(0).to_numpy()[rows]
            has_ball = tile["ball"].is_valid().to_numpy()[rows]
            candidates &= ~((ball[:, None] == ball) & has_ball[:, None] & has_ball)
        candidates |= candidates.T
        has_candidate = candidates.any(axis=1)
        return rows[has_candidate], candidates[np.ix_(has_candidate, has_candidate)]

    def _clear_repeats(
        self, pairs: np.ndarray, unit_vectors: np.ndarray, table: int
    ) -> None:
        """Deduplicate ``pairs`` in place by clearing those that already collide in an earlier hash table."""
        plan = self._plan(unit_vectors.shape[1])
        directions = plan.residuals(unit_vectors)[0]
        for earlier_table in range(table):
            rows = np.flatnonzero(pairs.any(axis=1))
            if not len(rows):
                return
            buckets = plan.buckets(directions[rows], earlier_table)
            pairs[np.ix_(rows, rows)] &= buckets[:, None] != buckets

    def screen(self, tile: pa.Table) -> pa.Table:
        rows = self._suspects(tile, ROUNDING_TOLERANCE)[0]
        return tile.take(rows) if len(rows) else tile[:0]

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return each matched row's match count (including duplicates) and smallest connected id within the tile."""
        tile = tile.sort_by("id")
        rows, adjacency = self._suspects(tile, 2 * ROUNDING_TOLERANCE)
        vectors = _to_unit_vectors(tile["vector"])[rows]
        ids = tile["id"].to_numpy()[rows]
        copies = tile["copies"].to_numpy()[rows]
        self._clear_repeats(adjacency, vectors, tile["table"][0].as_py())
        for row in np.flatnonzero(adjacency.any(axis=1)):
            candidates = row + np.flatnonzero(adjacency[row, row:])
            adjacency[row, candidates] = adjacency[candidates, row] = (
                vectors[candidates] @ vectors[row] >= self.settings.threshold
            )
        edges = pa.table(
            {
                "a": ids,
                "b": ids[_label_components(adjacency)],
                "links": adjacency @ copies,
            }
        )
        return edges.filter(adjacency.any(axis=1))


def _members(index: DataFrame) -> DataFrame:
    return index.select("*", posexplode("buckets").alias("table", "bucket"))


def _assign_balls(
    index: DataFrame, vectors: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return each ``id`` that is close to the pivot of its largest oversized bucket, with the pivot id as ``ball``."""
    members = _members(index)
    large_buckets = members.groupBy(*BUCKET_KEY).agg(
        expr("count(*) AS size"), expr("min_by(id, xxhash64(id)) AS ball")
    )
    large_buckets = materialize_summary(
        large_buckets.filter(col("size") > settings.tile_rows), "crowds"
    )
    if large_buckets.isEmpty():
        return large_buckets.selectExpr("ball AS id", "ball").limit(0)
    pivot_by_id = (
        members.join(large_buckets, BUCKET_KEY)
        .groupBy("id")
        .agg(expr("max(struct(size, ball)).ball AS ball"))
    )
    with_pivots = pivot_by_id.join(vectors, "id").join(
        vectors.selectExpr("id AS ball", "vector AS pivot"), "ball"
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)".format
    # Vectors whose squares overflow or underflow fall back to the tile comparison, which rescales them first.
    norms = [sqrt(expr(dot(name, name))) for name in ("vector", "pivot")]
    in_range = norms[0].between(1e-100, 1e100) & norms[1].between(1e-100, 1e100)
    half_angle_cosine = math.sqrt((1 + settings.threshold) / 2) + 1e-9
    is_near_pivot = in_range & (
        expr(dot("vector", "pivot")) >= half_angle_cosine * norms[0] * norms[1]
    )
    return materialize(with_pivots.filter(is_near_pivot).select("id", "ball"), "balls")


def _assign_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector's codes to every tile it belongs to. A tile is a pair of parts ``x <= y`` of a bucket.

    Members of an oversized bucket's ``main`` ball go in its last parts, which need not be compared with each other.
    """
    members = _members(index)
    bucket_sizes = (
        members.groupBy(*BUCKET_KEY, "ball")
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(
            expr("sum(count) AS size"),
            expr("max(struct(count, ball)) FILTER (WHERE ball IS NOT NULL) AS main"),
        )
    )
    large_buckets = bucket_sizes.filter(col("size") > tile_rows).selectExpr(
        *BUCKET_KEY,
        "main.ball AS main",
        f"ceil(main.count / {tile_rows}) AS main_parts",
        f"ceil((size - coalesce(main.count, 0)) / {tile_rows}) AS parts",
    )
    with_part_counts = members.join(
        materialize_summary(large_buckets, "large"), BUCKET_KEY, "left"
    ).fillna({"parts": 1, "main_parts": 0})
    replicated = with_part_counts.filter("parts > 0").selectExpr(
        "*",
        "IF(ball = main, parts + pmod(xxhash64(id), main_parts), pmod(xxhash64(id), parts)) AS part",
        "explode(sequence(0, parts - 1 + IF(ball = main, 0, main_parts))) AS other",
    )
    tile_key_exprs = [
        *BUCKET_KEY,
        "least(part, other) AS x",
        "greatest(part, other) AS y",
    ]
    return replicated.selectExpr(
        *tile_key_exprs, "part", "id", "ball", "codes", "factors"
    )


def _ball_links(balls: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each ball member, its pivot and its match count within the ball, in the same schema as ``confirm``."""
    members = balls.join(copy_counts, "id")
    ball_sizes = materialize_summary(
        members.groupBy("ball").agg(F.sum("copies").alias("size")), "sizes"
    )
    return members.join(ball_sizes, "ball").selectExpr(
        "id AS a", "ball AS b", "size - copies AS links"
    )


def embedding_components(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links`` (match count), ``component_id`` (smallest connected id) and ``kept``.

    Pairs with cosine similarity below the threshold never match. A vector that is null, empty or zero, or contains a
    null or non-finite value, matches nothing. A row with a null id also matches nothing and is kept. Vectors of
    different dimensions are not compared. Duplicate rows count as one vector and get the same result; distinct vectors
    must have distinct ids. Other columns are ignored, and empty input gives empty output.
    """
    rows = embeddings.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    hash_columns = {half: xxhash64(lit(half), "vector") for half in ("high", "low")}
    hashed = materialize(
        rows.filter(is_valid).dropDuplicates(["id"]).withColumns(hash_columns),
        "vectors",
    )
    copy_counts = hashed.groupBy(*hash_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    copy_counts = materialize_summary(copy_counts, "copies")
    distinct_vectors = hashed.join(copy_counts.select("id", "copies"), "id").select(
        "id", "copies", "vector"
    )

    kernels = _Kernels(settings, _fit_plans(hashed, copy_counts.count(), settings))
    encoded = distinct_vectors.withColumn("dimension", size("vector")).mapInArrow(
        kernels.index,
        "id long, dimension int, codes binary, factors binary, buckets array<int>",
    )
    index = materialize(encoded, "codes")
    balls = _assign_balls(index, hashed, settings)
    tiles = _assign_tiles(index.join(balls, "id", "left"), settings.tile_rows)
    candidates = map_tiles(tiles, TILE_KEY, kernels.screen, tiles.schema).join(
        distinct_vectors, "id"
    )
    confirmed = map_tiles(
        candidates, TILE_KEY, kernels.confirm, "a long, b long, links long"
    )
    edges = materialize(confirmed.union(_ball_links(balls, copy_counts)), "found")

    match_counts = edges.groupBy(col("a").alias("id")).agg(
        F.sum("links").alias("links")
    )
    results = copy_counts.join(match_counts, "id", "left").join(
        connected_components(edges), "id", "left"
    )
    result_exprs = (
        "coalesce(links, 0) + copies - 1 AS links",
        "coalesce(component, id) AS first",
    )
    results = results.selectExpr(*hash_columns, *result_exprs)
    results_by_id = hashed.drop("vector").join(
        materialize(results, "results"), list(hash_columns)
    )
    component_id = coalesce("first", "id")
    return rows.join(results_by_id, "id", "left").select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
