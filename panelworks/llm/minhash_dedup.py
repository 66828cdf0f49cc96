"""Near-duplicate detection: HyperMinHash LSH finds candidate pairs, sketches filter them, and exact Jaccard verifies them.

1. Sketch each text without a shuffle. Documents with identical shingle sets collapse to one representative.
2. Bucket documents that share a band. Overlapping buckets are grouped into a neighbourhood, so a document's shingle
   set is shuffled to one task instead of one per band.
3. Process each neighbourhood in a task that emits only spanning edges, never all pairs. A neighbourhood too large for
   one task is hash-partitioned twice with different salts, which connects a cluster of near duplicates at linear cost.
4. In large neighbourhoods, count the shingles each document shares with any other component. This prunes most pairs
   with no false negatives, such as all those with only a passage in common, and tiles cover the rest. No bucket is
   capped, and a pair that shares a band is skipped only if it is already connected or cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    max_by,
    when,
)

from panelworks.folders import materialize
from panelworks.llm import hyperminhash
from panelworks.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    list_sums,
    matrix_from_binary,
    matrix_to_binary,
    matrix_to_lists,
    owners_of,
    run_starts,
    to_binary,
)
from panelworks.llm.batches import column, to_utf8_bytes, pack_row, with_kernel_columns
from panelworks.llm.components import connected_components
from panelworks.llm.id_filter import IdFilter
from panelworks.llm.tiles import map_tiles
from panelworks.operators.partitions import materialize_summary

SKETCH_COLUMNS = {
    "n_shingles": pa.int64(),
    "set_high": pa.int64(),
    "set_low": pa.int64(),
    "registers": pa.binary(),
    "bands": pa.list_(pa.int64()),
    "shingles": pa.binary(),
}
SET_KEY = ["set_high", "set_low"]
MEMBER_COLUMNS = ["hood", "id", "component", "n_shingles"]
# Per-document overhead, in shingles, so that a partition is bounded by document count as well as by bytes.
DOCUMENT_WEIGHT = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss`` bounds the probability that a pair exactly at the threshold shares no band; false negatives are far rarer
    for more similar pairs. A pair is verified unless its estimate is more than ``standard_errors`` below the threshold.
    A task holds at most two partitions of about ``part_shingles`` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-4
    standard_errors: float = 5.0
    part_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )


def sketch_documents(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text: str = "text",
    columns: tuple[str, ...] = ("n_shingles", "registers", "bands"),
) -> DataFrame:
    """Add the requested ``SKETCH_COLUMNS`` for each full text. A text without words has no shingles and empty registers."""
    band_width = hyperminhash.registers_per_band(settings.threshold, settings.miss)

    def sketch_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        sets = hyperminhash.shingle_sets(texts, settings.shingle_words)
        registers = hyperminhash.sketch(sets)
        return dict(zip(SET_KEY, hyperminhash.fingerprints(sets))) | {
            "n_shingles": sets.sizes,
            "registers": matrix_to_binary(registers),
            "bands": matrix_to_lists(hyperminhash.band_keys(registers, band_width)),
            "shingles": to_binary(sets.hashes, offsets_from_sizes(sets.sizes)),
        }

    return with_kernel_columns(
        documents,
        text,
        lambda: sketch_batch,
        {name: SKETCH_COLUMNS[name] for name in columns},
    )


def find_spanning_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Return a spanning forest over the ``component`` values connected by the tile's similar pairs.

    Each row flagged ``leads`` is compared with the rows flagged ``follows``, skipping those it is already connected to.
    """
    sizes = tile["n_shingles"].to_numpy()
    is_candidate = tile["follows"].to_numpy().copy()
    component_ids, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
    registers = matrix_from_binary(tile["registers"], "<u2")
    hashes, offsets = from_binary(tile["shingles"], "<u8")
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    sets = np.split(codes, offsets[1:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    threshold = settings.threshold
    exact_threshold = Fraction(settings.threshold).limit_denominator(1_000_000)
    root = np.arange(len(component_ids))
    for row in np.flatnonzero(tile["leads"].to_numpy()):
        is_candidate[row] = False
        candidates = np.flatnonzero(
            is_candidate & (root[component_indices] != root[component_indices[row]])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        estimate, num_buckets = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        standard_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
        candidates = candidates[
            estimate >= threshold - settings.standard_errors * standard_error
        ]
        if not len(candidates):
            continue
        in_current_set[sets[row]] = True
        intersection_sizes = list_sums(
            in_current_set[
                np.concatenate([sets[candidate] for candidate in candidates])
            ],
            offsets_from_sizes(sizes[candidates]),
        )
        in_current_set[sets[row]] = False
        is_similar = (
            intersection_sizes * exact_threshold.denominator
            >= exact_threshold.numerator
            * (sizes[row] + sizes[candidates] - intersection_sizes)
        )
        roots_to_merge = root[component_indices[np.append(candidates[is_similar], row)]]
        root[np.isin(root, roots_to_merge)] = roots_to_merge.min()
    is_merged = root != np.arange(len(component_ids))
    return pa.table(
        {"a": component_ids[is_merged], "b": component_ids[root[is_merged]]}
    )


def _build_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per neighbourhood (``hood``) and ``id`` for documents that share a band with another.

    A bucket's neighbourhood is keyed by the smallest id in any overlapping bucket. Every bucket therefore belongs
    entirely to one neighbourhood, and a chain of buckets cannot grow a neighbourhood without bound.
    """
    members = distinct_sets.select("id", "n_shingles", explode("bands").alias("band"))
    buckets = (
        members.groupBy("band")
        .agg(F.min("id").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    buckets = materialize_summary(buckets.drop("size"), "buckets")
    collisions = members.filter(IdFilter(buckets, "band").may_match).join(
        buckets, "band"
    )
    labelled_members = materialize(
        collisions.withColumn("first", F.min("first").over(Window.partitionBy("id"))),
        "members",
    )
    neighbourhoods = materialize_summary(
        labelled_members.groupBy("band").agg(F.min("first").alias("hood")), "hoods"
    )
    return materialize_summary(
        labelled_members.join(neighbourhoods, "band")
        .select("hood", "id", "n_shingles")
        .distinct(),
        "neighbours",
    )


def _link_tiles(
    places: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find edges in the ``tiles`` that ``places`` assigns to each id. Join before exploding so each set is fetched once."""
    tile_rows = sets.join(places, "id").select("*", inline("tiles")).drop("id", "tiles")
    return map_tiles(
        tile_rows,
        ["hood", "x", "y"],
        lambda tile: find_spanning_edges(tile, settings),
        "a long, b long",
    )


def _assign_intra_part_tiles(
    neighbours: DataFrame, large_neighbourhoods: DataFrame
) -> DataFrame:
    tile = "struct(x, pmod(xxhash64(x, id), coalesce(parts, 1)) AS y, true AS leads, true AS follows)"
    tiles = f"transform(IF(parts IS NULL, array(0L), array(0L, 1L)), x -> {tile})"
    return neighbours.join(large_neighbourhoods, "hood", "left").selectExpr(
        "hood", "id", "id AS component", f"{tiles} AS tiles"
    )


def _shard_shingles(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each sorted set into ``parts`` hash ranges, so equal shingles in a neighbourhood land in the same shard."""
    for batch in arrivals:
        hashes, offsets = from_binary(batch["shingles"], "<u8")
        row_indices = owners_of(np.diff(offsets))
        shard_ids = (hashes >> np.uint64(33)).view(np.int64) * batch[
            "parts"
        ].to_numpy()[row_indices] >> 31
        starts = np.flatnonzero(run_starts(shard_ids) | run_starts(row_indices))
        sharded = (
            batch.select(MEMBER_COLUMNS)
            .take(row_indices[starts])
            .append_column("shard", pa.array(shard_ids[starts]))
        )
        yield sharded.append_column(
            "shingles",
            to_binary(hashes, np.append(starts, len(hashes))).cast(pa.binary()),
        )


def _count_shared_shingles(shard: pa.Table) -> pa.Table:
    """Count each row's shingles in the shard (``holds``) and how many also occur in another component (``shares``)."""
    hashes, offsets = from_binary(shard["shingles"], "<u8")
    component_ids = np.repeat(shard["component"].to_numpy(), np.diff(offsets))
    _, first_indices, codes = np.unique(hashes, return_index=True, return_inverse=True)
    is_shared = (
        np.bincount(codes, component_ids != component_ids[first_indices][codes]) > 0
    )
    counts = shard.select(MEMBER_COLUMNS).append_column(
        "holds", pa.array(np.diff(offsets))
    )
    return counts.append_column(
        "shares", pa.array(list_sums(is_shared[codes], offsets))
    )


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that could still match another component in their neighbourhood, and add a ``far`` flag.

    If a set of n shingles shares s with other components, its similarity to one of their sets with p unshared shingles
    is at most s / (n + p). This bound must reach the threshold for p = 0. A member is ``far`` if it does not for
    p = n - s, so it can only match a set with fewer unshared shingles than its own. Two ``far`` members never match.
    """
    member_schema = ", ".join(f"{name} long" for name in MEMBER_COLUMNS)
    member_shingles = sets.select("id", "shingles").join(members, "id")
    shards = member_shingles.mapInArrow(
        _shard_shingles, f"{member_schema}, shard long, shingles binary"
    )
    counts = map_tiles(
        shards,
        ["hood", "shard"],
        _count_shared_shingles,
        f"{member_schema}, holds long, shares long",
    )
    shared_fraction = col("share")
    min_similarity = threshold - 1e-9
    overlaps = counts.groupBy(*MEMBER_COLUMNS).agg(
        (F.sum("shares") / F.sum("holds")).alias("share")
    )
    return overlaps.filter(shared_fraction >= min_similarity).select(
        *MEMBER_COLUMNS,
        (shared_fraction / (2 - shared_fraction) < min_similarity).alias("far"),
    )


def _assign_cross_part_tiles(members: DataFrame, part_shingles: int) -> DataFrame:
    """Assign tiles covering every member pair, unless both are ``far`` or both are in the neighbourhood's largest component.

    These two flags form a member's ``kind`` bitmask. Each kind is hash-partitioned, and a tile is a pair of partitions
    whose bitmasks are disjoint.
    """
    weight = f"n_shingles + {DOCUMENT_WEIGHT}"
    component_weights = members.groupBy("hood", "component").agg(
        expr(f"sum(IF(far, 0, {weight})) AS near_weight"),
        expr(f"sum(IF(far, {weight}, 0)) AS far_weight"),
    )
    neighbourhoods = component_weights.groupBy("hood").agg(
        expr(
            "max(struct(near_weight + far_weight, component, near_weight, far_weight)) AS main"
        ),
        expr("sum(near_weight) AS near_weight"),
        expr("sum(far_weight) AS far_weight"),
    )
    weights_by_kind = "array(near_weight - main.near_weight, far_weight - main.far_weight, main.near_weight, main.far_weight)"
    counts = f"transform({weights_by_kind}, weight -> int(ceil(weight / {part_shingles}))) AS counts"
    partition_counts = materialize_summary(
        neighbourhoods.selectExpr("hood", "main.component AS main", counts), "kinds"
    )
    # The two low bits of a partition id encode its kind.
    paired_partitions = "transform(array_repeat(0, IF(kind & own = 0, count, 0)), (_, number) -> 4L * number + kind)"
    roles = "part <= other AS leads, part >= other AS follows"
    tile = f"struct(least(part, other) AS x, greatest(part, other) AS y, {roles})"
    tiles = f"transform(flatten(transform(counts, (count, kind) -> {paired_partitions})), other -> {tile}) AS tiles"
    partition_exprs = (
        "int(far) + 2 * int(component = main) AS own",
        "4 * pmod(xxhash64(id), counts[own]) + own AS part",
    )
    return (
        members.join(partition_counts, "hood")
        .selectExpr("*", *partition_exprs)
        .selectExpr("hood", "id", "component", tiles)
    )


def near_duplicate_components(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` flag.

    Full texts are compared, and every match is verified on the complete sets of 64-bit shingle hashes. A text that is
    null or has no words matches nothing. A row with a null id gets a null component and is kept. Duplicate rows get the
    same result, and different texts with the same id count as connected. Other columns are ignored, and empty input
    yields empty output. ``documents`` is scanned twice.
    """
    texts = documents.select(
        column(id_column).cast("bigint").alias("id"), column(text).alias("text")
    )
    sketched = sketch_documents(
        texts, settings, columns=("n_shingles", *SET_KEY, "bands")
    )
    sketches = materialize(sketched.drop("text"), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    distinct_sets = valid_sketches.groupBy(*SET_KEY, "n_shingles").agg(
        F.min("id").alias("id"), first("bands").alias("bands")
    )
    distinct_sets = materialize_summary(distinct_sets, "sets")

    neighbours = _build_neighbourhoods(distinct_sets)
    candidates = IdFilter(neighbours).matching(texts)
    sets = sketch_documents(
        candidates, settings, columns=("n_shingles", "registers", "bands", "shingles")
    )
    sets = materialize(sets.drop("text").filter("n_shingles > 0"), "shingles")
    num_partitions = ceil(
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT) / settings.part_shingles
    )
    large_neighbourhoods = materialize_summary(
        neighbours.groupBy("hood")
        .agg(num_partitions.alias("parts"))
        .filter("parts > 1"),
        "large",
    )

    components = connected_components(
        _link_tiles(
            _assign_intra_part_tiles(neighbours, large_neighbourhoods), sets, settings
        )
    )
    if not large_neighbourhoods.isEmpty():
        large_neighbourhood_members = neighbours.join(large_neighbourhoods, "hood")
        members = large_neighbourhood_members.join(components, "id", "left").withColumn(
            "component", coalesce("component", "id")
        )
        member_sets = sets.filter(IdFilter(large_neighbourhood_members).may_match)
        members = materialize_summary(
            _filter_linkable_members(members, member_sets, settings.threshold),
            "linkable",
        )
        tile_assignments = _assign_cross_part_tiles(members, settings.part_shingles)
        member_sets = sets.filter(IdFilter(members).may_match)
        components = connected_components(
            _link_tiles(tile_assignments, member_sets, settings).union(components)
        )

    set_components = distinct_sets.join(components, "id", "left").select(
        *SET_KEY, coalesce("component", "id").alias("first")
    )
    component = when(col("id").isNotNull(), coalesce("first", "id"))
    return sketches.join(
        materialize(set_components, "components"), SET_KEY, "left"
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``near_duplicate_components``, preserving all columns.

    If several rows have that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    components = near_duplicate_components(documents, settings, id_column, text).toDF(
        "id", "size", "component", "kept"
    )
    id_stats = (
        components.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    )
    affected_ids = materialize_summary(
        id_stats.filter("NOT kept OR rows > 1").drop("rows"), "affected"
    )
    packed_row, unpacked_columns = pack_row(documents)
    rows = documents.select(
        packed_row,
        column(id_column).cast("bigint").alias("id"),
        to_utf8_bytes(text).alias("text"),
    )
    deduplicated = IdFilter(affected_ids).others(rows).select("row")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        representatives = (
            rows.join(duplicate_ids, "id", "left_semi")
            .groupBy("id")
            .agg(max_by("row", "text").alias("row"))
        )
        deduplicated = deduplicated.union(representatives.select("row"))
    return deduplicated.select(*unpacked_columns)
