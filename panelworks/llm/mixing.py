"""Interleave sources with DataFrame functions so that every prefix of the output matches the target weights.

This is proportionate-fair (Pfair) scheduling (Baruah et al., "Proportionate Progress", 1996). Block k (zero-based) of a
source with share w is released at slot floor(k / w) and must be scheduled before slot ceil((k + 1) / w). Each slot takes
the released block with the earliest deadline. After any t slots, a source's block count differs from w * t by less
than one.

Target weights are converted to per-source quotas, which together define one schedule period: the full mixture. The
period is split into segments that are scheduled in parallel, with the same result as sequential scheduling.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from panelworks.folders import materialize
from panelworks.functions.sql import array_of, create_small_table
from panelworks.llm.batches import column, pack_row
from panelworks.llm.scans import hash_bucket, running_totals, get_shuffle_partitions
from panelworks.operators.joins import fits_broadcast

logger = logging.getLogger(__name__)

# The weight under this key is shared by all unlisted sources and by rows with a null source.
OTHER_SOURCES = None
SLOTS_PER_SEGMENT = 512
SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot", "place", "selected")

Weights = Mapping[str | None, float] | DataFrame


def _size(size: str | None) -> Column:
    return lit(1) if size is None else greatest(column(size).cast("bigint"), lit(1))


def _source_key(source: str) -> Column:
    """Build a non-null string join key, so rows with a null source are joined and ranked like any others."""
    return coalesce(concat(lit("="), column(source).cast("string")), lit("")).alias(
        "key"
    )


def _compute_source_sizes(
    documents: DataFrame, source: str, size: str | None
) -> DataFrame:
    sizes = documents.select(
        column(source).cast("string").alias("source"), _size(size).alias("size")
    )
    return materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("held")), "supply"
    )


def target_quotas(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    budget: float | None = None,
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Allocate a ``budget`` of documents, or of ``size`` units, by target weights, which need not be normalized.

    Returns each ``source`` with its total size (``held``), its ``quota`` and the quota's ``shortfall`` from its target.
    The default budget is the largest that every non-empty source can fill. Sources under ``OTHER_SOURCES`` split that
    weight in proportion to their sizes. An undersized or empty source is logged and does not reduce other quotas.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one of them must be positive"
        )
    spark = documents.sparkSession
    total_weight = sum(weights.values())
    is_named = col("source").isin(
        [name for name in weights if name is not OTHER_SOURCES]
    )
    source_sizes = _compute_source_sizes(documents, source, size).withColumn(
        "name", when(is_named, col("source"))
    )
    size_by_name = dict(source_sizes.groupBy("name").agg(F.sum("held")).collect())
    shares = {name: weight / total_weight for name, weight in weights.items() if weight}
    if budget is None:
        budget = min(
            (
                size_by_name[name] / share
                for name, share in shares.items()
                if name in size_by_name
            ),
            default=0,
        )
    targets = [
        (name, budget * share, size_by_name.get(name, 0))
        for name, share in shares.items()
    ]
    if shortfalls := {
        name: round(target - available, 6)
        for name, target, available in targets
        if round(target - available, 6) > 0
    }:
        logger.warning(
            "These sources lack part of their share of %g: %s", budget, shortfalls
        )
    targets_df = create_small_table(
        spark, targets, {"target": "string", "wanted": "double", "together": "bigint"}
    )
    matched = source_sizes.join(broadcast(targets_df), expr("name <=> target"))
    present_sources = matched.selectExpr(
        "source", "held", "wanted * held / together AS wanted"
    )
    missing_sources = targets_df.filter("together = 0").selectExpr(
        "target AS source", "0L AS held", "wanted"
    )
    allocations = present_sources.union(missing_sources).withColumn(
        "wanted", ceil(F.round("wanted", 6))
    )
    return allocations.selectExpr(
        "source",
        "held",
        "least(held, wanted) AS quota",
        "greatest(wanted - held, 0) AS shortfall",
    )


def tempered_weights(
    documents: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Compute a ``quota`` per ``source`` that downsamples dominant sources without repeating any document.

    A source up to the mean size is kept in full. One that is x times the mean keeps documents whose start offset is
    below x ** ``exponent`` times the mean. The mean covers all sources, however small, with null counted as a source.
    """
    source_sizes = _compute_source_sizes(documents, source, size)
    source_size = col("held")
    mean_size = source_sizes.agg(avg(source_size)).first()[0] or 1.0
    # Round before ceil so floating-point error cannot push an integer up to the next one.
    tempered_size = ceil(F.round(mean_size * (source_size / mean_size) ** exponent, 6))
    return source_sizes.select(
        "source", least(source_size, tempered_size).alias("quota")
    )


def _compute_segment_starts(
    spark: SparkSession, weights: list[int], length: int
) -> DataFrame:
    """For every ``length``-th slot (``start``), count the blocks already scheduled for each stream (``had``).

    The backlog, the number of released blocks still pending at a slot, depends only on the weights. A block's ``room``
    is the minimum backlog since its release: at most n blocks with ``room`` <= n can still be pending. Within that
    bound, earliest deadline first leaves those with the latest deadlines, so earlier slots need not be scheduled.
    """
    period = sum(weights)
    weights_array = array_of(f"{weight}L" for weight in weights)
    num_partitions = get_shuffle_partitions(spark)
    backlog = f"aggregate({weights_array}, -slot, (total, weight) -> total + (weight * slot + {period - 1}) div {period})"
    backlogs = f"transform(sequence(start, start - {length - 1}), slot -> {backlog})"
    block = f"(weight * start div {period})"
    current_block = f"""struct(
        stream AS stream,
        {block} AS block,
        (({block} + 1) * {period} + weight - 1) div weight AS deadline,
        array_min(slice(backlogs, 1, int(least(start - {block} * {period} div weight, {length})))) AS room)"""
    blocks = spark.range(0, period, length, num_partitions).toDF("start")
    stream_blocks_lambda = (
        f"backlogs -> transform({weights_array}, (weight, stream) -> {current_block})"
    )
    blocks = blocks.selectExpr(
        "start", f"inline(transform(array({backlogs}), {stream_blocks_lambda})[0])"
    )
    blocks = blocks.withColumn(
        "room",
        F.min("room").over(Window.partitionBy("stream", "block").orderBy("start")),
    )

    free_position = "array_max(filter(state.free, seat -> seat <= block.room))"
    updated_state = "struct(array_remove(state.free, seat) AS free, concat(state.streams, array(block.stream)) AS streams)"
    released_count = f"(weight * start + {period - 1}) div {period}"
    scheduled_counts = f"""aggregate(
        latest_first,
        struct(sequence(1, {len(weights)}) AS free, CAST(array() AS array<int>) AS streams),
        (state, block) -> transform(array({free_position}), seat -> IF(seat IS NULL, state, {updated_state}))[0],
        state -> transform({weights_array}, (weight, stream) -> {released_count} - int(array_contains(state.streams, stream))))"""
    blocks_by_deadline_desc = expr(
        "sort_array(collect_list(struct(deadline, stream, room)), false) AS latest_first"
    )
    segments = (
        blocks.repartition(num_partitions, "start")
        .groupBy("start")
        .agg(blocks_by_deadline_desc)
    )
    return segments.selectExpr(
        "start", f"{weights_array} AS weights", f"{scheduled_counts} AS had"
    )


def period_schedule(spark: SparkSession, weights: list[int]) -> DataFrame:
    """Schedule one period by earliest deadline first, returning the ``phase`` of each ``turn`` of each ``stream``.

    ``stream`` is an index into ``weights``, and ties go to the lowest index. Each slot costs one pass over the streams.
    """
    period = sum(weights)
    segment_length = max(SLOTS_PER_SEGMENT, len(weights))
    if (period + 2) * (max(weights) + 1) >= 2**63:
        raise ValueError(
            f"the deadlines of {period} slots do not fit in 64 bits; use larger blocks"
        )
    block = f"struct(((had + 1) * {period} + weights[stream] - 1) div weights[stream] AS deadline, stream AS stream)"
    released_blocks = f"transform(state.had, (had, stream) -> IF(had * {period} div weights[stream] <= slot, {block}, NULL))"
    updated_counts = (
        "transform(state.had, (had, stream) -> had + int(stream = next)) AS had"
    )
    updated_turns = "concat(state.turns, array(struct(next AS stream, state.had[next] AS turn))) AS turns"
    turns = f"""aggregate(
        sequence(start, least(start + {segment_length}, {period}) - 1),
        struct(had, CAST(array() AS array<struct<stream: int, turn: bigint>>) AS turns),
        (state, slot) -> transform(array(array_min({released_blocks}).stream), next -> struct({updated_counts}, {updated_turns}))[0],
        state -> state.turns)"""
    slots = _compute_segment_starts(spark, weights, segment_length).selectExpr(
        "start", f"posexplode({turns}) AS (step, taken)"
    )
    return slots.selectExpr("start + step AS phase", "taken.stream", "taken.turn")


def _build_quota_schedule(
    quotas: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sources (with ``weight`` and ``member`` index), the schedule (``phase`` per ``turn``), and the period.

    A source's weight is the number of blocks its quota needs. Sources of equal weight have the same release times and
    deadlines, so they share one stream round-robin, which keeps every block within its own window. Only the distinct
    weights are collected to the driver: fewer than sqrt(2 * period), regardless of the number of sources.
    """
    spark = quotas.sparkSession
    sources = (
        quotas.groupBy(_source_key("source"))
        .agg(ceil(F.sum("quota")).alias("quota"))
        .filter("quota > 0")
    )
    sources = sources.selectExpr(
        "*",
        f"(quota + {block_size - 1}) div {block_size} AS weight",
        "xxhash64(key) AS hash",
    )
    sources = sources.withColumn("bucket", hash_bucket(spark, col("hash")))
    numbered = running_totals(
        sources, "weight", "bucket", ["hash", "key"], {"number": lit(1)}
    )
    sources = materialize(
        numbered.selectExpr("key", "quota", "weight", "number - 1 AS member"), "sources"
    )
    weights, member_counts = zip(
        *sorted(sources.groupBy("weight").count().collect(), reverse=True) or [(1, 1)]
    )
    stream_weights = [weight * count for weight, count in zip(weights, member_counts)]
    weight, count = (
        f"{array_of(f'{value}L' for value in values)}[stream]"
        for values in (weights, member_counts)
    )
    schedule = period_schedule(spark, stream_weights).selectExpr(
        f"{weight} AS weight",
        f"turn % {count} AS member",
        f"turn div {count} AS turn",
        "phase",
    )
    return sources, materialize(schedule, "period"), sum(stream_weights)


def _schedule_documents(
    keyed_documents: DataFrame, quotas: DataFrame, block_size: int
) -> DataFrame:
    """Return ``row`` and ``SCHEDULE_COLUMNS`` for documents with a source ``key``, ``size`` and sampling hash (``draw``)."""
    spark = keyed_documents.sparkSession
    sources, schedule, period = _build_quota_schedule(quotas, block_size)
    keyed_documents = keyed_documents.withColumn(
        "bucket", hash_bucket(spark, col("draw"), per_partition=4)
    )

    # Join the slots by bucket, so documents are shuffled once and a large source stays spread over all tasks.
    buckets = keyed_documents.groupBy("key", "bucket").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "through", F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
    )
    buckets = buckets.join(sources, "key").repartition(
        get_shuffle_partitions(spark), "key", "bucket"
    )
    spanned_blocks = expr(
        f"explode(sequence((through - size) div {block_size}, (through - 1) div {block_size}))"
    )
    blocks = buckets.withColumn("block", spanned_blocks).withColumn(
        "turn", expr("block % weight")
    )
    by_bucket = blocks.join(schedule, ["weight", "member", "turn"]).groupBy(
        "key", "bucket"
    )
    slots = by_bucket.agg(
        expr("min(quota) AS quota"),
        expr("min(weight) AS weight"),
        expr("min(block) AS first_block"),
        expr(f"sort_array(collect_list(block div weight * {period} + phase)) AS slots"),
    )

    ranked = running_totals(
        keyed_documents, "key", "bucket", ["draw"], {"through": col("size")}
    )
    joined = ranked.join(slots, ["key", "bucket"], "left")
    start_offset = "IF(quota IS NULL, NULL, through - size)"
    return joined.withColumn(
        "block", expr(f"{start_offset} div {block_size}")
    ).selectExpr(
        "row",
        "block",
        f"block * {period}BD div weight AS release",
        f"((block + 1) * {period}BD + weight - 1) div weight AS deadline",
        "slots[int(block - first_block)] AS slot",
        f"{start_offset} % {block_size} AS place",
        f"coalesce({start_offset} < quota, false) AS selected",
    )


def _sampling_columns(
    source: str, size: str | None, id_column: str, seed: int
) -> list[Column]:
    return [
        _source_key(source),
        _size(size).alias("size"),
        xxhash64(lit(seed), column(id_column)).alias("draw"),
    ]


def _select_in_slot_order(
    keyed_documents: DataFrame, quotas: DataFrame, block_size: int
) -> DataFrame:
    """Return the ``row`` of each selected document in slot order, computing the schedule without the row payloads.

    Each output partition holds one contiguous slot range (``run``). A source's slots increase with its sampling hash
    (``draw``), so a few hash ranges route every row directly to its partition, where it is matched to its slot. If
    hashes repeat, or there are too many ranges to broadcast, fall back to scheduling the full rows and sorting them.
    """
    spark = keyed_documents.sparkSession
    sampling_keys = materialize(keyed_documents.drop("row"), "draws")
    if sampling_keys.groupBy("key", "draw").count().filter("count > 1").isEmpty():
        assignments = _schedule_documents(
            sampling_keys.withColumn("row", struct("key", "draw")), quotas, block_size
        )
        assignments = materialize(
            assignments.filter("selected").select("row.*", "slot", "place"), "places"
        )
        num_partitions = get_shuffle_partitions(spark)
        last_slot = assignments.agg(F.max("slot")).first()[0] or 0
        assignments = assignments.withColumn(
            "run", expr(f"int(slot div {last_slot // num_partitions + 1})")
        )
        route_key = struct("key", hash_bucket(spark, col("draw")).alias("bucket"))
        routes = assignments.groupBy(route_key.alias("route"), "run").agg(
            F.min("draw").alias("low"), F.max("draw").alias("high")
        )
        if fits_broadcast(routes := materialize(routes, "routes")):
            join_condition = (route_key == col("route")) & expr(
                "draw BETWEEN low AND high"
            )
            routed = keyed_documents.join(broadcast(routes), join_condition).select(
                "run", "key", "draw", "row"
            )
            colocated = routed.unionByName(
                assignments, allowMissingColumns=True
            ).repartitionById(num_partitions, "run")
            document_window = Window.partitionBy("run").orderBy(
                "key", "draw", col("slot").asc_nulls_last()
            )
            scheduled = colocated.withColumn(
                "order", lag(struct("slot", "place")).over(document_window)
            ).filter("slot IS NULL")
            return scheduled.sortWithinPartitions("order.slot", "order.place")
    return (
        _schedule_documents(keyed_documents, quotas, block_size)
        .filter("selected")
        .orderBy("slot", "place")
    )


def schedule_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    source: str = "source",
    size: str | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``block`` within its source, the block's ``release``, ``deadline`` and ``slot``, the row's offset
    within the block (``place``), and a ``selected`` flag.

    A source's documents are ordered by a hash of their ids and split into blocks of ``block_size`` documents, or of
    that many units of the ``size`` column. A document belongs to the block where it starts. Ranking a large source is
    distributed across all tasks.

    ``weights`` is a DataFrame of ``source`` and ``quota``, as returned by ``tempered_weights`` or ``target_quotas``, or
    a mapping to pass to the latter. ``selected`` is true exactly when a document's start offset is below its source's
    quota. A source that meets its quota, or is exhausted first, drops out while the others continue. Null is treated
    like any other source.

    Rows from a source without a positive weight or quota get nulls and are not selected. A null size counts as 1, and
    text content is ignored. Duplicate rows are scheduled separately, empty input yields empty output, and existing
    columns with the same names as the added ones are replaced.
    """
    quotas = (
        weights
        if isinstance(weights, DataFrame)
        else target_quotas(documents, weights, None, source, size)
    )
    packed_row, unpacked_columns = pack_row(documents, without=SCHEDULE_COLUMNS)
    keyed_documents = documents.select(
        packed_row, *_sampling_columns(source, size, id_column, seed)
    )
    return _schedule_documents(keyed_documents, quotas, block_size).select(
        *unpacked_columns, *SCHEDULE_COLUMNS
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    source: str = "source",
    size: str | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in slot order, with only their original columns.

    Only selected rows are shuffled, and only once. Two shuffles are needed if an id repeats within a source, or if the
    routing table (a few values per source and shuffle partition) is too large to broadcast.
    """
    quotas = (
        weights
        if isinstance(weights, DataFrame)
        else target_quotas(documents, weights, None, source, size)
    )
    packed_row, unpacked_columns = pack_row(documents)
    keyed_documents = documents.select(
        packed_row, *_sampling_columns(source, size, id_column, seed)
    )
    return _select_in_slot_order(keyed_documents, quotas, block_size).select(
        *unpacked_columns
    )
