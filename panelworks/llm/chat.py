"""Convert chat logs to training text using DataFrame functions.

A service that logs every request stores a new snapshot of the conversation after each turn. Training on all snapshots
would repeat the early turns many times, so only maximal conversations are rendered: those that are not a proper prefix
of another.

Each conversation prefix is identified by a 128-bit rolling hash. Turn k XORs in the hash of (k, role, text), so the
prefix hash can be computed as a running aggregate and a turn can be removed by XORing it again.

Deduplication shuffles only hashes. Text is shuffled once, for rendering, unless its conversation is split into parts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelworks.folders import materialize
from panelworks.llm.batches import column
from panelworks.llm.scans import running_totals

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024
HASH_HALVES = ("high", "low")
PART_KEY = ["conv_id", "part"]
TURN_ORDER = ["turn", "content_high", "content_low"]


class TurnColumns(NamedTuple):
    """Column names of the input chat log."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


class Template(NamedTuple):
    """Chat template that renders a turn as ``before_role + role + before_text + text + after_text``."""

    before_role: str
    before_text: str
    after_text: str


CHATML = Template("<|im_start|>", "\n", "<|im_end|>\n")


def _select_turns(log: DataFrame, names: TurnColumns) -> DataFrame:
    turns = log.select(
        column(names.conversation).alias("conv_id"),
        coalesce(column(names.turn).cast("bigint"), lit(2**63 - 1)).alias("turn"),
        coalesce(column(names.role), lit(UNKNOWN_ROLE)).alias("role"),
        coalesce(column(names.text), lit("")).alias("text"),
    )
    return turns.filter("conv_id IS NOT NULL")


def _with_content_hash(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {f"content_{half}": xxhash64(lit(half), "role", "text") for half in HASH_HALVES}
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column that splits each conversation into parts of at most ``turns_per_part`` rows.

    Longer conversations are deduplicated, ranked using range partitioning, and assigned to consecutive parts.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id"), "long"
    )
    unsplit = turns.withColumn("part", lit(0))
    if long_conv_ids.isEmpty():
        return unsplit
    keys = ["conv_id", *TURN_ORDER]
    long_conv_turns = _with_content_hash(
        turns.join(long_conv_ids, "conv_id", "left_semi")
    )
    partitioned = long_conv_turns.select(*keys).distinct().repartitionByRange(*keys)
    bucketed = materialize(
        partitioned.withColumn("bucket", spark_partition_id()), "turns"
    )
    ranked = running_totals(
        bucketed, "conv_id", "bucket", TURN_ORDER, {"position": lit(1)}
    )
    parts = ranked.selectExpr(
        *keys, f"int((position - 1) div {turns_per_part}) AS part"
    )
    split = materialize(
        long_conv_turns.dropDuplicates(keys).join(parts, keys).select(*unsplit.columns),
        "parts",
    )
    return unsplit.join(long_conv_ids, "conv_id", "left_anti").unionByName(split)


def _align_parts_to_role(turns: DataFrame, role: str) -> DataFrame:
    """Advance each part boundary to the part's first ``role`` turn, if any, to keep responses with their prompts."""
    sort_key = struct(*TURN_ORDER)
    boundary = F.min(when(col("role") == role, sort_key)).over(
        Window.partitionBy(*PART_KEY)
    )
    aligned_part = when(sort_key < boundary, col("part") - 1).otherwise(col("part"))
    later_parts = _with_content_hash(turns.filter("part > 0")).withColumn(
        "part", aligned_part
    )
    return turns.filter("part = 0").union(later_parts.select(*turns.columns))


def _chain_part_hashes(prefixes: DataFrame, turns_per_part: int) -> DataFrame:
    """Extend per-part prefix hashes to cover all preceding parts. Only split conversations are shuffled."""
    later_parts = prefixes.filter("part > 0")
    if later_parts.isEmpty():
        return prefixes
    running_window = Window.partitionBy("conv_id").orderBy("position")
    running_hashes = (
        bit_xor(f"through.{half}").over(running_window).alias(half)
        for half in HASH_HALVES
    )
    full_parts = prefixes.filter(col("position") % turns_per_part == 0)
    start_hashes = full_parts.select(
        "conv_id", (col("part") + 1).alias("part"), *running_hashes
    )

    def extend_hash(name: str) -> Column:
        halves = (
            col(f"{name}.{half}").bitwiseXOR(col(half)).alias(half)
            for half in HASH_HALVES
        )
        return when(col(name).isNotNull(), struct(*halves)).alias(name)

    chained = later_parts.join(start_hashes, PART_KEY).select(
        *PART_KEY, "position", extend_hash("before"), extend_hash("through")
    )
    return prefixes.filter("part = 0").union(materialize(chained, "continued"))


def _prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the 1-based ``position`` and prefix hashes of each distinct turn.

    ``before`` excludes the turn. ``through`` includes it and is set only on the last turn of a part.
    """
    part_window = Window.partitionBy(*PART_KEY).orderBy(*TURN_ORDER)
    distinct_turns = (
        _with_content_hash(turns)
        .select(*PART_KEY, *TURN_ORDER)
        .repartition(*PART_KEY)
        .distinct()
    )
    part_offset = col("part").cast("bigint") * turns_per_part
    numbered = distinct_turns.withColumn(
        "position", part_offset + row_number().over(part_window)
    )
    turn_hash = {half: xxhash64("position", f"content_{half}") for half in HASH_HALVES}
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    hashed = numbered.withColumns(
        {half: bit_xor(turn_hash[half]).over(running_window) for half in HASH_HALVES}
    )
    before = struct(
        *(col(half).bitwiseXOR(turn_hash[half]).alias(half) for half in HASH_HALVES)
    )
    through = when(lead("position").over(part_window).isNull(), struct(*HASH_HALVES))
    prefixes = materialize(
        hashed.select(
            *PART_KEY, "position", before.alias("before"), through.alias("through")
        ),
        "prefixes",
    )
    return _chain_part_hashes(prefixes, turns_per_part)


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    final_hash = [
        max_by(f"through.{half}", "position").alias(half) for half in HASH_HALVES
    ]
    conversations = (
        prefixes.filter("through IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.max("position").alias("n_turns"), *final_hash)
    )
    deduplicated = conversations.groupBy(*HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    # Deduplicate both sides to avoid join skew: a prefix shared by millions of conversations becomes a single row.
    proper_prefixes = prefixes.filter("position > 1").select("before.*").distinct()
    return deduplicated.join(proper_prefixes, list(HASH_HALVES), "left_anti").drop(
        *HASH_HALVES
    )


def maximal_conversations(
    log: DataFrame, names: TurnColumns = TurnColumns()
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each conversation that is not a proper prefix of another.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Among duplicates, the
    smallest id is kept. See ``render_conversations`` for how nulls and duplicate rows are handled.
    """
    return _filter_maximal(
        _prefix_hashes(
            _assign_parts(_select_turns(log, names), TURNS_PER_PART), TURNS_PER_PART
        )
    )


def render_conversations(
    log: DataFrame,
    template: Template = CHATML,
    names: TurnColumns = TurnColumns(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    prompt_role: str = "user",
) -> DataFrame:
    """Render the maximal conversations of a log that has one row per turn.

    Returns ``conv_id``, ``part`` (0-based), the part's ``n_turns``, the conversation's ``n_parts`` and ``n_copies``,
    ``text`` and ``loss_spans``. Each loss span is a 0-based, end-exclusive range of code points covering the text of a
    ``trained_role`` turn and its end-of-turn marker.

    Conversations longer than ``turns_per_part`` turns are split into parts, so no task has to hold one in full. A row
    with ``n_parts > 1`` is a fragment whose context is in the preceding parts. Each part boundary advances to the next
    ``prompt_role`` turn if there is one before the following boundary, so a part has fewer than ``2 * turns_per_part``
    turns.

    Null text becomes an empty string, a null role becomes "unknown", and null turn numbers sort last. Rows with a null
    conversation id are dropped. Duplicate rows count once; distinct rows with the same turn number are all kept,
    ordered by content hash. Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    turns = _assign_parts(_select_turns(log, names), turns_per_part)
    n_parts_expr = f"int((n_turns - 1) div {turns_per_part}) + 1 AS n_parts"
    maximal = _filter_maximal(_prefix_hashes(turns, turns_per_part)).selectExpr(
        "conv_id", "n_copies", n_parts_expr
    )
    maximal = maximal.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
    # The grouping keys include the join keys, so the aggregation needs no extra shuffle.
    maximal_turns = _with_content_hash(
        _align_parts_to_role(turns, prompt_role).join(
            materialize(maximal, "maximal"), PART_KEY
        )
    )
    rendered_turn = struct(
        *TURN_ORDER,
        concat(lit(template.before_role), "role", lit(template.before_text)).alias(
            "head"
        ),
        concat("text", lit(template.after_text)).alias("body"),
        (col("role") == trained_role).alias("trained"),
    )
    sorted_turns = array_distinct(sort_array(collect_list(rendered_turn)))
    parts = maximal_turns.groupBy(*PART_KEY, "n_copies", "n_parts").agg(
        sorted_turns.alias("turns")
    )
    start = "done.length + length(turn.head)"
    end = "done.length + length(turn.head) + length(turn.body)"
    spans_expr = f"""aggregate(
        turns,
        struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
        (done, turn) -> struct(
            {end} AS length,
            IF(turn.trained, array_append(done.spans, struct({start} AS start, {end} AS end)), done.spans) AS spans),
        done -> done.spans)"""
    text_expr = "array_join(transform(turns, turn -> concat(turn.head, turn.body)), '')"
    count_exprs = "size(turns) AS n_turns", "n_parts", "n_copies"
    return parts.selectExpr(
        *PART_KEY, *count_exprs, f"{text_expr} AS text", f"{spans_expr} AS loss_spans"
    )
