"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelworks.folders import materialize
from panelworks.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    owners_of,
    concat_ranges,
    to_binary,
)
from panelworks.llm.batches import (
    ROW_BYTES,
    balanced_slices,
    column,
    to_utf8_bytes,
    pack_row,
)
from panelworks.llm.encoders import ENCODER_BATCH_BYTES, Encoder, load_vocabulary
from panelworks.llm.length_patterns import Pattern, plan_patterns
from panelworks.llm.scans import hash_bucket, running_totals
from panelworks.operators.numbering import number_distinct_rows, running_total

# Pieces per window for ordered packing. Large enough that nearly every sequence is full.
WINDOW_PIECES = 32_768
INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
MAX_STRIDE_CANDIDATES = 256


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    The remainder goes in the first piece. Returns the id, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``end_id``. Null ids and duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    vocabulary = load_vocabulary(tokenizer)

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> pa.RecordBatch:
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        piece_counts = token_counts // capacity + 1
        first_length = token_counts % capacity + 1
        doc_index = owners_of(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        length = np.where(piece_index == 0, first_length[doc_index], capacity)
        start = first_length[doc_index] + piece_index * capacity - length
        pieces = to_binary(token_ids, offsets_from_sizes(length)).cast(pa.binary())
        columns = [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            length,
            pieces,
        ]
        return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for row_slice in balanced_slices(
                np.diff(from_binary(batch["text"])[1]) + ROW_BYTES, ENCODER_BATCH_BYTES
            ):
                yield split_into_pieces(
                    batch["id"][row_slice], *encoder.ids(batch["text"][row_slice])
                )

    texts = documents.select(
        column(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _places(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build the lookup table that assigns pieces to sequences.

    For each size, pieces with a rank in (``first``, ``end``] fill consecutive sequences, ``each`` per sequence.
    """
    rows = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan.items():
        for size, count in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned_counts[size],
                    assigned_counts[size] + count * repeats,
                    count,
                    next_sequence_id,
                )
            )
            assigned_counts[size] += count * repeats
        next_sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.table(list(columns), ["size", "first", "end", "each", "first_sequence"])


def _stride_discrepancy(stride: int, total: int) -> int:
    """Sum the Euclidean algorithm's quotients, which bounds the discrepancy of ``stride`` multiples mod ``total``."""
    return (
        total // stride + _stride_discrepancy(total % stride, stride) if stride else 0
    )


def interleave_index(index: Column, total: int) -> Column:
    """Permute indices 0 to ``total`` - 1 so that any contiguous range of new indices covers the old ones evenly.

    Consecutive new indices map to old indices about ``total * INVERSE_GOLDEN_RATIO`` apart, modulo ``total``.
    """
    candidates = (
        round(total * INVERSE_GOLDEN_RATIO) + delta
        for delta in range(MAX_STRIDE_CANDIDATES)
    )
    stride = min(
        (step for step in candidates if math.gcd(step, total) == 1),
        key=lambda step: _stride_discrepancy(step, total),
    )
    return (index.cast("decimal(19, 0)") * pow(stride, -1, total) % total).cast(
        "bigint"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset``, the piece's token offset within its sequence.

    Only the length histogram is collected to the driver. ``plan_patterns`` turns it into a lookup table whose size
    depends only on the capacity. Pieces are assigned by their rank among pieces of the same length, ordered by a hash
    of ``keys``, so the result is independent of partitioning and frequent lengths are spread across all tasks.
    Patterns are interleaved, so a long range of sequence ids has roughly the same document mix as the full table.

    Pieces whose length is null or outside 1 to ``capacity`` get nulls. Duplicate rows and rows with null keys are each
    packed, empty input returns no rows, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    row, unpacked_columns = pack_row(pieces, without=("sequence_id", "offset"))
    size = when(
        column(length_column).between(1, capacity), column(length_column).cast("bigint")
    )
    key_hash = xxhash64(*map(column, keys)).alias("draw")
    materialized = materialize(
        pieces.select(
            row, column(length_column).alias("length"), size.alias("size"), key_hash
        ),
        "pieces",
    )

    length_counts = dict(materialized.groupBy("size").count().collect())
    plan = plan_patterns(
        np.array([length_counts.get(size, 0) for size in range(capacity + 1)])
    )

    valid_pieces = materialized.filter("size IS NOT NULL").withColumn(
        "bucket", hash_bucket(spark, col("draw"))
    )
    ranked = running_totals(valid_pieces, "size", "bucket", ["draw"], {"rank": lit(1)})
    sequence_index = expr("first_sequence + (rank - first - 1) div each")
    assigned = (
        ranked.join(broadcast(spark.createDataFrame(_places(plan))), "size")
        .filter("rank > first AND rank <= end")
        .withColumn(
            "sequence_id",
            interleave_index(sequence_index, max(sum(map(int, plan.values())), 1)),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    packed = assigned.select(*unpacked_columns, "sequence_id", offset.alias("offset"))
    return packed.unionByName(
        materialized.filter("size IS NULL").select(*unpacked_columns),
        allowMissingColumns=True,
    )


def pack_window(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. Sequences are ordered by token-weighted mean input position."""
    plan = plan_patterns(np.bincount(lengths, minlength=capacity + 1))
    slot_lengths = np.concatenate(
        [np.tile(pattern, repeats) for pattern, repeats in plan.items()]
    )
    slot_counts = np.repeat([len(pattern) for pattern in plan], list(plan.values()))
    slot_sequences = owners_of(slot_counts)
    starts = offsets_from_sizes(slot_lengths)[:-1]
    slots = np.empty(len(lengths), int)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(slot_lengths, kind="stable")
    sequence_ids = slot_sequences[slots]
    mean_positions = np.bincount(
        sequence_ids, lengths * np.arange(len(lengths))
    ) / np.bincount(sequence_ids, lengths)
    return (
        mean_positions.argsort(kind="stable").argsort()[sequence_ids],
        starts[slots] - starts[offsets_from_sizes(slot_counts)[sequence_ids]],
    )


def pack_in_order(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[str],
    window_pieces: int = WINDOW_PIECES,
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each ``serial``, preserving ``order`` across windows.

    Each window of ``window_pieces`` pieces is packed independently in a task and takes the next range of sequence ids,
    so the sequences up to any window boundary contain exactly the pieces up to that boundary. ``order`` must have no
    ties, and every ``length`` must fit within the capacity.
    """
    schema = {
        "window": "int",
        "serial": "bigint",
        "sequence": "bigint",
        "offset": "bigint",
    }

    def assign_sequences(window: pa.Table) -> pa.Table:
        window = window.sort_by("position")
        sequence_ids, offsets = pack_window(window["length"].to_numpy(), capacity)
        return pa.table(
            [window["window"], window["serial"], sequence_ids, offsets], list(schema)
        )

    projected = pieces.select(*dict.fromkeys([*order, "serial", "length"]))
    numbered, num_pieces = number_distinct_rows(projected, order, "position")
    windows = numbered.selectExpr(
        f"int((position - 1) div {window_pieces}) AS window",
        "position",
        "serial",
        "length",
    )
    grouped = windows.repartitionById(
        max(math.ceil(num_pieces / window_pieces), 1), "window"
    ).groupBy("window")
    assigned = materialize(
        grouped.applyInArrow(
            assign_sequences, ", ".join(map(" ".join, schema.items()))
        ),
        "places",
    )
    sequence_counts = assigned.groupBy("window").agg(
        expr("max(sequence) + 1 AS sequences")
    )
    window_ends = running_total(sequence_counts, ["window"], "sequences", "end").rows
    return assigned.join(window_ends, "window").selectExpr(
        "serial", "end - sequences + sequence AS sequence_id", "offset"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: Column | None = None,
    window_pieces: int = WINDOW_PIECES,
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add ``sequence_id`` and ``offset``. Tokens are computed once and shuffled once.

    If ``order`` is given (e.g. a mixture slot), sequences follow it as described in ``pack_in_order``, with nulls first
    and ties broken by id. Otherwise ``pack_pieces`` builds one global plan. Null, empty and very long texts, null ids
    and duplicate rows are handled as in ``tokenize_into_pieces``. Other columns are dropped, and empty input returns
    no rows.
    """
    key = struct(
        column(id_column).alias("id"),
        (lit(0) if order is None else order).alias("order"),
    )
    texts = documents.select(key.alias("key"), to_utf8_bytes(text_column).alias("text"))
    pieces = tokenize_into_pieces(texts, tokenizer, capacity, end_id, "key").selectExpr(
        "key.*", "* EXCEPT (key)"
    )
    # The surrogate key distinguishes duplicate rows. Materialize it so that every task reads the same values.
    pieces = materialize(
        pieces.withColumn("serial", monotonically_increasing_id()), "tokens"
    )
    if order is None:
        assignments = pack_pieces(
            pieces.drop("ids", "start"), capacity, ["id", "piece"]
        )
    else:
        assignments = pack_in_order(
            pieces, capacity, ["order", "id", "piece", "serial"], window_pieces
        )
    packed = pieces.join(
        assignments.select("serial", "sequence_id", "offset"), "serial"
    )
    return packed.drop("serial", "order").withColumnRenamed("id", id_column)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks.

    Unassigned pieces are dropped, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    piece = struct("offset", column(id_column).alias("id"), "length", "ids")
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(sort_array(collect_list(piece)).alias("pieces")).select(
        "sequence_id",
        aggregate(
            "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
        ).alias("ids"),
        col("pieces.id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
