"""Utilities for sizing and balancing partitions, and for applying a Python function to individual files or pages."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from panelworks.folders import materialize
from panelworks.functions.sql import quoted
from panelworks.session import get_setting_bytes

SPLIT_BYTES = 64 << 20
# Sentinel that Spark reports for an input of unknown size.
UNKNOWN_BYTES = 2**63 - 1
MIN_FILE_BYTES = 4 << 20
MAX_SEQUENCE_LENGTH = 65_536
OUTPUT_BATCH_BYTES = 8 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_splits(rows: DataFrame, split_bytes: int | None = None) -> int:
    """Estimate the number of input splits from the total size of the source files of ``rows``."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
    return sum(size for size in sizes if size < UNKNOWN_BYTES) // (
        split_bytes or SPLIT_BYTES
    )


def task_count(rows: DataFrame, split_bytes: int | None = None) -> int:
    """Return the target number of tasks: one per core plus one per input split."""
    return rows.sparkSession.sparkContext.defaultParallelism + input_splits(
        rows, split_bytes
    )


def spread(rows: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition by SQL expressions into ``task_count`` partitions, rounded up to a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        cores * math.ceil(task_count(rows) / cores), *map(expr, partition_exprs)
    )


def materialize_summary(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce an aggregate based on its input size and ``materialize`` it, avoiding one file per shuffle partition."""
    task_bytes = get_setting_bytes(
        rows.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return materialize(
        rows.coalesce(task_count(rows, max(task_bytes, MIN_FILE_BYTES))), label
    )


def repartition_for_explode(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise size partitions for the unexploded rows."""
    spark = rows.sparkSession
    num_partitions = min(
        4 * input_splits(rows), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *partition_cols
    )


def explode_range(
    rows: DataFrame, first: str, last: str, name: str, rebalance: bool = False
) -> DataFrame:
    """Explode each row into one per integer from ``first`` to ``last`` (SQL expressions, inclusive), as ``name``.

    Long ranges are chunked first to bound the array size. ``rebalance`` also distributes the chunks of a range across
    tasks.
    """
    keep_cols = [quoted(column) for column in rows.columns if column != name]
    chunk_starts = f"IF({first} <= {last}, sequence(bigint({first}), bigint({last}), {MAX_SEQUENCE_LENGTH}), NULL)"
    chunks = rows.selectExpr(
        *keep_cols, f"{last} AS _last", f"explode({chunk_starts}) AS _first"
    )
    if rebalance:
        chunks = repartition_for_explode(chunks)
    chunk_range = f"sequence(_first, least(_first + {MAX_SEQUENCE_LENGTH - 1}, _last))"
    return chunks.selectExpr(*keep_cols, f"explode({chunk_range}) AS {quoted(name)}")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by a non-null ``key`` into tables of about ``rows`` rows, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for chunk in (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    ):
        last_key = chunk[key][-1]
        last_key_start = chunk[key].index(last_key).as_py()
        if last_key_start or (pending and pending[-1][key][-1] != last_key):
            yield pa.Table.from_batches(
                [*pending, chunk.slice(0, last_key_start)]
            ).combine_chunks()
            pending = []
        pending.append(chunk.slice(last_key_start))
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def flat_map(
    rows: DataFrame,
    helper: Callable[..., Iterable[tuple]],
    arguments: Sequence[str],
    keep: Sequence[str],
    results: Mapping[str, pa.DataType],
) -> DataFrame:
    """Call ``helper`` on each row's ``arguments`` columns and emit the ``keep`` columns plus each tuple it yields.

    Intended for rows that hold a whole file or page. Output is flushed in small batches, however much one row yields.
    """
    keep, result_types = list(keep), dict(results)

    def to_batch(
        source: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(row_indices, pa.int64())
        columns = [source[name].take(indices) for name in keep]
        columns += [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*records), result_types.values())
        ]
        return pa.RecordBatch.from_arrays(columns, [*keep, *result_types])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for row_index in range(batch.num_rows):
                for record in helper(
                    *(batch[name][row_index].as_py() for name in arguments)
                ):
                    row_indices.append(row_index)
                    records.append(record)
                    buffered_bytes += sum(
                        len(value)
                        for value in record
                        if isinstance(value, (str, bytes))
                    )
                    if buffered_bytes > OUTPUT_BATCH_BYTES:
                        yield to_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield to_batch(batch, row_indices, records)

    schema = StructType(
        [rows.schema[name] for name in keep]
        + from_arrow_schema(pa.schema(result_types)).fields
    )
    return rows.selectExpr(*map(quoted, dict.fromkeys([*keep, *arguments]))).mapInArrow(
        process_partition, schema
    )
