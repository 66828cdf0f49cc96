"""Apply a NumPy kernel to each tile, a bounded-size group of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelworks.llm.arrays import run_starts
from panelworks.llm.scans import get_shuffle_partitions

TileKernel = Callable[[pa.Table], pa.Table]


def map_tiles(
    rows: DataFrame, keys: Sequence[str], kernel: TileKernel, schema: StructType | str
) -> DataFrame:
    """Group ``rows`` by the integer columns ``keys`` and apply ``kernel`` to each group.

    Unlike ``applyInArrow``, this sends many small tiles to Python in one batch. The partition count is fixed because
    a tile's cost is quadratic in its size, and AQE would otherwise coalesce partitions that look small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            starts = np.flatnonzero(
                np.logical_or.reduce(
                    [run_starts(table[key].to_numpy()) for key in keys]
                )
            )
            if results := [kernel(table[start:end]) for start, end in pairwise(starts)]:
                yield from pa.concat_tables(results).combine_chunks().to_batches()
            pending = table[starts[-1] :].to_batches()
        if pending:
            yield from kernel(pa.Table.from_batches(pending)).to_batches()

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)
