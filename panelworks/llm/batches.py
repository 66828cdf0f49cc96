"""Running a NumPy kernel over a text column, in batches of about equal bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from panelworks.functions.sql import quoted
from panelworks.llm.arrays import offsets_from_sizes, from_binary

# Kernels make several temporary arrays per byte. At this size they stay in the processor's cache.
BATCH_BYTES = 512 << 10
# What a row weighs besides its text, so that a run of empty texts also ends a batch.
ROW_BYTES = 64

Kernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def column(name: str) -> Column:
    """A column by its literal name, which may hold dots or backticks."""
    return col(quoted(name))


def to_utf8_bytes(name: str) -> Column:
    """A text column's bytes; none for a null."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def balanced_slices(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut consecutive items into runs of about equal size. No run exceeds ``budget`` by more than its last item."""
    bounds = offsets_from_sizes(sizes)
    marks = np.linspace(0, bounds[-1], -(-bounds[-1] // budget), endpoint=False)
    cuts = np.unique([0, *np.searchsorted(bounds, marks), len(sizes)])
    return [slice(first, last) for first, last in pairwise(cuts.tolist())]


def with_kernel_columns(
    rows: DataFrame,
    text: str,
    make_kernel: Callable[[], Kernel],
    results: Mapping[str, pa.DataType],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns ``results``, replacing any of the same name, without a shuffle.

    Each task calls ``make_kernel`` once. The kernel gets UTF-8 texts as a binary array, with nulls as empty texts, and
    returns a value per text for each result. Only the text travels to Python, and only the results come back.
    """
    kinds = dict(results)

    def run(arrivals: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for arrived in arrivals:
            kernel = kernel or make_kernel()
            texts = arrived.cast(pa.large_binary())
            for batch in balanced_slices(
                np.diff(from_binary(texts)[1]) + ROW_BYTES, batch_bytes
            ):
                found = kernel(texts[batch])
                fields = [
                    pa.array(found[name]).cast(kind) for name, kind in kinds.items()
                ]
                yield pa.StructArray.from_arrays(fields, list(kinds))

    found = arrow_udf(run, from_arrow_schema(pa.schema(kinds)))(to_utf8_bytes(text))
    # As a generator, the function is not copied into each later filter on its results.
    return rows.drop(*kinds).select("*", inline(array(found)))


def pack_row(
    rows: DataFrame, without: tuple[str, ...] = ()
) -> tuple[Column, list[Column]]:
    """The caller's columns as one struct named ``row``, and the columns that unpack it again.

    Packed like this they cannot clash with an operator's working columns. Those named in ``without`` are left out.
    """
    names = [name for name in rows.columns if name.lower() not in without]
    packed = struct(*map(column, names)).alias("row")
    return packed, [col("row").getField(name).alias(name) for name in names]
