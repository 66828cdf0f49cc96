"""Exact top-k search over integer vectors stored as Parquet blocks in Hilbert curve order.

::

    folder/blocks/part-....parquet           a shard: one row per block, each in its own row group
    folder/zones/shard=3/part-....parquet    the zone maps and locations of that shard's blocks

A search is split into tiles, each pairing one query batch with one shard. A tile's task reads the shard's zone maps,
then only the row groups that could improve its results. Indexed vectors are never reshuffled.

Each batch first probes its own range of the curve and a few other shards. Those hits tighten its score windows, so the
many remaining tiles prune more blocks and return few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    stddev_pop,
)

from panelworks.folders import Folder, resolve_filesystem, materialize
from panelworks.llm.arrays import (
    matrix_from_binary,
    matrix_to_binary,
    owners_of,
    concat_ranges,
)
from panelworks.llm.hilbert import Grid
from panelworks.llm.zone_maps import (
    UNBOUNDED,
    VectorRows,
    ScoreWindows,
    ZoneMaps,
    search_blocks,
)

# The grid spans this many standard deviations each side of the mean, so outliers do not force the rest into one cell.
GRID_DEVIATIONS = 4
# Tiles are hash-partitioned. Assigning several to each task reduces skew.
TILES_PER_TASK = 4

_ZONE_COLUMNS = (
    "shard int, least_id bigint, low binary, high binary, label_set array<bigint>"
)
_ROW_COLUMNS = {"ids": "<i8", "labels": "<i8", "vectors": "<i4"}


@dataclass(frozen=True)
class BlockLayout:
    """Size limits that bound memory and work per task. They do not affect results.

    Attributes:
        block_rows: Rows per block. They share a zone map and are read or skipped together.
        shard_rows: Approximate maximum number of rows searched per tile.
        batch_queries: Approximate maximum number of queries per tile.
    """

    block_rows: int = 1024
    shard_rows: int = 1 << 20
    batch_queries: int = 1024


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert integer lists to the rows of a zero-padded matrix."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int32)
    matrix[owners_of(lengths), concat_ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _to_vector_rows(table: pa.Table, dimensions: int) -> VectorRows:
    vectors = _to_padded_matrix(table["vector"].combine_chunks(), dimensions)
    return VectorRows(table["id"].to_numpy(), table["label"].to_numpy(), vectors)


def _fit_grid(rows: DataFrame) -> Grid:
    """Fit a grid to the vectors. Collects one row of statistics per dimension to the driver."""
    by_dimension = rows.selectExpr("posexplode(vector) AS (dimension, value)").groupBy(
        "dimension"
    )
    stats = by_dimension.agg(
        *(agg_fn("value") for agg_fn in (F.min, F.max, avg, stddev_pop))
    ).collect()
    _, mins, maxs, means, stddevs = np.array(sorted(stats) or [[0] * 5], float).T
    max_abs = int(np.abs([mins, maxs]).max())
    if 2 * len(mins) * max_abs**2 >= UNBOUNDED:
        raise ValueError(
            "these vectors are so long that their scores do not fit in 64 bits; use a smaller scale"
        )
    corner = np.maximum(mins, np.floor(means - GRID_DEVIATIONS * stddevs))
    return Grid(
        corner,
        (np.minimum(maxs, np.ceil(means + GRID_DEVIATIONS * stddevs)) - corner).max()
        + 1,
    )


def _curve_key(grid: Grid) -> Column:
    def compute_keys(vectors: pa.Array) -> pa.Array:
        return matrix_to_binary(
            grid.keys(_to_padded_matrix(vectors, len(grid.corner)))
        ).cast(pa.binary())

    return arrow_udf(compute_keys, "binary")("vector")


def _partition_by_curve(
    rows: DataFrame, grid: Grid, num_partitions: int, output_col: str
) -> DataFrame:
    """Range-partition by Hilbert key, adding the partition id as ``output_col``. Ids split up duplicate vectors."""
    partitioned = rows.withColumn("place", _curve_key(grid)).repartitionByRange(
        num_partitions, "place", "id"
    )
    return (
        partitioned.sortWithinPartitions("place", "id")
        .withColumn(output_col, spark_partition_id())
        .drop("place")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        aligned_end = table.num_rows - table.num_rows % block_rows
        yield from (
            table.slice(start, block_rows)
            for start in range(0, aligned_end, block_rows)
        )
        pending = (
            table.slice(aligned_end).to_batches()
            if aligned_end < table.num_rows
            else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


class _Shard(ExitStack):
    """Task-local shard reader that loads ``zones`` eagerly and blocks on demand."""

    def __init__(self, folder: str, number: int) -> None:
        super().__init__()
        fs, path = resolve_filesystem(f"{folder}/zones/shard={number}")
        table = pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
        low, high = (matrix_from_binary(table[name], "<i4") for name in ("low", "high"))
        self.zones = ZoneMaps(
            low, high, table["least_id"].to_numpy(), table["label_set"].to_numpy()
        )
        self.blocks_read = 0
        self._places = list(zip(table["file"].to_pylist(), table["row"].to_pylist()))
        self._files: dict[str, pq.ParquetFile] = {}

    def read(self, block_index: int) -> VectorRows:
        uri, row_group = self._places[block_index]
        if uri not in self._files:
            fs, path = resolve_filesystem(uri)
            self._files[uri] = self.enter_context(pq.ParquetFile(path, filesystem=fs))
        (block,) = (
            self._files[uri]
            .read_row_group(row_group, list(_ROW_COLUMNS), use_threads=False)
            .to_pylist()
        )
        ids, labels, vectors = (
            np.frombuffer(block[name], dtype) for name, dtype in _ROW_COLUMNS.items()
        )
        self.blocks_read += 1
        return VectorRows(ids, labels, vectors.reshape(len(ids), -1))


@dataclass(frozen=True, eq=False)
class BlockIndex:
    """A persisted block index. ``blocks_met`` and ``blocks_read`` track zone map pruning across all tiles so far."""

    folder: str
    shards: list[int]
    grid: Grid
    layout: BlockLayout
    blocks_met: Accumulator
    blocks_read: Accumulator

    @classmethod
    def write(
        cls, rows: DataFrame, folder: str, layout: BlockLayout = BlockLayout()
    ) -> BlockIndex:
        """Index a materialized table of unique ``id``, ``label`` (both long) and integer ``vector``, with no nulls."""
        spark = rows.sparkSession
        grid = _fit_grid(rows)
        block_rows = layout.block_rows
        sc = spark.sparkContext
        dimensions = len(grid.corner)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _iter_blocks(batches, block_rows):
                block = _to_vector_rows(table, dimensions)
                bounds = [
                    [bound.tobytes()]
                    for bound in (block.vectors.min(axis=0), block.vectors.max(axis=0))
                ]
                zone_map = [
                    table["shard"][:1].combine_chunks(),
                    [block.ids.min()],
                    *bounds,
                    [np.unique(block.labels)],
                ]
                names = ["shard", "least_id", "low", "high", "label_set", *_ROW_COLUMNS]
                yield pa.record_batch(
                    [*zone_map, *([values.tobytes()] for values in block)], names
                )

        num_shards = max(
            sc.defaultParallelism, math.ceil(rows.count() / layout.shard_rows)
        )
        schema = ", ".join(
            [_ZONE_COLUMNS, *(f"{name} binary" for name in _ROW_COLUMNS)]
        )
        blocks = _partition_by_curve(rows, grid, num_shards, "shard").mapInArrow(
            serialize_blocks, schema
        )
        blocks.write.option("parquet.block.row.count.limit", 1).parquet(
            f"{folder}/blocks", compression="zstd"
        )
        location_exprs = "_metadata.file_path AS file", "_metadata.row_index AS row"
        zones = (
            spark.read.schema(_ZONE_COLUMNS)
            .parquet(f"{folder}/blocks")
            .selectExpr("*", *location_exprs)
        )
        zones.write.partitionBy("shard").parquet(f"{folder}/zones")
        root = Folder(spark, folder)
        shard_ids = [
            int(name.removeprefix("shard="))
            for name in root.names("zones")
            if name.startswith("shard=")
        ]
        return cls(
            root.uri().rstrip("/"),
            shard_ids,
            grid,
            layout,
            sc.accumulator(0),
            sc.accumulator(0),
        )

    def _search_tiles(
        self, tiles: DataFrame, num_tiles: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` hits per window in each (``batch``, ``shard``) tile. ``num_tiles`` is an estimate."""
        folder = self.folder
        dimensions = len(self.grid.corner)
        total_acc = self.blocks_met
        read_acc = self.blocks_read

        def search_tile(tile: pa.Table) -> pa.Table:
            queries = _to_vector_rows(tile, dimensions)
            window_lists = tile["windows"].combine_chunks()
            win_ids, low, high = (
                field.to_numpy() for field in window_lists.flatten().flatten()
            )
            windows = ScoreWindows(
                owners_of(window_lists.value_lengths().to_numpy()), low, high
            )
            with _Shard(folder, tile["shard"][0].as_py()) as shard:
                hits = search_blocks(
                    queries, windows, shard.zones, shard.read, k, same_label
                )
            total_acc.add(len(shard.zones.low))
            read_acc.add(shard.blocks_read)
            query_ids = queries.ids[windows.query[hits.window]]
            return pa.table(
                {
                    "query_id": query_ids,
                    "window": win_ids[hits.window],
                    "id": hits.id,
                    "score": hits.score,
                }
            )

        tasks = max(
            num_tiles // TILES_PER_TASK,
            min(num_tiles, tiles.sparkSession.sparkContext.defaultParallelism),
            1,
        )
        grouped = tiles.repartition(tasks, "batch", "shard").groupBy("batch", "shard")
        return grouped.applyInArrow(
            search_tile, "query_id bigint, window bigint, id bigint, score bigint"
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window of each query, ordered by descending score and then by id.

        ``queries`` is a materialized table like the indexed one, plus a non-empty ``windows`` array: structs of a
        ``window`` id and ``low`` and ``high`` scores, all long. Hits have the query's label if ``same_label``, and a
        different one otherwise. The columns are ``query_id``, ``window``, ``id``, ``score`` and ``rank`` (1-based).
        """

        def select_top_k(hits: DataFrame) -> DataFrame:
            rank_expr = "row_number() OVER (PARTITION BY query_id, window ORDER BY score DESC, id) AS rank"
            return hits.selectExpr("*", rank_expr).filter(f"rank <= {k}")

        # Queries that are close on the curve read mostly the same blocks, so batch them together.
        num_batches = max(math.ceil(queries.count() / self.layout.batch_queries), 1)
        num_shards = len(self.shards)
        batched = materialize(
            _partition_by_curve(queries, self.grid, num_batches, "batch"), "queries"
        )
        all_shards = posexplode(lit(np.array(sorted(self.shards), np.int32))).alias(
            "place", "shard"
        )
        stride = math.isqrt(num_shards) or 1
        is_probe = f"(place - (2L * batch + 1) * {num_shards} div {2 * num_batches}) % {stride} = 0"
        probe_tiles = batched.select("*", all_shards).filter(is_probe)
        hits = self._search_tiles(
            probe_tiles, num_batches * num_shards // stride, k, same_label
        )
        hits = materialize(select_top_k(hits), "hits")

        kth_hits = hits.filter(f"rank = {k}").groupBy(col("query_id").alias("id"))
        min_scores = kth_hits.agg(
            expr("map_from_entries(collect_list(struct(window, score))) AS floors")
        )
        bounds = "transform(windows, old -> struct(old.window, greatest(old.low, floors[old.window]) AS low, old.high))"
        narrowed = (
            batched.join(min_scores, "id", "left")
            .withColumn("windows", expr(bounds))
            .drop("floors")
        )
        rest = narrowed.select("*", all_shards).filter(f"NOT {is_probe}")
        return select_top_k(
            hits.drop("rank").union(
                self._search_tiles(rest, num_batches * num_shards, k, same_label)
            )
        )
