"""Size-based assignment of files to tasks.

A file is normally parsed whole by one task, so its text is never shuffled and its rows end up in one output file. Only
files larger than ``spark.sql.files.maxPartitionBytes`` are split into contiguous byte ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelworks.functions.sql import quoted, with_expressions
from panelworks.operators.numbering import running_total
from panelworks.operators.partitions import task_count
from panelworks.session import get_setting_bytes

# Estimated cost of opening a file, in bytes read. Prevents assigning too many small files to one task.
OPENING_BYTES = 64 << 10
# Minimum input size that justifies a separate task, even if cores are idle.
MIN_TASK_BYTES = 1 << 20


def get_split_bytes(spark: SparkSession) -> int:
    """Return the split size in bytes, which is also the threshold above which a file is split."""
    return get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")


def split_oversized_files(
    files: DataFrame,
    size: str,
    to_blocks: Callable[[DataFrame], DataFrame],
    id_cols: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Read non-splittable files, such as binary values or compressed members, into blocks.

    ``to_blocks`` converts files to blocks with an ``offset`` and their file's ``id_cols``. Blocks are not shuffled if
    the file's ``size`` (a SQL expression) is within the split size. Blocks of larger files are repartitioned across
    ``num_tasks`` tasks in contiguous ranges. ``files`` is scanned twice, once for each case.
    """
    split_bytes = get_split_bytes(files.sparkSession)
    num_tasks = num_tasks or task_count(files)
    partition_id = expr(
        f"int(pmod(hash({', '.join(map(quoted, id_cols))}) + offset div {split_bytes}, {num_tasks}))"
    )
    shuffled_blocks = to_blocks(
        files.filter(f"{size} > {split_bytes}")
    ).repartitionById(num_tasks, partition_id)
    return to_blocks(
        files.filter(f"{size} <= {split_bytes} OR {size} IS NULL")
    ).unionByName(shuffled_blocks)


class FileLayout(NamedTuple):
    """Files with their cumulative starting byte offsets in ``position``. Each task covers one contiguous byte range."""

    files: DataFrame
    tasks: int
    task_bytes: int

    def deal(self, rows: DataFrame, position: str = "position") -> DataFrame:
        """Range-partition work items by the SQL expression ``position`` and sort by it within each partition."""
        partitioned = rows.repartitionById(
            self.tasks, expr(f"int(({position}) div {self.task_bytes})")
        )
        return partitioned.sortWithinPartitions(expr(position))


def plan_file_layout(files: DataFrame, order: Sequence[str], size: str) -> FileLayout:
    """Balance files across tasks by the SQL expression ``size``. Files adjacent in ``order`` usually share a task."""
    spark = files.sparkSession
    weight = f"({size} + {OPENING_BYTES})"
    end_offsets, total = running_total(
        files, list(dict.fromkeys([*order, *files.columns])), weight, "position"
    )
    task_bytes = min(
        get_split_bytes(spark),
        max(total // spark.sparkContext.defaultParallelism + 1, MIN_TASK_BYTES),
    )
    start_offsets = with_expressions(end_offsets, {"position": f"position - {weight}"})
    return FileLayout(start_offsets, max(math.ceil(total / task_bytes), 1), task_bytes)
