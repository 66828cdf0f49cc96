"""Exactly-once streaming sinks that write to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from panelworks.sources.store import Store, Table


def start_idempotent_sink(
    stream: DataFrame,
    root: str,
    load_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``load_batch`` with each micro-batch and its load name, skipping loads that are already committed.

    The query processes the available data and stops, unless given a ``trigger_interval`` such as ``"5 minutes"``.
    Its progress, and any aggregation state in ``update`` output mode, are checkpointed under the store root.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if not Store(batch.sparkSession, root).has(name):
            load_batch(batch, name)
        elif output_mode == "update":
            # Spark saves aggregation state only when the batch is computed, so force it with a no-op write.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/_progress")
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


@dataclass(frozen=True)
class UpdatedTable:
    """A merge-on-read table for a streaming aggregation. Updates are appended; reads return the latest row per ``key``.

    Running totals are kept in Spark's state store, so a batch never reads this table.
    """

    table: Table
    key: tuple[str, ...]

    def append(self, updates: DataFrame, root: str, name: str) -> None:
        with Store(updates.sparkSession, root).load(name) as load:
            load.write(self.table, updates)

    def start(
        self, aggregate: DataFrame, root: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_idempotent_sink(
            aggregate,
            root,
            lambda updates, name: self.append(updates, root, name),
            trigger_interval,
            "update",
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Return the latest row for each key. Filters on the key are pushed down to the scan."""
        store = Store(spark, root)
        loads = store.finished()
        value_columns = [name for name in self.table.columns if name not in self.key]
        rows = store.read(self.table, loads)
        if len(loads) > 1:
            rows = rows.groupBy(*self.key).agg(
                *(max_by(name, "load").alias(name) for name in value_columns)
            )
        return rows.select(*self.table.columns)

    def compact(self, spark: SparkSession, root: str) -> None:
        """Keep only the latest row per key, making earlier loads obsolete. Run only while the stream is stopped."""
        with Store(spark, root).rewrite() as load:
            load.write(self.table, self.read(spark, root))
