"""Streaming loads. Each micro-batch is processed by the same code as the batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelworks.jobs.ingest import ingest_daily
from panelworks.jobs.star import ARRAYS, FactLayout, StarSchema
from panelworks.operators.cleaning import filter_valid_rows
from panelworks.operators.dimension import BLOCK, BY_ARRIVAL, PAIR, first_rows
from panelworks.sources.store import Store, Table
from panelworks.streaming.sinks import start_idempotent_sink

# Every row that was the earliest received for its block at the time the stream processed it.
ARRIVALS = Table(
    "arrivals",
    {
        "census_id": "string",
        "received_at": "timestamp_ntz",
        "time": "timestamp_ntz",
        "adm_id": "string",
    },
    carried=True,
)


class LateDistrictError(RuntimeError):
    """A late-arriving row would have assigned a different district to an already registered block."""


def start_daily_ingest(
    deliveries: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream deliveries into the daily store. The latest delivery per path is used, regardless of processing order."""
    return start_idempotent_sink(
        deliveries,
        root,
        lambda batch, name: ingest_daily(batch, root, reload=False, name=name),
        trigger_interval,
    )


def _record_first_arrivals(batch: DataFrame, root: str) -> DataFrame:
    """Idempotently append a batch's new first arrivals to ``ARRIVALS`` and return the earliest row for each block."""
    store = Store(batch.sparkSession, root)
    with store.load() as load:
        existing_arrivals = store.read(ARRIVALS).drop("load")
        first_arrivals = first_rows(
            existing_arrivals.unionByName(
                filter_valid_rows(batch).select(*ARRIVALS.columns)
            ),
            BY_ARRIVAL,
        )
        load.carry(ARRIVALS)
        load.write(
            ARRIVALS,
            first_arrivals.join(existing_arrivals, list(ARRIVALS.columns), "left_anti"),
        )
    return first_rows(store.read(ARRIVALS), BY_ARRIVAL)


def start_star_load(
    rows: DataFrame,
    seed: DataFrame,
    root: str,
    layout: FactLayout = ARRAYS,
    trigger_interval: str | None = None,
    backlog: DataFrame | None = None,
    accept_late: bool = False,
) -> StreamingQuery:
    """Stream typed rows into a star schema. A new block is assigned the district of its earliest received row.

    Files need not arrive in ``received_at`` order. ``backlog`` is a stream over the same input whose key columns are
    read in full before any facts are loaded, so batch order and size do not affect district assignment.

    A late row that was received before its block's earliest known row and has a different district would require
    updating a dimension row, but those are immutable. It fails the stream with ``LateDistrictError``, or is recorded
    as a reject if ``accept_late`` is set.
    """
    arrivals_root = f"{root}/arrivals"
    if backlog is not None:
        start_idempotent_sink(
            backlog,
            arrivals_root,
            lambda batch, _: _record_first_arrivals(batch, arrivals_root),
        ).awaitTermination()

    def load_batch(batch: DataFrame, name: str) -> None:
        star = StarSchema(batch.sparkSession, root, layout, seed)
        arrivals = _record_first_arrivals(batch, arrivals_root)
        if star.store.finished() and not accept_late:
            registered = star.dimension().join(seed, BLOCK, "left_anti")
            if (
                late_row := arrivals.join(registered, BLOCK, "left_semi")
                .join(registered, PAIR, "left_anti")
                .first()
            ):
                raise LateDistrictError(
                    f"A block is registered under another district than its first row: {late_row}"
                )
        star.append_batch(batch, name, arrivals)

    return start_idempotent_sink(rows, root, load_batch, trigger_interval)
