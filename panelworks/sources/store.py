"""Parquet tables written in atomic loads, so an interrupted or retried job never exposes partial output.

::

    root/load=3/table=pop_detail/part-....parquet
    root/_finished/3.NAME

A load writes its tables to its own folder, then creates an empty commit marker; readers see only committed loads.
The store is append-only: a later load supersedes earlier rows by recording the same source again. Only one writer is
supported at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col

from panelworks.folders import Folder
from panelworks.functions.sql import literal, quoted
from panelworks.operators.joins import lookup_join
from panelworks.session import (
    CODEGEN_SETTINGS,
    ARROW_BATCH_SETTINGS,
    temporary_settings,
)

_FINISHED = "_finished"
_REWRITE = "_rewrite"
CARRY_AFTER_LOADS = 8


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, its columns with their SQL types, and its partition columns.

    Set ``carried`` to periodically snapshot a small table that every load reads. See ``Load.carry``.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    carried: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        columns = (
            f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def _append(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    with temporary_settings(rows.sparkSession, CODEGEN_SETTINGS | ARROW_BATCH_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(
            path, mode="append", compression="snappy"
        )


class Load:
    """The writes of one run, committed atomically when the ``Store.load`` block exits."""

    def __init__(
        self, store: Store, number: int, previous_loads: Sequence[int]
    ) -> None:
        self.store = store
        self.number = number
        self.earlier = list(previous_loads)
        self._path = f"{store.root}/load={number}"

    def write(self, table: Table, rows: DataFrame) -> None:
        """Select the table's columns from ``rows`` and append them to this load."""
        _append(
            rows.selectExpr(*map(quoted, table.columns)),
            f"{self._path}/table={table.name}",
            table.partition_by,
        )

    def write_split(self, rows: DataFrame, routes: Mapping[Table, str]) -> None:
        """Route each row to the first table whose SQL condition it matches, in a single pass over ``rows``.

        At most one of the tables may be partitioned. Each table's files also contain the others' columns as nulls.
        """
        partition_columns = [name for table in routes for name in table.partition_by]
        branches = " ".join(
            f"WHEN {condition} THEN {literal(table.name)}"
            for table, condition in routes.items()
        )
        tables_by_column: dict[str, list[str]] = {}
        for table in routes:
            for name in table.columns:
                tables_by_column.setdefault(quoted(name), []).append(
                    literal(table.name)
                )
        columns = (
            f"IF(`table` IN ({', '.join(tables)}), {name}, NULL) AS {name}"
            for name, tables in tables_by_column.items()
        )
        routed = rows.selectExpr("*", f"CASE {branches} END AS `table`").selectExpr(
            "`table`", *columns
        )
        _append(routed, self._path, ["table", *partition_columns])

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this load's uncommitted writes."""
        return self.store.read(table).unionByName(self.store.read(table, [self.number]))

    def carry(self, table: Table) -> None:
        """Every few loads, snapshot a ``carried`` table's committed rows into this load so readers skip older loads."""
        if len(self.store.since_copy(table)[1]) >= CARRY_AFTER_LOADS:
            _append(
                self.store.read(table).hint("rebalance"),
                f"{self._path}/earlier-{table.name}",
                [],
            )


class Store:
    """A folder of tables whose writes are committed together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if set(str(root)) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would take {root} for a pattern; a store needs a plain path"
            )
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def _markers(self) -> dict[int, str]:
        markers = (name.partition(".") for name in self._folder.names(_FINISHED))
        return dict(
            sorted(
                (int(number), unquote(name))
                for number, _, name in markers
                if number.isdigit()
            )
        )

    def finished(self) -> dict[int, str]:
        """Return committed loads as ``{number: name}``, oldest first, starting at the latest ``rewrite``."""
        loads = self._markers()
        start = max(
            (number for number, name in loads.items() if name == _REWRITE), default=0
        )
        return {number: name for number, name in loads.items() if number >= start}

    def has(self, name: str) -> bool:
        """Return whether a load with this name has ever been committed."""
        return name in self._markers().values()

    def started(self) -> list[int]:
        """Return the number of every load that has a folder, committed or not."""
        return sorted(
            int(name.removeprefix("load="))
            for name in self._folder.names()
            if name.startswith("load=")
        )

    @contextmanager
    def load(self, name: str = "load") -> Iterator[Load]:
        """Begin a load. It is committed only if the block exits without an error."""
        previous_loads = self.finished()
        number = max([0, *previous_loads, *self.started()]) + 1
        self._folder.create(f"load={number}/_STARTED")
        yield Load(self, number, list(previous_loads))
        if self.finished() != previous_loads:
            raise RuntimeError(
                f"Another writer changed {self.root} during load {number}; run the job again"
            )
        self._folder.create(f"{_FINISHED}/{number}.{quote(name, safe='')}")

    def since_copy(self, table: Table) -> tuple[str | None, list[int]]:
        """Return the path of the table's latest snapshot, if any, and the committed loads it does not include."""
        loads = list(self.finished())
        for index in reversed(range(len(loads)) if table.carried else []):
            if self._folder.exists(
                snapshot_folder := f"load={loads[index]}/earlier-{table.name}"
            ):
                return f"{self.root}/{snapshot_folder}", loads[index:]
        return None, loads

    def read(self, table: Table, loads: Iterable[int] | None = None) -> DataFrame:
        """Read a table from the given loads (default: all committed loads), with each row's ``load`` number."""
        snapshot_path, loads = (
            self.since_copy(table) if loads is None else (None, loads)
        )
        folders = (f"load={number}/table={table.name}" for number in loads)
        rows = self.read_folders(table, filter(self._folder.exists, folders))
        return (
            rows
            if snapshot_path is None
            else rows.unionByName(
                self.spark.read.schema(rows.schema).parquet(snapshot_path)
            )
        )

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read a table from the given folders, which are relative to the store root."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return table.empty(self.spark).selectExpr("*", "0 AS load")
        rows = (
            self.spark.read.schema(f"{table.schema}, load int")
            .option("basePath", self.root)
            .parquet(*paths)
        )
        # Partition paths do not distinguish an empty string from null.
        string_partition_columns = {
            name for name in table.partition_by if table.columns[name] == "string"
        }
        columns = (
            (
                f"coalesce({name}, '') AS {name}"
                if name in string_partition_columns
                else quoted(name)
            )
            for name in table.columns
        )
        return rows.selectExpr(*columns, "load")

    def read_current(self, table: Table, ledger: Table) -> DataFrame:
        """Read a table without superseded rows, keeping the latest load recorded in ``ledger`` for each ``source``."""
        loads = list(self.finished())
        if len(loads) < 2:
            return self.read(table, loads).drop("load")
        is_replaced = col("load") < F.max("load").over(Window.partitionBy("source"))
        source_loads = (
            self.read(ledger)
            .select("source", "load")
            .distinct()
            .withColumn("is_replaced", is_replaced)
        )
        load_states = (
            source_loads.groupBy("load")
            .agg(bool_and("is_replaced"), bool_or("is_replaced"))
            .collect()
        )
        rows = self.read(
            table,
            sorted(
                set(loads)
                - {number for number, all_replaced, _ in load_states if all_replaced}
            ),
        )
        if partly_replaced_loads := [
            number
            for number, all_replaced, any_replaced in load_states
            if any_replaced and not all_replaced
        ]:
            replaced = source_loads.filter(
                col("is_replaced") & col("load").isin(partly_replaced_loads)
            ).drop("is_replaced")
            rows = lookup_join(rows, replaced, ["source", "load"], "left_anti")
        return rows.selectExpr(*map(quoted, table.columns))

    def rewrite(self) -> AbstractContextManager[Load]:
        """Begin a load that supersedes all earlier ones. It must write all rows to be retained, for every table."""
        return self.load(_REWRITE)

    def obsolete_paths(self) -> list[str]:
        """Return the folders of aborted and rewritten loads. They are safe to delete while no job is running."""
        committed_loads = self.finished()
        return [
            f"{self.root}/load={number}"
            for number in self.started()
            if number not in committed_loads
        ]
