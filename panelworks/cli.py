"""Command-line interface that exposes each named query as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import write_table
from panelworks.forecasting.study import parse_ranges
from panelworks.jobs.holdout import score_saved_model
from panelworks.jobs.panels import eligible_block_panel
from panelworks.panel import HOURLY_WINDOWS
from panelworks.plans import (
    catalog,
    downloads,
    forecasts,
    ingest,
    meters,
    population,
    quality,
    scoring,
    streams,
    traffic,
    warehouse,
)
from panelworks.session import build_session
from panelworks.sources.jdbc import Database
from panelworks.sources.tables import POP_ROWS, read_table

Query = Callable[..., DataFrame]

AREAS = (
    catalog,
    ingest,
    warehouse,
    quality,
    population,
    meters,
    traffic,
    scoring,
    forecasts,
    streams,
)


def discover_queries(modules: Sequence[ModuleType] = AREAS) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name. Defaults to the ``plans`` modules."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def score_population_model(spark: SparkSession, tables: str, model: str) -> DataFrame:
    """Evaluate a saved population model on the last 24 hours of data, without retraining."""
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    return score_saved_model(model, panel, last_step - HOURLY_WINDOWS.horizon)


def _database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


# Maps a query parameter's type annotation to the ``add_argument`` keyword arguments that parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "dt.date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Ranges": {
        "type": parse_ranges,
        "help": "such as 'history=84..168 ridge=0.001..0.1 scaling=plain,softplus'",
    },
    "Database": {
        "type": _database,
        "metavar": "JSON_FILE",
        "help": "a file with the JDBC url and properties",
    },
}


def build_parser(queries: Sequence[Query] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query. Defaults to all panel jobs."""
    parser = argparse.ArgumentParser(
        prog="panelworks", description="Run a job over a folder of tables or files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in queries or (
        *discover_queries([*AREAS, downloads]).values(),
        score_population_model,
    ):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        _, source_param, *params = inspect.signature(query).parameters.values()
        subparser.add_argument(
            source_param.name,
            help=f"the folder that holds the input {source_param.name}",
        )
        subparser.add_argument(
            "--out",
            help="a new folder for the result as Parquet; without it the first rows are shown",
        )
        for param in params:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                param.annotation.removesuffix(" | None")
            ]
            default_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **type_kwargs, **default_kwargs
            )
    return parser


def main(arguments: Sequence[str] | None = None, queries: Sequence[Query] = ()) -> None:
    """Run the selected subcommand with INFO logging enabled, so library reports appear in the log."""
    options = vars(build_parser(queries).parse_args(arguments))
    query = options.pop("query")
    output_path = options.pop("out")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = query(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show()
