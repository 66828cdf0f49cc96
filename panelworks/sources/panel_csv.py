"""Exchange long-format panels with other tools as UTF-8 CSV with a header. Ids are preserved on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write the panel to a new directory of CSV files. Fails if the path exists."""
    panel.write.options(**_CSV_OPTIONS).csv(path, mode="errorifexists")


def read_panel_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a panel with an explicit schema, failing on any header or value that does not match it.

    Empty numeric fields become null. String columns hold ids, so empty strings are preserved.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")
