"""SQL builders for expressions that are repeated across dozens of columns.

The builders take and return SQL strings for use with ``selectExpr``. Building the same projections from ``Column``
objects requires thousands of JVM calls, which can take longer than running a small job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as an SQL literal, escaping ``${...}`` to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def array_of(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Build SQL that replaces null, NaN and infinite values with ``default``. Spark orders NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, {default})"


def parse_number(text: str, decimal_sep: str = ".") -> str:
    """Build SQL that parses ``text`` as a double, yielding null for invalid input.

    Accepts an optional minus sign and digits, optionally followed by ``decimal_sep`` and more digits.
    """
    normalized = (
        text if decimal_sep == "." else f"replace({text}, {literal(decimal_sep)}, '.')"
    )
    return f"IF({text} RLIKE r'\\A-?[0-9]++(?:[{decimal_sep}][0-9]++)?\\z', double({normalized}), NULL)"


def round_half_even(value: str, decimals: int) -> str:
    """Build SQL that rounds half to even in floating point, avoiding the decimal conversion in ``round``."""
    return f"rint(({value}) * 1e{decimals}) / 1e{decimals}"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter or lambda using it."""
    return explode(array(value))


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace columns from SQL expressions and remove the ``drop`` columns in a single projection."""
    drop_cols = set(drop)
    passthrough = {name: quoted(name) for name in df.columns if name not in drop_cols}
    return df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in {**passthrough, **expressions}.items()
        )
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a training log.

    ``schema`` maps column names to SQL types.
    """

    def to_struct(row: Sequence[object]) -> str:
        literals = ("NULL" if value is None else literal(str(value)) for value in row)
        fields = (
            f"CAST({expr} AS {data_type}) AS {quoted(name)}"
            for expr, (name, data_type) in zip(literals, schema.items(), strict=True)
        )
        return f"struct({', '.join(fields)})"

    return spark.sql(f"SELECT inline({array_of(map(to_struct, rows))})")
