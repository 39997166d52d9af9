"""Column expressions shared by all jobs.

The functions take and return Spark SQL strings, so the same definition works in ``where``,
``selectExpr``, ``spark.sql`` and lambda bodies. A long expression also needs only one JVM call
instead of one per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` pairs to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a double literal; Spark SQL parses a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
