"""Helpers for building Spark SQL expressions.

They take and return SQL strings, so they compose in `selectExpr` and `where`, and a wide
projection needs only one JVM call per column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str, **named_exprs: str) -> list[Column]:
    """Convert SQL expression strings to Columns for `groupBy`, `agg` and `observe`.

    Keyword names become column aliases: `exprs("year", orders="count(*)")`.
    """
    aliased = [
        f"{expression} AS `{alias}`" for alias, expression in named_exprs.items()
    ]
    return [expr(expression) for expression in (*expressions, *aliased)]
