"""General helpers for building column lists and controlling query optimization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aggregate_columns(agg_func: Callable[[str], Column], *columns: str) -> list[Column]:
    """Apply the same aggregate function to each column, preserving the column names."""
    return [agg_func(column).alias(column) for column in columns]


def optimization_barrier(value: Column | str) -> Column:
    """Wrap an expression in a generator to prevent the optimizer from inlining it.

    Spark inlines a column's expression into every filter and join key that uses it, which multiplies the work
    if the expression is expensive or deeply nested. It does not inline through a generator.
    """
    return F.explode(F.array(value))
