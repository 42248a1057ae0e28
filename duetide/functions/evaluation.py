"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row. Use the result as a top-level column.

    Spark inlines a column's expression into every filter on it, including null checks inferred
    from joins. Generator output cannot be inlined, so this uses a single-row generator.
    """
    return explode_outer(array(expr))
