"""Derive labels from named conditions. A condition that evaluates to null is treated as false."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, when


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array, in argument order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
