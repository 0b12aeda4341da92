"""Helpers for controlling Catalyst query optimization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a column's expression into every downstream filter that uses it; ``explode`` prevents this.
    """
    return F.explode(F.array(expression))
