"""Sums, units and rounding. Bytes stay integers until the last step, so totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 2**30


def sum_where(column: str, where: Column | str | None = None) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if there are no non-null values."""
    if where is None:
        return F.expr(f"coalesce(sum({column}), 0)")
    condition = F.expr(where) if isinstance(where, str) else where
    return F.coalesce(F.sum(F.when(condition, F.expr(column))), F.lit(0))


def bytes_to_gib(byte_count: str) -> Column:
    """Convert a byte count to GiB without rounding."""
    return F.expr(f"{byte_count} / {GIB}D")


def round_six_decimals(quantity: Column) -> Column:
    """Round to six decimal places using half-even rounding.

    Scaling only the fractional part is exact for any GiB value. ``bround`` converts through a decimal string
    instead, which can turn a near tie into an exact tie for large values.
    """
    nearest_int = F.rint(quantity)
    return (nearest_int * 1e6 + F.rint((quantity - nearest_int) * 1e6)) / 1e6


def to_decimal(quantity: str) -> Column:
    """Cast a published quantity to ``decimal(28, 6)`` to avoid floating-point error in sums and comparisons."""
    return F.expr(f"CAST({quantity} AS decimal(28, 6))")
