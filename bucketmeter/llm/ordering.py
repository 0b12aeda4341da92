"""Distributed row numbering and prefix sums that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.llm.documents import unique_column_name

_BLOCKS_PER_PARTITION = 8


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted ``bounds`` that are at most ``key`` using binary search. Returns 0 for a null key."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over preceding rows, grouped by the non-null columns ``within``.

    The first ``order`` column must be a high-cardinality integer. It is range-partitioned into blocks, a few per
    shuffle partition. Prefix sums are computed within each block, and only block totals are summed across a group.
    The block boundaries are sampled but do not affect the result. ``df`` is read several times.
    """
    target_blocks = _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = (
        df.select(order[0])
        .dropna()
        .sample(min(1.0, target_blocks / max(df.count(), 1)), seed=0)
    )
    bounds = sorted({row[0] for row in sample.collect()})

    block_col = unique_column_name(df, "block")
    total_col = unique_column_name(df, "block_total")
    block_keys = [*within, block_col]

    def prefix_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    with_blocks = df.withColumn(block_col, range_index(F.col(order[0]), bounds))
    block_totals = with_blocks.groupBy(*block_keys).agg(F.sum(amount).alias(total_col))
    block_offsets = block_totals.withColumn(
        total_col, prefix_sum(F.col(total_col), within, [block_col])
    )
    joined = with_blocks.join(block_offsets, block_keys)
    return joined.withColumn(
        name, F.col(total_col) + prefix_sum(amount, block_keys, order)
    ).drop(block_col, total_col)
