"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Identical texts form a group that is never split, and groups are ordered by their smallest id. The minimum feasible
capacity is found by binary search with a greedy feasibility check. The search uses only aggregates over ranges of
groups, and uses Spark to split the few ranges that contain a boundary until every boundary lies between two groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.llm.ordering import range_index, with_exclusive_prefix_sum
from bucketmeter.operators.joins import NUM_SALTS
from bucketmeter.session import materialize, materialize_as_table

RANGES_PER_PASS = 8192


def shard_documents(
    docs: DataFrame, num_shards: int, carry: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Assign each row a ``size``, a ``shard`` and a zero-based ``slot`` within the shard, ordered by ``doc_id``.

    The ``carry`` expressions are passed through in the ``document`` struct to avoid column name collisions. Size is
    the text's UTF-8 byte length plus one for a separator. A group that exceeds the capacity gets its own shard so
    that it does not skew the others. Trailing shards stay empty if there are too few groups.

    Null text is treated as empty. Duplicate rows each get a slot, and rows with a null id get the first slots. A
    group with only null ids is ordered by a hash of its text, and groups with equal sort keys stay together. Empty
    input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized_docs = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.unhex(F.md5(text)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(NUM_SALTS)).alias("salt"),
        F.struct(*carry).alias("document"),
    )
    rows = materialize_as_table(sized_docs)
    sort_key = F.coalesce(F.min("doc_id"), F.xxhash64("digest")).alias("place")
    groups = rows.groupBy("digest").agg(
        sort_key, F.sum("size").alias("size"), F.collect_set("salt").alias("salts")
    )
    groups = materialize(groups)

    shard = range_index(
        F.col("place"), find_minimax_boundaries(groups, num_shards)
    ).alias("shard")
    salted = groups.select("digest", shard, F.explode("salts").alias("salt"))
    assigned = materialize_as_table(
        rows.join(salted.hint("merge"), ["digest", "salt"]).drop("digest", "salt")
    )
    with_slots = with_exclusive_prefix_sum(
        assigned, "slot", F.lit(1), order=["doc_id", "size"], within=["shard"]
    )
    return with_slots.select("doc_id", "size", "shard", "slot", "document")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _GroupRange(NamedTuple):
    """Total and maximum size of the groups with ``place`` between ``first`` and ``last``, inclusive."""

    first: int
    last: int
    size: int
    largest: int

    @property
    def divisible(self) -> bool:
        return self.first < self.last


def find_minimax_boundaries(
    groups: DataFrame, num_shards: int, stretches_per_pass: int = RANGES_PER_PASS
) -> list[int]:
    """Return the starting ``place`` of every shard after the first.

    ``groups`` must have a ``place`` sort key and a positive ``size``. A range that has not been split yet is assumed
    to be divisible anywhere, which can only lower the capacity. Once no boundary depends on this relaxation, the
    capacity is both a lower bound and feasible.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    sizes_by_key = materialize(groups.groupBy("place").agg(F.sum("size").alias("size")))
    full_range = _GroupRange(*sizes_by_key.agg(*_range_aggregates()).first())
    if full_range.size is None:
        return []
    ranges = [full_range]
    while True:
        boundaries = _find_min_capacity_boundaries(ranges, num_shards)
        inexact_indices = [index for index, is_exact in boundaries if not is_exact]
        if not inexact_indices:
            return [ranges[index].first for index, _ in boundaries[:-1]]
        # Boundaries shift slightly as the capacity increases, so split the adjacent ranges too.
        candidates = {
            key_range
            for index in inexact_indices
            for key_range in ranges[max(0, index - 1) : index + 2]
        }
        to_split = sorted(key_range for key_range in candidates if key_range.divisible)
        ranges = sorted(
            [
                *set(ranges).difference(to_split),
                *_split_ranges(sizes_by_key, to_split, stretches_per_pass),
            ]
        )


def _find_min_capacity_boundaries(
    ranges: list[_GroupRange], num_shards: int
) -> list[tuple[int, bool]]:
    """Return each shard's end boundary at the minimum feasible capacity, as ``(index, is_exact)``.

    An exact boundary lies immediately before the range at ``index``; an inexact one lies somewhere inside it.
    """
    starts = [0, *accumulate(key_range.size for key_range in ranges)]

    def fill_greedily(capacity: int) -> Iterator[tuple[int, bool]]:
        offset = 0
        while offset < starts[-1]:
            index = bisect_right(starts, offset + capacity) - 1
            if index < len(ranges) and ranges[index].divisible:
                offset = min(
                    offset + max(capacity, ranges[index].largest), starts[index + 1]
                )
                yield index, False
            else:
                index += starts[index] == offset
                offset = starts[index]
                yield index, True

    def is_feasible(capacity: int) -> bool:
        return len(list(islice(fill_greedily(capacity), num_shards + 1))) <= num_shards

    return list(
        fill_greedily(bisect_left(range(starts[-1] + 1), True, lo=1, key=is_feasible))
    )


def _split_ranges(
    sizes_by_key: DataFrame, ranges: list[_GroupRange], target_count: int
) -> list[_GroupRange]:
    """Split the ranges into roughly ``target_count`` subranges in total."""
    bits = max(2, (target_count // len(ranges)).bit_length() - 1)
    range_rows = [
        {
            "number": index,
            "last": key_range.last,
            "shift": max(0, (key_range.last - key_range.first).bit_length() - bits),
        }
        for index, key_range in enumerate(ranges, start=1)
    ]
    range_lookup = sizes_by_key.sparkSession.createDataFrame(
        pa.Table.from_pylist(range_rows)
    )
    indexed = sizes_by_key.withColumn(
        "number", range_index(F.col("place"), [key_range.first for key_range in ranges])
    )
    in_range = indexed.join(F.broadcast(range_lookup), "number").filter("place <= last")
    subranges = in_range.groupBy("number", F.expr("shiftright(place, int(shift))")).agg(
        *_range_aggregates()
    )
    return [_GroupRange(*row[2:]) for row in subranges.collect()]


def _range_aggregates() -> list[Column]:
    return [F.min("place"), F.max("place"), F.sum("size"), F.max("size")]
