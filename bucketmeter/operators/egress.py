"""Classify egress by matching client IP addresses against the cloud provider's overlapping CIDR ranges."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.addresses import IPV4_TAG, IPV6_TAG, with_address_bits
from bucketmeter.functions.planning import once
from bucketmeter.functions.requests import is_direct_request
from bucketmeter.operators.joins import lookup_join, estimate_max_bytes
from bucketmeter.session import materialize

_FAMILY_BITS = {IPV4_TAG: 32, IPV6_TAG: 128}
_COPIES_PER_RANGE = 4
_EXTRA_COPY_BUDGET = 1_024


class NetworkRanges:
    """A lookup table of ``cidr`` and ``region`` rows, prepared for matching IP addresses with an equi-join.

    The address space is bucketed into blocks by leading bits. Each range is replicated to every block it
    overlaps, so an address is compared only with the few ranges in its own block.
    """

    def __init__(self, ranges: DataFrame, home_region: str):
        self.home_region = home_region
        self._ranges = ranges.selectExpr(
            "region",
            "substring_index(cidr, '/', 1) AS network",
            f"if(contains(cidr, ':'), '{IPV6_TAG}', '{IPV4_TAG}') AS family",
            r"try_cast(regexp_extract(cidr, r'\A[^/]+/([0-9]+)\z', 1) AS int) AS length",
        ).filter(
            f"length <= if(family = '{IPV4_TAG}', {_FAMILY_BITS[IPV4_TAG]}, {_FAMILY_BITS[IPV6_TAG]})"
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the ``egress_class`` of each row's ``remoteip``, or null if the request is not direct.

        An address in any home region range is ``REGION``; otherwise, one in any other range is ``INTERREGION``.
        Everything else, including malformed addresses, is ``INTERNET``. The join never duplicates rows, so it
        is safe for streaming DataFrames.
        """
        return (
            self._look_up(
                df,
                self._segments,
                self._segment_bytes,
                "address_bits >= _from AND address_bits < _until",
            )
            .withColumn(
                "egress_class",
                F.when(is_direct_request(), F.expr("coalesce(_class, 'INTERNET')")),
            )
            .drop("_from", "_until", "_class")
        )

    def holding(self, df: DataFrame) -> DataFrame:
        """Left join each row to every range containing its ``remoteip``, adding ``region`` and ``range_length``.

        Unmatched rows are kept once, with nulls.
        """
        ranges = materialize(self._by_block())
        return (
            self._look_up(
                df,
                ranges,
                estimate_max_bytes(ranges),
                "startswith(address_bits, _prefix)",
            )
            .withColumn("range_length", F.expr("length(_prefix) - 1"))
            .drop("_prefix")
        )

    def _look_up(
        self, df: DataFrame, table: DataFrame, table_bytes: int, range_predicate: str
    ) -> DataFrame:
        join_condition = F.expr(
            f"_block = left(address_bits, {self._block_length('address_bits')}) AND {range_predicate}"
        )
        joined = lookup_join(
            with_address_bits(df, "remoteip"),
            table,
            table_bytes,
            join_condition,
            "left",
        )
        return joined.drop("address_bits", "_block")

    @cached_property
    def _block_bits(self) -> dict[str, int]:
        # Safe to collect: one row per address family and prefix length, so 162 at most.
        counts = self._ranges.groupBy("family", "length").count().collect()
        return {
            family: _choose_block_prefix_length(
                {length: count for tag, length, count in counts if tag == family}, bits
            )
            for family, bits in _FAMILY_BITS.items()
        }

    def _block_length(self, bits_column: str) -> str:
        """Return SQL for the block key length of an address or range bit string, including the family tag."""
        return f"1 + if(startswith({bits_column}, '{IPV4_TAG}'), {self._block_bits[IPV4_TAG]}, {self._block_bits[IPV6_TAG]})"

    def _by_block(self) -> DataFrame:
        """Return each valid range's binary ``_prefix`` and ``region``, once per ``_block`` it overlaps."""
        block_length = self._block_length("_prefix")
        block_key = f"left(_prefix || lpad(bin(part), free_bits, '0'), {block_length})"
        return (
            with_address_bits(self._ranges, "network")
            .select(
                "region",
                once(F.expr("left(address_bits, length + 1)")).alias("_prefix"),
            )
            .filter("_prefix IS NOT NULL")
            .selectExpr(
                "*", f"greatest({block_length} - length(_prefix), 0) AS free_bits"
            )
            .selectExpr(
                "*", "explode(sequence(0L, shiftleft(1L, free_bits) - 1)) AS part"
            )
            .selectExpr("region", "_prefix", f"{block_key} AS _block")
        )

    @cached_property
    def _segments(self) -> DataFrame:
        """The ranges flattened into disjoint segments of one egress class, so an address matches at most once.

        A prefix covers the addresses that sort between the prefix itself and the prefix followed by ``2``.
        A sweep line over these boundaries uses running sums to count the ranges covering each segment.
        """
        window = Window.partitionBy("_block").orderBy("_from")
        home_range_count = F.sum(
            F.when(F.col("region") == self.home_region, F.col("step"))
        ).over(window)
        egress_class = F.when(home_range_count > 0, "REGION").when(
            F.sum("step").over(window) > 0, "INTERREGION"
        )
        return materialize(
            self._by_block()
            .selectExpr(
                "_block",
                "region",
                "stack(2, _prefix, 1, _prefix || '2', -1) AS (_from, step)",
            )
            .select(
                "_block",
                "_from",
                F.lead("_from").over(window).alias("_until"),
                egress_class.alias("_class"),
            )
            .filter("_from < _until AND _class IS NOT NULL")
        )

    @cached_property
    def _segment_bytes(self) -> int:
        return estimate_max_bytes(self._segments)


def _choose_block_prefix_length(
    counts_by_length: dict[int, int], address_bits: int
) -> int:
    """Return the longest block prefix length that keeps the replication of wide ranges within budget."""

    def count_replicas(block_bits: int) -> int:
        return sum(
            count * 2 ** max(block_bits - length, 0)
            for length, count in counts_by_length.items()
        )

    budget = _COPIES_PER_RANGE * count_replicas(0) + _EXTRA_COPY_BUDGET
    return max(
        block_bits
        for block_bits in range(address_bits + 1)
        if count_replicas(block_bits) <= budget
    )
