"""Test that salted joins match a regular join and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from bucketmeter.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_max_bytes,
    sparse_salted_join,
)
from tests.building import make_df
from tests.comparing import collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have join key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 999 END"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id", f"{key_expr} AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def assert_join_complete_and_balanced(joined_df, facts_df, lookup_df):
    assert collect_rows(joined_df, "id", "value") == collect_rows(
        facts_df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_sizes = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("value"))
    )
    assert max(size for _, size, _ in partition_sizes) < ROW_COUNT / 4


def test_lookup_join(facts, table, no_broadcasts, many_partitions):
    lookup_df = table.withColumnRenamed("key", "name")
    joined_df = lookup_join(
        facts, lookup_df, estimate_max_bytes(table), F.expr("key = name"), "left"
    )
    assert_join_complete_and_balanced(joined_df, facts, table)


def test_sparse_salted_join(facts, table, no_broadcasts, many_partitions):
    assert_join_complete_and_balanced(
        sparse_salted_join(facts, table, ["key"], "left", estimate_max_bytes(table)),
        facts,
        table,
    )


def test_large_measured_size_prevents_broadcast_despite_lower_spark_estimate(
    facts, table, capsys
):
    lookup_join(
        facts,
        table.withColumnRenamed("key", "name"),
        2**40,
        F.expr("key = name"),
        "left",
    ).explain()
    sparse_salted_join(facts, table, ["key"], "inner", 2**40).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_estimate_max_bytes_accounts_for_widest_row(spark):
    assert estimate_max_bytes(make_df(spark, "name string", [])) == 0
    assert (
        estimate_max_bytes(make_df(spark, "name string", [("é" * 500,), (None,)]))
        >= 2_000
    )


def test_broadcast_threshold_matches_spark_default(spark):
    assert fits_broadcast(spark, 10 * 2**20)
    assert not fits_broadcast(spark, 10 * 2**20 + 1)
