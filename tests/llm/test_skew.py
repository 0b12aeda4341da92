"""Test that a join salted by key counts matches a regular join and spreads hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from bucketmeter.llm.skew import ROWS_PER_SALT, find_hot_keys, salted_join
from tests.comparing import collect_rows

NUM_ROWS = 90_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 999 END"
    return spark.range(NUM_ROWS).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_reduces_skew(
    facts, table, how, many_partitions
):
    joined_df = salted_join(facts, table, facts.groupBy("key").count(), how)
    assert collect_rows(joined_df, "id", "value") == collect_rows(
        facts.join(table, "key", how), "id", "value"
    )
    partition_sizes = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("value"))
    )
    assert max(size for _, size in partition_sizes) < NUM_ROWS / 4


def test_joins_keys_missing_from_counts(facts, table):
    empty_counts_df = facts.groupBy("key").count().limit(0)
    assert (
        salted_join(facts, table, empty_counts_df).count()
        == facts.join(table, "key").count()
    )


def test_number_of_hot_keys_is_bounded_for_large_inputs(spark):
    counts_df = spark.range(1, 1001).selectExpr(
        "id AS key", f"{10**9 * ROWS_PER_SALT} div id AS count"
    )
    assert collect_rows(find_hot_keys(counts_df, most=32)) == [
        (1, 5),
        (2, 3),
        (3, 2),
        (4, 2),
    ]
