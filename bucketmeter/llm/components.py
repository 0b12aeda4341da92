"""Connected components by graph contraction: merge connected nodes within each partition until no edges remain."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.llm.tasks import ship_package
from bucketmeter.operators.joins import sparse_salted_join
from bucketmeter.session import materialize_as_table

EDGES_PER_TASK = 500_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``src``-``dst`` and the smallest node in each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoint_indices[: len(src)]
    right = endpoint_indices[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return nodes, nodes[parent]


def label_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Label each ``node`` with a ``component``, the ID of a representative node in its connected component.

    Edges are 64-bit node IDs in columns ``a`` and ``b``; self-loops are ignored. They are hash-partitioned evenly,
    regardless of node degree. Each node merges into the lowest-ranked node, in a random ordering, that it can reach
    within any single partition. Each round shrinks the graph by at least a constant factor.
    """
    ship_package(edges_df.sparkSession)
    distinct_edges_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges_df = materialize_as_table(distinct_edges_df)
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    # Multiplying by an odd number is an invertible permutation of the 64-bit integers.
    multiplier = random.Random(depth).getrandbits(64) | 1

    def label_partition(partition: pa.Table) -> pa.Table:
        ranks = find_local_components(
            *(
                partition[column].to_numpy().view(np.uint64) * multiplier
                for column in "ab"
            )
        )
        node, component = (
            (rank * pow(multiplier, -1, 2**64)).view(np.int64) for rank in ranks
        )
        return pa.table(
            {"node": node, "component": component, "rank": ranks[1].astype(np.float64)}
        )

    grouped_edges = edges_df.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions))
    ).groupBy("share")
    local_labels_df = grouped_edges.applyInArrow(
        label_partition, "node long, component long, rank double"
    )
    if num_partitions == 1:
        return local_labels_df.drop("rank")
    labels_df = materialize_as_table(
        local_labels_df.groupBy("node").agg(
            F.min_by("component", "rank").alias("component")
        )
    )
    contracted_df = _relabel_nodes(
        materialize_as_table(_relabel_nodes(edges_df, "a", labels_df).distinct()),
        "b",
        labels_df,
    )
    return _relabel_nodes(
        labels_df,
        "component",
        label_components(contracted_df, edges_per_task, depth + 1),
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = sparse_salted_join(
        df,
        labels_df.selectExpr(f"node AS {column}", "component AS label"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("label", column)).select(*df.columns)
