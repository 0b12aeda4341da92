"""Graph algorithms that take a logarithmic number of iterations, each materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.operators.joins import estimate_max_bytes, sparse_salted_join
from bucketmeter.session import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the ``a``-``b`` edges with a representative node as its ``component``.

    Each iteration merges every node into the neighbour with the smallest hash, which shrinks the graph by a
    constant factor regardless of topology (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    Neighbours are aggregated, never collected into lists, so a high-degree node costs no more than its edges.
    """
    contractions = []
    edges = _normalize_edges(edges)
    # A table with one row per node is at most twice the size of the edge table.
    while node_bytes := 2 * estimate_max_bytes(edges):
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.expr(
            f"min_by(neighbour, xxhash64(neighbour, {len(contractions)})) AS component"
        )
        labels = materialize(candidates.groupBy("node").agg(representative))
        contractions.append((labels, node_bytes))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, labels, node_bytes)
        edges = _normalize_edges(edges)

    components = edges.toDF("node", "component")
    for labels, node_bytes in reversed(contractions):
        components = _relabel_nodes(labels, "component", components, node_bytes)
    return components


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``node`` of a forest up to its root, using pointer jumping.

    Each row's ``origin`` is replaced by its root's, and ``depth`` counts the nodes on the path, including both
    endpoints. Other columns are preserved. Each iteration doubles the distance covered by unresolved rows.
    """
    current = materialize_as_table(nodes.withColumn("depth", F.lit(1)))
    resolved = current.filter("parent IS NULL")
    ancestor_bytes = estimate_max_bytes(_to_ancestor_lookup(current))
    updates = {
        "parent": F.col("next_parent"),
        "origin": F.col("next_origin"),
        "depth": F.expr("depth + next_depth"),
    }
    while not (unresolved := current.filter("parent IS NOT NULL")).isEmpty():
        ancestors = _to_ancestor_lookup(resolved.unionByName(unresolved))
        joined = sparse_salted_join(
            unresolved, ancestors, ["parent"], table_bytes=ancestor_bytes
        )
        current = materialize_as_table(
            joined.withColumns(updates).select(*resolved.columns)
        )
        resolved = resolved.unionByName(current.filter("parent IS NULL"))
    return resolved.drop("parent")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_table(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, label_bytes: int
) -> DataFrame:
    labels = labels.selectExpr(f"node AS {column}", "component AS label")
    joined = sparse_salted_join(df, labels, [column], "left", label_bytes)
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _to_ancestor_lookup(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "node AS parent",
        "parent AS next_parent",
        "origin AS next_origin",
        "depth AS next_depth",
    )
