"""Test graph operators against the results of a naive edge-by-edge traversal."""

from random import Random
from unittest import mock

import pytest

from bucketmeter.operators import graphs
from tests.building import make_df
from tests.comparing import collect_rows


@pytest.mark.parametrize("fixture", ["spark", "no_broadcasts"])
def test_connected_components_on_path_star_and_random_graphs(spark, request, fixture):
    request.getfixturevalue(fixture)
    rng = Random(6)
    edges = [(f"path-{n:04}", f"path-{n + 1:04}") for n in range(300)]
    edges += [("hub", f"spoke-{n}") for n in range(300)] + [
        ("loop", "loop"),
        ("twice", "over"),
        ("over", "twice"),
    ]
    edges += [(f"n{rng.randrange(300)}", f"m{rng.randrange(300)}") for _ in range(250)]
    expected_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_by_node[a] | expected_by_node[b]
        expected_by_node |= dict.fromkeys(merged, merged)

    actual = {}
    for node, component in collect_rows(
        graphs.connected_components(make_df(spark, "a string, b string", edges))
    ):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == {
        group for group in expected_by_node.values() if len(group) > 1
    }
    assert all(component in members for component, members in actual.items())


def test_trace_to_roots_resolves_1000_node_chain_in_ten_iterations(spark):
    chain = [(n, n - 1 if n > 1 else None, f"origin-{n}") for n in range(1, 1_001)]
    nodes_df = make_df(
        spark, "node int, parent int, origin string", [*chain, (0, None, "alone")]
    )
    with mock.patch.object(
        graphs, "materialize_as_table", wraps=graphs.materialize_as_table
    ) as materialize_spy:
        actual = collect_rows(
            graphs.trace_to_roots(nodes_df), "node", "origin", "depth"
        )
    assert actual == [(0, "alone", 1), *((n, "origin-1", n) for n in range(1, 1_001))]
    assert materialize_spy.call_count == 1 + 10
