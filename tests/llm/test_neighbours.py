"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from bucketmeter.llm import queries
from bucketmeter.llm.kd_search import chi_square_quantile
from bucketmeter.llm.neighbours import VectorIndex
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, read_sample_rows, with_conflicting_columns


def make_embeddings_df(spark, records):
    return make_df(spark, records, "vec_id long, embedding array<double>")


def exact_neighbours(vectors, query_stride, k):
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        )


def compute_recall(actual, vectors, query_stride, k):
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    expected = list(exact_neighbours(vectors, query_stride, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 6.635), (8, 20.090), (25, 44.314)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.99, degrees) == pytest.approx(tabulated, abs=1e-3)


def test_early_stopping_skips_most_vectors_in_clustered_data(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(12, 32))[
        rng.integers(12, size=12_000)
    ] + 0.1 * rng.normal(size=(12_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_embeddings_df(spark, enumerate(vectors))
    actual = collect_rows(
        VectorIndex(df, block_size=1000).search(df.filter("vec_id % 100 = 0"), 10)
    )
    assert compute_recall(actual, vectors, 100, 10) >= 0.99
    assert np.mean([row[4] for row in actual]) < 0.3 * len(vectors)


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(
    spark, many_partitions
):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 9 * rng.normal(size=16)
    df = make_embeddings_df(spark, enumerate(vectors))
    actual = collect_rows(
        VectorIndex(df, block_size=100).search(df.filter("vec_id % 20 = 0"), 20)
    )
    assert compute_recall(actual, vectors, 20, 20) >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [math.nan]),
        (15, [math.inf]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [(1, [1, 2]), (2, [3]), (2, [3]), (3, [1, 1]), *invalid_rows]
        )
    )
    actual = collect_rows(
        VectorIndex(df).search(df, 20), "query_id", "rank", "vec_id", "score"
    )
    assert actual == [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
        (2, 1, 1, 3),
        (2, 2, 3, 3),
        (3, 1, 1, 3),
        (3, 2, 2, 3),
    ]


def test_handles_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    one_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        collect_rows(VectorIndex(empty_df).search(one_row_df, 5))
        == collect_rows(VectorIndex(one_row_df).search(empty_df, 5))
        == []
    )


def test_recall_on_sample_embeddings(spark, larger_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(larger_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(
            collect_rows(queries.nearest_neighbours(spark, larger_dir)), vectors, 20, 20
        )
        >= 0.99
    )
