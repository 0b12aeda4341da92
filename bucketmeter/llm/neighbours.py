"""Approximate maximum inner product search using kd-trees over low-dimensional projections.

A top-level tree partitions the vectors into cells, and large cells are hash-partitioned into blocks, each with its
own tree. A query searches its nearest cell first, then probes only the cells that the chi-square test cannot prune.
The cost therefore depends on how clustered the vectors are; without any clustering, nearly all of them are scored.
"""

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.llm.kd_search import (
    IndexBlock,
    KdTree,
    Projection,
    squared_box_distances,
    safe_norms,
)
from bucketmeter.llm.tasks import Batches, split_batch_by_key, map_batches
from bucketmeter.session import materialize, materialize_as_table

BLOCK_SIZE = 8192
MAX_CELLS = 4096
SAMPLE_PER_CELL = 32

_ROWS_PER_BATCH = 1024


class VectorIndex:
    """An index over the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows are skipped if the ID is null, or if the vector is null, is all zeros, has a squared norm that overflows or
    has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the
    lexicographically greatest vector. With no valid rows, searches return no neighbours. Other columns are ignored.

    Args:
        projected_dims: Number of dimensions after projection.
        confidence: Minimum probability of finding any given true neighbour.
        block_size: Approximate number of vectors a task holds at a time. Up to ``MAX_CELLS`` cells are fitted on
            a sample of about ``SAMPLE_PER_CELL`` rows per cell.
        seed: Random seed for the projection.
    """

    def __init__(
        self,
        df: DataFrame,
        projected_dims: int = 8,
        confidence: float = 0.99,
        block_size: int = BLOCK_SIZE,
        seed: int = 0,
    ):
        vectors = materialize(_get_valid_vectors(df))
        count, input_dims, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max("norm")
        ).first()
        projection = self._projection = Projection.draw(
            input_dims or 1, projected_dims, max_norm or 1.0, confidence, seed
        )
        num_cells = min(MAX_CELLS, count // block_size + 1)
        sample = vectors.filter(
            F.pmod(
                F.xxhash64("vec_id"), F.lit(count // (num_cells * SAMPLE_PER_CELL) + 1)
            )
            == 0
        )
        sample = _assign_cells(
            sample, projection, KdTree.build(np.zeros((0, projected_dims)), 1)
        ).select("vec_id", "point")
        tree = KdTree.build(
            _to_matrix(
                sample.toArrow().sort_by("vec_id")["point"].combine_chunks(),
                projected_dims,
            ),
            num_cells,
        )
        self._vectors = materialize_as_table(_assign_cells(vectors, projection, tree))

        bounds = [
            F.array(*(agg_fn(F.col("point")[axis]) for axis in range(projected_dims)))
            for agg_fn in (F.min, F.max)
        ]
        cell_stats = self._vectors.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size), *bounds
        )
        cell_stats = (
            cell_stats.toDF("cell", "blocks", "low", "high").toArrow().sort_by("cell")
        )
        self._cells = cell_stats["cell"].to_numpy()
        self._boxes = [
            _to_matrix(cell_stats[bound].combine_chunks(), projected_dims)
            for bound in ("low", "high")
        ]
        self._blocks = F.broadcast(
            df.sparkSession.createDataFrame(cell_stats.select(["cell", "blocks"]))
        )

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` approximate neighbours of each valid query, excluding the query's own ID.

        The output columns are ``query_id``, a 1-based ``rank``, ``vec_id``, the exact ``score``, and ``verified``,
        the number of vectors scored for the query. Ties are broken by ascending ID.
        """
        queries = materialize(_get_valid_vectors(queries).select("vec_id", "vector"))
        first_pass = materialize(
            self._visit(queries.withColumn("floor", F.lit(-math.inf)), count, home=True)
        )
        min_scores = (
            _select_top_k(first_pass, count)
            .filter(F.col("rank") == count)
            .selectExpr("query_id AS vec_id", "score AS floor")
        )
        queries_with_min_scores = queries.join(min_scores, "vec_id", "left").fillna(
            -math.inf, ["floor"]
        )
        candidates = first_pass.union(
            materialize(self._visit(queries_with_min_scores, count, home=False))
        )
        verified_counts = candidates.groupBy("query_id").agg(
            F.sum("verified").alias("verified")
        )
        return _select_top_k(candidates, count).join(verified_counts, "query_id")

    def _visit(self, queries: DataFrame, count: int, home: bool) -> DataFrame:
        """Search each query's nearest cell if ``home`` is true, otherwise the other cells within its search radius.

        Returns one row per query and block searched.
        """
        projection = self._projection
        cells = self._cells
        boxes = self._boxes

        def route_queries(batches: Batches) -> Batches:
            for batch in _split_batches(batches) if len(cells) else ():
                vectors = _to_matrix(batch["vector"], projection.dimensions)
                distances = squared_box_distances(
                    projection.of_queries(vectors), *boxes
                )
                is_nearest = np.arange(len(cells)) == distances.argmin(axis=1)[:, None]
                in_radius = (
                    distances
                    <= projection.reach(batch["floor"].to_numpy(), safe_norms(vectors))[
                        :, None
                    ]
                )
                probe_mask = is_nearest if home else in_radius & ~is_nearest
                yield batch.append_column(
                    "cell",
                    pa.array([cells[row] for row in probe_mask], pa.list_(pa.int64())),
                )

        routed = map_batches(
            queries,
            route_queries,
            "vec_id long, vector array<double>, floor double, cell array<long>",
        )
        query_rows = routed.withColumn("cell", F.explode("cell")).join(
            self._blocks, "cell"
        )
        query_rows = query_rows.withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        index_rows = self._vectors.drop("point").join(self._blocks, "cell")
        index_rows = index_rows.withColumn(
            "block", F.expr("pmod(xxhash64(vec_id), blocks)")
        )
        # Sort each block's vectors (even key) just before its queries (next odd key) so a task can stream the queries.
        sort_key = f"2 * (block * {MAX_CELLS} + cell) + int(floor IS NOT NULL) AS run"
        merged = index_rows.unionByName(
            query_rows, allowMissingColumns=True
        ).repartition("cell", "block")
        merged = merged.selectExpr(
            sort_key, "vec_id", "vector", "floor"
        ).sortWithinPartitions("run", "vec_id")
        schema = "query_id long, verified long, vec_id array<long>, score array<double>"
        return map_batches(
            merged, lambda batches: _search_blocks(batches, projection, count), schema
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & (norm < math.inf) & F.exists("vector", lambda x: x != 0)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _assign_cells(
    vectors: DataFrame, projection: Projection, tree: KdTree
) -> DataFrame:
    def project_and_assign(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            points = projection.of_vectors(
                _to_matrix(batch["vector"], projection.dimensions)
            )
            columns = [*batch.columns, list(points), tree.locate(points)]
            yield pa.record_batch(columns, ["vec_id", "vector", "point", "cell"])

    schema = "vec_id long, vector array<double>, point array<double>, cell long"
    return map_batches(vectors.select("vec_id", "vector"), project_and_assign, schema)


def _search_blocks(batches: Batches, projection: Projection, k: int) -> Batches:
    runs = (
        run
        for batch in batches
        for run in split_batch_by_key(batch, batch["run"].to_numpy())
    )
    for run_key, run_batches in groupby(runs, key=itemgetter(0)):
        run_batches = map(itemgetter(1), run_batches)
        if run_key % 2 == 0:
            rows = pa.concat_batches(list(run_batches))
            block = IndexBlock(
                rows["vec_id"].to_numpy(),
                _to_matrix(rows["vector"], projection.dimensions),
                projection,
            )
            continue
        for batch in _split_batches(run_batches):
            queries = _to_matrix(batch["vector"], projection.dimensions)
            top_k = block.search(
                batch["vec_id"].to_numpy(), queries, batch["floor"].to_numpy(), k
            )
            columns = [
                top_k.query_ids,
                top_k.verified,
                list(top_k.ids),
                list(top_k.scores),
            ]
            yield pa.record_batch(columns, ["query_id", "verified", "vec_id", "score"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    ).filter(F.col("score") > -math.inf)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(offset, _ROWS_PER_BATCH)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
