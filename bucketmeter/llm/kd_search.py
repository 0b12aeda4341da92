"""Kd-trees over random projections, and incremental search within a block of vectors (SRS; Sun et al., 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256

# Prevents rounding errors from pruning a vector that ties with the current k-th neighbour.
_TOLERANCE = 1e-9
# Above this fraction of a leaf, selecting the candidate vectors costs more than scoring the whole leaf.
_DENSITY_THRESHOLD = 0.2


@dataclass(frozen=True)
class Projection:
    """Random projection that reduces maximum inner product search to low-dimensional nearest neighbour search.

    Vectors are first mapped onto a sphere, where a larger inner product means a smaller distance. Gaussian entries
    are 2-stable, so projecting multiplies each squared distance by a chi-square variable. ``stretch`` is the
    quantile of that variable used to bound the search.
    """

    matrix: np.ndarray
    longest: float
    stretch: float

    @classmethod
    def draw(
        cls,
        input_dims: int,
        projected_dims: int,
        max_norm: float,
        confidence: float,
        seed: int,
    ) -> Projection:
        """Sample a projection for vectors with at most ``input_dims`` components and norm at most ``max_norm``."""
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dims + 1, projected_dims)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, projected_dims))

    @property
    def dimensions(self) -> int:
        """Dimensionality of the input vectors."""
        return len(self.matrix) - 1

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors, first appending a component that gives them all the same norm."""
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return np.column_stack([scaled, extra_component]) @ self.matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return queries / safe_norms(queries)[:, None] @ self.matrix[:-1]

    def reach(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius beyond which a vector is unlikely to beat ``scores``."""
        return self.stretch * (2 - 2 * scores / query_norms / self.longest + _TOLERANCE)


def safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms, clamped to avoid division by zero."""
    return np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom by bisection."""
    if not 0 < probability < 1:
        raise ValueError(
            f"a confidence lies strictly between 0 and 1, not {probability}"
        )
    low, high = 0.0, 4.0 * dof + 100
    powers = [dof / 2 + term for term in range(int(high))]
    while high - low > 1e-9:
        middle = (low + high) / 2
        cdf = sum(
            math.exp(power * math.log(middle / 2) - middle / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree in heap order, storing each node's split axis and value and each leaf's point indices."""

    axes: np.ndarray
    splits: np.ndarray
    leaves: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: int) -> KdTree:
        """Split at the median of the highest-variance axis until reaching ``min_leaves`` or running out of points."""
        axes = []
        splits = []
        level = [np.arange(len(points))]
        while len(level) < min_leaves and 2 * len(level) <= len(points):
            parents, level = level, []
            for indices in parents:
                axis = points[indices].var(axis=0).argmax()
                lower, upper = np.array_split(
                    indices[points[indices, axis].argsort(kind="stable")], 2
                )
                axes.append(axis)
                splits.append(points[upper[0], axis])
                level += [lower, upper]
        return cls(np.array(axes, np.int64), np.array(splits), level)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    points[np.arange(len(points)), self.axes[nodes]]
                    >= self.splits[nodes]
                )
            )
        return nodes - len(self.axes)


def squared_box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(lower_bounds)))
    for coords, low, high in zip(points.T[:, :, None], lower_bounds.T, upper_bounds.T):
        distances += np.square(coords - np.clip(coords, low, high))
    return distances


class IndexBlock:
    """A block of indexed vectors, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.of_vectors(vectors)
        leaves = KdTree.build(points, math.ceil(len(ids) / LEAF_SIZE)).leaves
        self._projection = projection
        self._leaves = [
            (ids[indices], vectors[indices], points[indices]) for indices in leaves
        ]
        self._lows = np.array([points[indices].min(axis=0) for indices in leaves])
        self._highs = np.array([points[indices].max(axis=0) for indices in leaves])

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        count: int,
    ) -> TopKNeighbours:
        """Find each query's top ``count`` neighbours by scanning the leaves within its search radius, nearest first.

        The radius is checked against each leaf's bounding box and then its points, and shrinks as results improve.
        ``min_scores`` are score thresholds from blocks already searched. Leaves are processed in rounds of
        doubling size so that many queries can be batched per leaf.
        """
        top_k = TopKNeighbours(query_ids, min_scores, count)
        norms = safe_norms(queries)
        query_points = self._projection.of_queries(queries)
        distances = squared_box_distances(query_points, self._lows, self._highs)
        rounds = np.log2(
            distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        ).astype(int)
        for current_round in range(rounds.max() + 1):
            for leaf, (ids, vectors, points) in enumerate(self._leaves):
                radius_sq = self._projection.reach(top_k.floors, norms)
                active = np.flatnonzero(
                    (rounds[:, leaf] == current_round)
                    & (distances[:, leaf] <= radius_sq)
                )
                if len(active):
                    in_radius = (
                        _squared_point_distances(query_points[active], points)
                        <= radius_sq[active, None]
                    )
                    top_k.offer(
                        active,
                        ids,
                        _inner_products(queries[active], vectors, in_radius),
                    )
        return top_k


def _squared_point_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        np.square(queries).sum(axis=1)[:, None]
        + np.square(points).sum(axis=1)
        - 2 * queries @ points.T
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute inner products for at least the pairs in ``mask``, leaving unscored pairs as NaN.

    Uses ``einsum`` because, unlike BLAS, it gives identical vectors exactly the same score.
    """
    scores = np.full(mask.shape, np.nan)
    is_dense = mask.mean(axis=1) > _DENSITY_THRESHOLD
    scores[is_dense] = np.einsum("qd,vd->qv", queries[is_dense], vectors)
    for row in np.flatnonzero(mask.any(axis=1) & ~is_dense):
        scores[row, mask[row]] = np.einsum("d,vd->v", queries[row], vectors[mask[row]])
    return scores


class TopKNeighbours:
    """Tracks each query's top-k ``ids`` and ``scores``, score threshold and ``verified`` candidate count."""

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, count: int):
        self.query_ids = query_ids
        self.floors = min_scores.copy()
        self.ids = np.zeros((len(query_ids), count), np.int64)
        self.scores = np.full(self.ids.shape, -np.inf)
        self.verified = np.zeros(len(query_ids), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate ``ids`` and ``scores`` into the top k of the selected queries, excluding self-matches."""
        self.verified[query_idx] += np.count_nonzero(~np.isnan(scores), axis=1)
        rows, columns = np.nonzero(
            (scores >= self.floors[query_idx, None])
            & (ids != self.query_ids[query_idx, None])
        )
        updated = np.unique(query_idx[rows])
        k = self.ids.shape[1]
        all_query_idx = np.concatenate([np.repeat(updated, k), query_idx[rows]])
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[rows, columns]]
        )
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_k_idx = order[
            np.searchsorted(all_query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.ids[updated], self.scores[updated] = (
            all_ids[top_k_idx],
            all_scores[top_k_idx],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )
