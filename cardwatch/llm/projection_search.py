"""Nearest-neighbour search over one shard of vectors using low-dimensional Gaussian random projections.

If two points are d apart, their projections to m dimensions are d * sqrt(chi-square(m)) apart. Once all candidates
within projected radius r have been verified, the probability of missing a point closer than the current k-th best
(at distance d) is at most P(chi-square(m) > (r / d) ** 2). See Sun et al., "SRS" (2014).
"""

import math
from typing import NamedTuple, Self

import numpy as np

from cardwatch.llm.arrays import run_offsets
from cardwatch.llm.kdtree import KdTree

LEAF_SIZE = 128
VERIFY_BATCH_SIZE = 2048

# Added to squared distances so that rounding errors do not exclude points on the search radius boundary.
TOLERANCE = 1e-9


class ProjectionSpace(NamedTuple):
    """Reduces maximum inner product search to nearest-neighbour search and applies a random projection.

    Points are divided by `largest_norm` and mapped onto the unit sphere with an extra coordinate; queries are
    normalised to unit length. Then distance ** 2 = 2 - 2 * inner product / (query norm * largest norm).
    """

    directions: np.ndarray
    largest_norm: float
    quantile: float

    @classmethod
    def draw(
        cls,
        dimension: int,
        largest_norm: float,
        n_projections: int,
        confidence: float,
        seed: int,
    ) -> Self:
        directions = np.random.default_rng(seed).standard_normal(
            (dimension + 1, n_projections)
        )
        return cls(
            directions, largest_norm, chi_square_quantile(confidence, n_projections)
        )

    def project_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def stopping_radii(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radii that satisfy the chi-square test for the current k-th best scores."""
        squared_distances = 2 - 2 * min_scores / (
            np.linalg.norm(queries, axis=1) * self.largest_norm
        )
        return self.quantile * (np.maximum(squared_distances, 0) + TOLERANCE)


class Matches(NamedTuple):
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        return type(self)(*(column[selection] for column in self))


class Shard:
    """Vectors indexed by a kd-tree over their projections. `verified` counts the inner products computed."""

    def __init__(
        self, space: ProjectionSpace, ids: np.ndarray, vectors: np.ndarray, k: int
    ):
        self._space = space
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._points = space.project_points(vectors)
        self._tree = KdTree.build(
            self._points, (len(ids) // max(LEAF_SIZE, k + 1)).bit_length() - 1
        )
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> Matches:
        """Return each query's top k points that meet its minimum score, excluding the point with the same id.

        Candidates are verified in concentric shells in projected space, at most doubling the squared radius per
        iteration. Better matches raise the minimum score, which shrinks the stopping radius.
        """
        centres = self._space.project_queries(queries)
        min_scores = min_scores.copy()
        top_k = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        inner_radii = np.full(len(queries), -np.inf)
        outer_radii = self._first_radii(centres)
        while True:
            outer_radii = np.minimum(
                outer_radii, self._space.stopping_radii(queries, min_scores)
            )
            active = np.flatnonzero(inner_radii < outer_radii)
            if not len(active):
                return top_k
            match_batches = [top_k]
            for leaf, nearby in self._tree.leaves_within(
                centres[active], outer_radii[active]
            ):
                nearby = active[nearby]
                point_indices = self._tree.leaves[leaf]
                distances = _squared_distances(
                    centres[nearby], self._points[point_indices]
                )
                rows, columns = np.nonzero(
                    (distances > inner_radii[nearby, None])
                    & (distances <= outer_radii[nearby, None])
                )
                scored = self._verify(queries, nearby[rows], point_indices[columns])
                is_match = (scored.scores >= min_scores[scored.queries]) & (
                    scored.ids != query_ids[scored.queries]
                )
                match_batches.append(scored.take(is_match))
            top_k = Matches(*map(np.concatenate, zip(*match_batches)))
            top_k = top_k.take(np.lexsort((top_k.ids, -top_k.scores, top_k.queries)))
            query_offsets = run_offsets(top_k.queries)
            ranks = (
                np.arange(len(top_k.ids))
                - np.repeat(query_offsets[:-1], np.diff(query_offsets))
                + 1
            )
            min_scores[top_k.queries[ranks == self._k]] = top_k.scores[ranks == self._k]
            top_k = top_k.take(ranks <= self._k)
            inner_radii = np.maximum(inner_radii, outer_radii)
            outer_radii = 2 * outer_radii

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return initial squared radii covering k + 1 points in each centre's leaf, allowing for a self-match."""
        radii = np.full(len(centres), np.inf)
        leaf_ids = self._tree.leaf_of(centres)
        for leaf, point_indices in enumerate(self._tree.leaves):
            if len(point_indices) > self._k:
                distances = _squared_distances(
                    centres[leaf_ids == leaf], self._points[point_indices]
                )
                radii[leaf_ids == leaf] = (
                    np.partition(distances, self._k, axis=1)[:, self._k] + TOLERANCE
                )
        return radii

    def _verify(
        self, queries: np.ndarray, query_rows: np.ndarray, point_rows: np.ndarray
    ) -> Matches:
        scores = np.empty(len(query_rows))
        for start in range(0, len(query_rows), VERIFY_BATCH_SIZE):
            batch = slice(start, start + VERIFY_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_rows[batch], 0),
                self._vectors.take(point_rows[batch], 0),
            )
        self.verified += len(query_rows)
        return Matches(query_rows, self._ids[point_rows], scores)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by bisection. For even degrees of freedom, the upper tail is a finite Poisson sum."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "the number of projections must be even, and the confidence between 0 and 1"
        )
    low, high = 0.0, 10.0 * dof + 100
    while high - low > TOLERANCE:
        mid = (low + high) / 2
        log_terms = (
            i * math.log(mid / 2) - math.lgamma(i + 1) - mid / 2
            for i in range(dof // 2)
        )
        low, high = (
            (mid, high)
            if 1 - sum(map(math.exp, log_terms)) < probability
            else (low, mid)
        )
    return high


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        (centres**2).sum(axis=1)[:, None]
        - 2 * centres @ points.T
        + (points**2).sum(axis=1)
    )
