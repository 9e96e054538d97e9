"""Nearest-centroid search that prunes distance computations using Ptolemy's inequality (Hetland, 2009).

For a point x, a centroid c and any two pivots p and q, ``|xc| |pq| >= | |xp| |cq| - |xq| |cp| |``. The pivots are
fixed, so point-to-pivot distances are computed once and give a lower bound on the distance to any later centroid.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from docketlake.llm.points import max_abs, widen_integers

# Pivot distances are cached in single precision. This is 16 times their maximum relative rounding error.
_ROUNDING_TOLERANCE = 2.0**-20


class NearestCentroids(NamedTuple):
    """Per-point ``clusters`` and exact squared ``distances``. ``measured`` is the total number of distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: int


@dataclass(frozen=True)
class Pivots:
    """Distinct pivot ``points`` on the integer grid, and the index ``pairs`` used to compute lower bounds."""

    points: np.ndarray
    pairs: list[tuple[int, int]]

    @classmethod
    def among(cls, candidates: np.ndarray) -> Pivots:
        """Deduplicate the candidates and pair each with the one farthest from it. A single pivot has no pair."""
        points = np.unique(candidates, axis=0)
        farthest_pairs = [
            (i, int(row.argmax()))
            for i, row in enumerate(_pairwise_distances(points, points))
        ]
        return cls(
            points,
            sorted(
                {
                    (min(pair), max(pair))
                    for pair in farthest_pairs
                    if pair[0] != pair[1]
                }
            ),
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each pivot, in single precision for caching."""
        return _pairwise_distances(points, self.points).astype(np.float32)

    def lower_bounds(
        self, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return an integer-valued lower bound on the squared distance between each point and each centroid.

        The two products may nearly cancel, so the rounding tolerance is relative to their sum.
        """
        to_centroids = _pairwise_distances(self.points, centroids)
        between_pivots = _pairwise_distances(self.points, self.points)
        bounds = np.zeros((len(pivot_distances), len(centroids)))
        for p, q in self.pairs:
            xp_cq = np.outer(pivot_distances[:, p], to_centroids[q])
            xq_cp = np.outer(pivot_distances[:, q], to_centroids[p])
            np.maximum(
                bounds,
                (np.abs(xp_cq - xq_cp) - _ROUNDING_TOLERANCE * (xp_cq + xq_cp))
                / between_pivots[p, q],
                out=bounds,
            )
        return np.floor(np.square(bounds))

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each point's nearest centroid, breaking ties by the lowest index.

        The centroid with the lowest bound gives the initial best distance. For any other centroid, the exact integer
        distance is computed only if its bound does not exceed the current best.
        """
        bounds = self.lower_bounds(pivot_distances, centroids)
        points = widen_integers(
            points, points.shape[1] * (max_abs(points) + max_abs(centroids)) ** 2
        )
        initial_clusters = bounds.argmin(axis=1)
        clusters = initial_clusters.copy()
        min_distances = _squared_norms(points - centroids[initial_clusters])
        n_computed = len(points)
        for cluster_id, centroid in enumerate(centroids):
            candidate_idx = np.flatnonzero(
                (bounds[:, cluster_id] <= min_distances)
                & (initial_clusters != cluster_id)
            )
            distances = _squared_norms(points[candidate_idx] - centroid)
            current_min = min_distances[candidate_idx]
            is_better = (distances < current_min) | (
                (distances == current_min) & (cluster_id < clusters[candidate_idx])
            )
            (
                clusters[candidate_idx[is_better]],
                min_distances[candidate_idx[is_better]],
            ) = (cluster_id, distances[is_better])
            n_computed += len(candidate_idx)
        return NearestCentroids(clusters, min_distances, n_computed)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _pairwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, using exact differences to avoid losing precision for nearby points."""
    distances = np.empty((len(points), len(targets)))
    for i, target in enumerate(targets):
        distances[:, i] = np.sqrt(_squared_norms((points - target).astype(float)))
    return distances
