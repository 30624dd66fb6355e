"""Partition unit vectors into regions so that a search can prune the regions outside its radius."""

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 8
_NUM_PROBES = 400
# Target recall: the fraction of a vector's nearest neighbours that should lie in the regions searched for it.
_COVERAGE = 0.99
# The same target in standard deviations, for a neighbour that lies in a random direction.
_MARGIN = 2.5


@dataclass(frozen=True)
class Regions:
    """Voronoi regions around ``centres``. A search crosses boundaries within ``reach`` times its radius."""

    centres: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int, k: int) -> "Regions":
        """Fit up to ``max_centroids`` by spherical k-means, and calibrate ``reach`` on the sample's nearest neighbours."""
        centroids = _init_centroids(sample, max_centroids)
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, cls(centroids, 1).homes(sample), sample)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)

        regions = cls(centroids, 1)
        probes = sample[:_NUM_PROBES]
        assignments = regions.homes(sample)
        distance_ratios = []
        for probe, boundary_distances in zip(probes, regions.gaps(probes)):
            nearest = np.argpartition(-sample @ probe, min(k, len(sample) - 1))[: k + 1]
            radius = np.linalg.norm(sample[nearest] - probe, axis=1).max()
            distance_ratios.extend(
                boundary_distances[assignments[nearest]] / max(radius, 1e-6)
            )
        return cls(
            centroids,
            min(
                1.0,
                max(
                    np.quantile(distance_ratios, _COVERAGE),
                    _MARGIN / math.sqrt(sample.shape[1]),
                ),
            ),
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        batches = np.array_split(vectors, 1 + len(vectors) // 2048)
        return np.concatenate(
            [(batch @ self.centres.T).argmax(axis=1) for batch in batches]
        )

    def gaps(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to the boundary between its assigned region and each region."""
        cosines = vectors @ self.centres.T
        centroid_distances = np.sqrt(
            np.maximum(
                2 - 2 * self.centres[cosines.argmax(axis=1)] @ self.centres.T, 1e-12
            )
        )
        return (cosines.max(axis=1, keepdims=True) - cosines) / centroid_distances


def _init_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Sample initial centroids in proportion to their squared distance from those already selected (k-means++)."""
    rng = np.random.default_rng(0)
    selected = []
    distances = np.full(len(sample), 2.0)
    while len(selected) < max_centroids and distances.max() > 1e-9:
        selected.append(rng.choice(len(sample), p=distances / distances.sum()))
        distances = np.minimum(
            distances, np.maximum(1 - sample @ sample[selected[-1]], 0)
        )
    return sample[selected]
