"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEBOOK_SIZE = 256

_KMEANS_ITERATIONS = 10
_MATMUL_BATCH_ROWS = 2048


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _MATMUL_BATCH_ROWS + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return k-means centroids for ``points``, which must be in random order."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors,
        range(SUBSPACE_DIMENSIONS, vectors.shape[1], SUBSPACE_DIMENSIONS),
        axis=1,
    )


@dataclass(frozen=True)
class ProductQuantiser:
    """Inverted list centroids, one codebook per residual subspace, and the number of lists to probe per vector."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its assigned list first), PQ codes and reconstruction error."""
        distances = _squared_distances(vectors, self.centres)
        probe_lists = np.argpartition(distances, (0, self.probes - 1), axis=1)[
            :, : self.probes
        ]
        residuals = vectors - self.centres[probe_lists[:, 0]]
        codes = [
            _nearest(subvectors, codebook)
            for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            probe_lists,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances between a list's encoded vectors (rows) and unquantised queries (columns).

        Uses asymmetric distance computation, with one lookup table per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _split_subspaces(queries - self.centres[list_id])
        for code, codebook, subvectors in zip(codes.T, self.codebooks, residuals):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances


def fit_quantiser(
    sample: np.ndarray, num_lists: int, threshold: float, recall: float
) -> ProductQuantiser:
    """Fit on a shuffled ``sample``, with enough probes to reach ``recall`` for pairs at the similarity ``threshold``."""
    holdout_size = min(len(sample) // 8, _MATMUL_BATCH_ROWS)
    points = sample[holdout_size:]
    centroids = _fit_kmeans(points, num_lists)
    residuals = (points - centroids[_nearest(points, centroids)])[: 32 * CODEBOOK_SIZE]
    codebooks = [
        _fit_kmeans(np.ascontiguousarray(subvectors), CODEBOOK_SIZE)
        for subvectors in _split_subspaces(residuals)
    ]
    can_calibrate = holdout_size and sample.shape[1] > 1
    num_probes = (
        _estimate_probe_count(sample[:holdout_size], centroids, threshold, recall)
        if can_calibrate
        else len(centroids)
    )
    return ProductQuantiser(centroids, codebooks, num_probes)


def _estimate_probe_count(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the probes needed for ``recall`` by pairing vectors with random rotations at similarity ``threshold``."""
    vectors = np.resize(vectors, (_MATMUL_BATCH_ROWS, vectors.shape[1]))
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rotated = (threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal).astype(
        np.float32
    )
    distances = _squared_distances(vectors, centroids)
    rotated_distances = _squared_distances(rotated, centroids)

    def count_probes(
        query_distances: np.ndarray, target_distances: np.ndarray
    ) -> np.ndarray:
        return (
            query_distances
            <= np.take_along_axis(
                query_distances, target_distances.argmin(axis=1)[:, None], axis=1
            )
        ).sum(axis=1)

    probe_counts = np.minimum(
        count_probes(distances, rotated_distances),
        count_probes(rotated_distances, distances),
    )
    return int(np.quantile(probe_counts, recall, method="higher"))
