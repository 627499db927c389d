"""An inverted file (IVF) index with product-quantized residuals.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Each vector is assigned
to the inverted list of its nearest coarse centroid. Its residual is split into subvectors, and each subvector is
stored as the one-byte index of the nearest codeword in that subspace's codebook.

Regions add a level above the lists, following Babenko and Lempitsky, "Efficient Indexing of Billion-Scale Datasets of
Deep Descriptors" (2016). All regions share the same list centroids, relative to their own centroid, so a small
training sample yields many lists.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 2**22


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition defined by ``centroids`` of shape (cell, dimension)."""

    centroids: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.centroids.shape[1]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and its residual from that cell's centroid."""
        cells = _find_nearest_centroids(vectors, self.centroids)
        return cells, vectors - self.centroids[cells]

    def probes(
        self,
        vectors: np.ndarray,
        cells: np.ndarray,
        radius: float,
        max_probes: int | None = None,
    ) -> np.ndarray:
        """Return a (vector, cell) mask of the cells to probe, given each vector's assigned cell in ``cells``.

        A cell is probed if its boundary with the assigned cell is within ``radius`` of the vector. ``max_probes``
        limits the cells per vector, keeping the assigned cell and those with the nearest centroids.
        """
        distances = _squared_distances(vectors, self.centroids)
        margins = distances - np.take_along_axis(distances, cells[:, None], axis=1)
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centroids[cells], self.centroids), 0)
        )
        is_probed = margins <= 2 * radius * centroid_distances + 1e-9
        if max_probes is not None and max_probes < len(self.centroids):
            margins[~is_probed] = np.inf
            np.put_along_axis(margins, cells[:, None], -np.inf, axis=1)
            np.put_along_axis(
                is_probed,
                np.argpartition(margins, max_probes, axis=1)[:, max_probes:],
                False,
                axis=1,
            )
        return is_probed


@dataclass(frozen=True)
class ProductQuantizer(VoronoiCells):
    """Coarse ``centroids`` (list, dimension) and residual ``codebooks`` (subspace, code, subspace dimension)."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        subspace_width: int,
        n_codes: int,
        seed: int = 0,
    ) -> Self:
        """Fit centroids and codebooks with k-means. The sample's dimension must be a multiple of ``subspace_width``."""
        if not 1 <= n_codes <= 256:
            raise ValueError("A code must fit a byte")
        rng = np.random.default_rng(seed)
        centroids = _k_means(sample, n_lists, rng)
        subvectors = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)],
            subspace_width,
        )
        return cls(
            centroids, np.stack([_k_means(part, n_codes, rng) for part in subvectors])
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list ID, its codes (vector, subspace) and its L2 reconstruction error."""
        list_ids, residuals = self.assign(vectors)
        subvectors = _split_subspaces(residuals, self.codebooks.shape[2])
        codes = np.stack(
            [
                _find_nearest_centroids(part, codebook)
                for part, codebook in zip(subvectors, self.codebooks)
            ]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8, order="C"),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances (vector, query) from exact queries to one list's encoded vectors.

        Each subspace gets a lookup table of codeword-to-query distances, and each vector sums one row per table.
        """
        subvectors = _split_subspaces(
            queries - self.centroids[list_id], self.codebooks.shape[2]
        ).astype(np.float32)
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, subspace_codes in zip(
            subvectors, self.codebooks.astype(np.float32), codes.T
        ):
            distances += _squared_distances(codebook, part).take(subspace_codes, axis=0)
        return distances


@dataclass(frozen=True)
class VectorIndex:
    """A two-level index: ``regions`` partitions the vectors, and ``lists`` quantizes their residuals."""

    regions: VoronoiCells
    lists: ProductQuantizer

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_regions: int,
        n_lists: int,
        subspace_width: int,
        n_codes: int,
        seed: int = 0,
    ) -> Self:
        """Fit an index with ``n_regions`` regions of ``n_lists`` lists each."""
        regions = VoronoiCells(_k_means(sample, n_regions, np.random.default_rng(seed)))
        _, residuals = regions.assign(sample)
        return cls(
            regions,
            ProductQuantizer.fit(residuals, n_lists, subspace_width, n_codes, seed),
        )


def _split_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(vectors.reshape(len(vectors), -1, width).swapaxes(0, 1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ (-2 * right.T) + (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    n_batches = len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    return np.concatenate(
        [
            (batch @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in np.array_split(points, n_batches)
        ]
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
