"""Product quantisers and an inverted file (IVF-PQ) index built from two of them (Jégou, Douze and Schmid, 2011).

A product quantiser splits a vector into subspaces and encodes each by its nearest centroid. The *coarse* quantiser
assigns vectors to inverted lists. It uses one subspace unless more lists are needed than can be trained from a sample,
in which case it adds subspaces to form an inverted multi-index (Babenko and Lempitsky, 2012). The *fine* quantiser
encodes the residual in 4 bits per two dimensions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MAX_COARSE_CENTROIDS = 512
_FINE_CENTROIDS, _FINE_DIMENSIONS = 16, 2
_POINTS_PER_CENTROID, _FITTING_STEPS = 64, 10
_HELD_OUT_ONE_IN, _TRIAL_PAIRS = 5, 4_000


@dataclass(frozen=True)
class ProductQuantiser:
    """A product quantiser. ``centroids[s, c]`` is centroid ``c`` of subspace ``s``. Vectors are zero-padded to fit."""

    centroids: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_subspaces: int,
        n_centroids: int,
        rng: np.random.Generator,
    ) -> ProductQuantiser:
        """Run Lloyd's k-means on all subspaces at once, with at most ``n_centroids`` centroids per subspace."""
        points = _split_into_subspaces(
            rng.permutation(sample)[: n_centroids * _POINTS_PER_CENTROID], n_subspaces
        )
        centroids = points[:, :n_centroids].copy()
        for _ in range(_FITTING_STEPS):
            assignments = np.arange(n_subspaces)[:, None], _nearest_centroids(
                points, centroids
            )
            sums = np.zeros_like(centroids)
            counts = np.zeros((*centroids.shape[:2], 1), np.float32)
            np.add.at(sums, assignments, points)
            np.add.at(counts, assignments, 1)
            centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        return cls(centroids)

    def tables(self, vectors: np.ndarray) -> np.ndarray:
        """Return squared-distance lookup tables, indexed by (subspace, vector, centroid)."""
        return _squared_distances(
            _split_into_subspaces(vectors, len(self.centroids)), self.centroids
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest centroid ids, indexed by (vector, subspace)."""
        return _nearest_centroids(
            _split_into_subspaces(vectors, len(self.centroids)), self.centroids
        ).T

    def decode(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return self.centroids[np.arange(len(self.centroids)), codes].reshape(
            len(codes), -1
        )[:, :width]


@dataclass(frozen=True)
class InvertedLists:
    """An IVF-PQ index for unit vectors of dimension ``width``. A search scans the ``probes`` nearest lists."""

    width: int
    coarse: ProductQuantiser
    fine: ProductQuantiser
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> InvertedLists:
        """Fit about ``n_lists`` lists and tune the probe count to reach ``target_recall`` for pairs at ``threshold``.

        Recall is measured on a held-out split of the sample, because the centroids overfit the training vectors.
        """
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        n_held_out = len(sample) // _HELD_OUT_ONE_IN
        held_out = sample[: max(n_held_out, 1)]
        sample = sample[n_held_out:]
        n_subspaces = min(
            max(math.ceil(math.log(n_lists, _MAX_COARSE_CENTROIDS)), 1), width
        )
        n_centroids = min(
            math.ceil(n_lists ** (1 / n_subspaces)), _MAX_COARSE_CENTROIDS
        )
        coarse = ProductQuantiser.fit(sample, n_subspaces, n_centroids, rng)
        residuals = sample - coarse.decode(coarse.encode(sample), width)
        fine = ProductQuantiser.fit(
            residuals,
            2 * math.ceil(width / (2 * _FINE_DIMENSIONS)),
            _FINE_CENTROIDS,
            rng,
        )
        return cls(
            width,
            coarse,
            fine,
            _estimate_probe_count(coarse, held_out, threshold, target_recall, rng),
        )

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the lists to probe for each vector, starting with its assigned list."""
        return _nearest_cells(self.coarse, vectors, self.probes)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed codes of each vector's residual from its list centroid, and its reconstruction error."""
        residuals = vectors - self._centres(list_ids)
        codes = self.fine.encode(residuals).astype(np.uint8)
        errors = np.linalg.norm(residuals - self.fine.decode(codes, self.width), axis=1)
        return codes[:, ::2] << 4 | codes[:, 1::2], errors

    def distances(
        self, queries: np.ndarray, list_id: int, packed_codes: np.ndarray
    ) -> np.ndarray:
        """Compute the distance from each encoded vector in a list to each query, using the queries' lookup tables."""
        tables = np.ascontiguousarray(
            self.fine.tables(queries - self._centres(np.array([list_id]))).swapaxes(
                1, 2
            )
        )
        sq_distances = np.zeros((len(packed_codes), len(queries)), np.float32)
        for high_table, low_table, codes in zip(
            tables[::2], tables[1::2], packed_codes.T
        ):
            sq_distances += high_table[codes >> 4]
            sq_distances += low_table[codes & 15]
        return np.sqrt(np.maximum(sq_distances, 0))

    def _centres(self, list_ids: np.ndarray) -> np.ndarray:
        n_subspaces, n_centroids, _ = self.coarse.centroids.shape
        return self.coarse.decode(
            np.column_stack(np.unravel_index(list_ids, [n_centroids] * n_subspaces)),
            self.width,
        )


def _nearest_cells(
    quantiser: ProductQuantiser, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the ids of the ``k`` nearest cells (centroid combinations), nearest first, pruning after each subspace."""
    cells = np.zeros((len(vectors), 1), np.int64)
    totals = np.zeros((len(vectors), 1), np.float32)
    rows = np.arange(len(vectors))[:, None]
    for table in quantiser.tables(vectors):
        ranked = np.argsort(table, axis=1)[:, :k]
        # Prune pairs outside the top k: (i + 1) * (j + 1) pairs are at least as close as cell i with centroid j.
        i, j = np.nonzero(
            np.outer(np.arange(cells.shape[1]) + 1, np.arange(ranked.shape[1]) + 1) <= k
        )
        cells = cells[:, i] * table.shape[1] + ranked[:, j]
        totals = totals[:, i] + table[rows, ranked[:, j]]
        top_k = np.argsort(totals, axis=1, kind="stable")[:, :k]
        cells = cells[rows, top_k]
        totals = totals[rows, top_k]
    return cells


def _estimate_probe_count(
    coarse: ProductQuantiser,
    sample: np.ndarray,
    threshold: float,
    target_recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed for ``target_recall``, using synthetic pairs with cosine similarity ``threshold``."""
    n_subspaces, n_centroids, _ = coarse.centroids.shape
    if target_recall == 1:
        return n_centroids**n_subspaces
    vectors = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
    orthogonal = rng.normal(size=vectors.shape).astype(np.float32)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    neighbours = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    queries = np.vstack([vectors, neighbours])
    n_probes = 64
    target_cells = _nearest_cells(coarse, np.vstack([neighbours, vectors]), 1)
    while True:
        recalls = np.cumsum(
            (_nearest_cells(coarse, queries, n_probes) == target_cells).sum(axis=0)
        ) / len(queries)
        if recalls[-1] >= target_recall:
            return int(np.searchsorted(recalls, target_recall)) + 1
        n_probes *= 2


def _split_into_subspaces(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    """Zero-pad and split the vectors into an array indexed by (subspace, vector, component)."""
    padded = np.pad(
        vectors.astype(np.float32), [(0, 0), (0, -vectors.shape[1] % n_subspaces)]
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_distances = points @ (-2 * centroids.swapaxes(1, 2))
    sq_distances += np.square(points).sum(axis=2)[:, :, None]
    sq_distances += np.square(centroids).sum(axis=2)[:, None, :]
    return sq_distances


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, batch_size: int = 2_048
) -> np.ndarray:
    batches = (
        points[:, start : start + batch_size]
        for start in range(0, points.shape[1], batch_size)
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=2) for batch in batches],
        axis=1,
    )
