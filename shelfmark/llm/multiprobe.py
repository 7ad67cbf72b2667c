"""Multi-probe p-stable LSH for one block of vectors (Lv et al., VLDB 2007).

Each hash quantises a Gaussian projection into equal-width slots, and a bucket is a tuple of slots.
A neighbour outside the query's bucket most likely lies just across the slot boundaries closest to
the query, so those buckets are probed next.

Maximum inner product search is reduced to nearest-neighbour search by normalising queries, scaling
all vectors by a common factor, and adding a coordinate that brings each vector to unit length.
"""

import functools
import heapq

import numpy as np

from shelfmark.llm.tasks import lengths_to_offsets, concat_ranges

N_HASHES = 12
N_PROBES = 128

_TABLES_PER_ROUND = 4
_MAX_ROUNDS = 16
# Slot width as a multiple of the typical distance to the k-th nearest neighbour.
_WIDTH_PER_DISTANCE = 2.0
_N_CALIBRATION_QUERIES = 32
# Distances, in slot widths, at which the probability of finding a neighbour is tabulated.
_DISTANCE_GRID = np.linspace(0, 1.5, 31)


@functools.cache
def perturbations() -> np.ndarray:
    """Return the perturbation sets as 0/1 masks of slot boundaries to cross, most promising first.

    Column ``j`` is a query's ``j``-th nearest boundary, so columns ``j`` and ``-1 - j`` bound the
    same slot. Sets with a smaller expected sum of squared distances are more likely to succeed.
    """
    rank = np.arange(1, N_HASHES + 1)
    near_cost = rank * (rank + 1) / (4 * (N_HASHES + 1) * (N_HASHES + 2))
    cost = np.concatenate([near_cost, (1 - rank / (N_HASHES + 1) + near_cost)[::-1]])
    masks = np.zeros((N_PROBES, len(cost)), np.uint64)
    heap = [(cost[0], [0])]
    n_masks = 1
    while n_masks < N_PROBES:
        _, boundaries = heapq.heappop(heap)
        if (next_boundary := boundaries[-1] + 1) < len(cost):
            for successor in (
                [*boundaries[:-1], next_boundary],
                [*boundaries, next_boundary],
            ):
                heapq.heappush(heap, (cost[successor].sum(), successor))
        if not any(len(cost) - 1 - boundary in boundaries for boundary in boundaries):
            masks[n_masks, boundaries] = 1
            n_masks += 1
    return masks


def bucket_keys(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bucket keys for projected positions, given in slot widths along the last axis."""
    return (np.floor(positions).astype(np.int64).view(np.uint64) * weights).sum(axis=-1)


def probe_keys(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bucket keys to probe: each position's own bucket, then its perturbations."""
    slot_offsets = positions % 1
    boundary_order = np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1).argsort(
        axis=-1
    )
    key_deltas = np.concatenate([-weights, weights])[boundary_order]
    return bucket_keys(positions, weights)[..., None] + key_deltas @ perturbations().T


def success_probability(distance: float) -> float:
    """Return the probability that one table's probes find a vector at ``distance`` slot widths."""
    return np.interp(
        distance, _DISTANCE_GRID, _simulate_success_probabilities(), right=0
    )


class MultiProbeIndex:
    """An LSH index over non-zero vectors of equal dimension. Hash tables are built lazily."""

    def __init__(
        self, vectors: np.ndarray, queries: np.ndarray, k: int, seed: int
    ) -> None:
        """Calibrate the slot width on the ``k``-th nearest neighbours of the first few queries."""
        self._vectors = vectors
        self._random = np.random.default_rng(seed)
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        self._rough = (vectors / self._scale).astype(np.float32)
        self._lift = np.sqrt((1 - (norms / self._scale) ** 2).clip(0))
        kth_index = -min(k + 1, len(vectors))
        kth_distances = [
            self._distance(query, np.partition(vectors @ query, kth_index)[kth_index])
            for query in queries[:_N_CALIBRATION_QUERIES]
        ]
        self._width = _WIDTH_PER_DISTANCE * max(np.quantile(kth_distances, 0.75), 1e-3)
        self._weights = _generate_key_weights(self._random)
        self._cell_bits = (4 * len(vectors)).bit_length()
        self._rounds: list[tuple[np.ndarray, ...]] = []

    def search(
        self, query: np.ndarray, is_excluded: np.ndarray, k: int, target_recall: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows found, their exact scores, and the number of rows scored.

        Tables are probed until a vector as close as the ``k``-th result would have been found with
        probability ``target_recall``. If the tables run out, the remaining rows are scanned.
        """
        is_seen = is_excluded.copy()
        rows = np.empty(0, np.int64)
        miss_probability = 1.0
        unit_query = query / np.linalg.norm(query)
        for n_rounds in range(1, _MAX_ROUNDS + 2):
            was_seen = is_seen.copy()
            if n_rounds <= _MAX_ROUNDS:
                is_seen[self._probe(n_rounds - 1, unit_query)] = True
            else:
                is_seen[:] = True
            candidates = np.concatenate([rows, np.flatnonzero(is_seen != was_seen)])
            rows, scores = rerank(
                self._vectors, query, self._contenders(candidates, unit_query, k), k
            )
            if len(rows) == k:
                hit_probability = success_probability(
                    self._distance(query, scores[-1]) / self._width
                )
                miss_probability = (1 - hit_probability) ** (
                    n_rounds * _TABLES_PER_ROUND
                )
            if miss_probability <= 1 - target_recall or is_seen.all():
                break
        return rows, scores, np.count_nonzero(is_seen & ~is_excluded)

    def _distance(self, query: np.ndarray, score: float) -> float:
        return np.sqrt(max(0.0, 2 - 2 * score / (np.linalg.norm(query) * self._scale)))

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter top-``k`` candidates in float32, allowing for worst-case rounding error."""
        if len(rows) <= k:
            return rows
        approx_scores = self._rough.take(rows, axis=0) @ unit_query.astype(np.float32)
        margin = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        return rows[approx_scores >= np.partition(approx_scores, -k)[-k] - margin]

    def _probe(self, round_index: int, unit_query: np.ndarray) -> np.ndarray:
        """Return the rows in the probed buckets of one round's tables, including duplicates."""
        if round_index == len(self._rounds):
            self._rounds.append(self._build_round())
        projections, shifts, bucket_offsets, rows = self._rounds[round_index]
        positions = unit_query @ projections + shifts
        buckets = self._cells(
            probe_keys(positions.reshape(-1, N_HASHES), self._weights).T
        ).ravel()
        starts = bucket_offsets.take(buckets)
        return rows.take(
            concat_ranges(starts, bucket_offsets.take(buckets + 1) - starts)
        )

    def _build_round(self) -> tuple[np.ndarray, ...]:
        shape = self._vectors.shape[1] + 1, _TABLES_PER_ROUND * N_HASHES
        projections = self._random.standard_normal(shape) / self._width
        shifts = self._random.random(shape[1])
        positions = self._vectors @ (projections[:-1] / self._scale)
        positions += np.outer(self._lift, projections[-1]) + shifts
        keys = bucket_keys(
            positions.reshape(-1, _TABLES_PER_ROUND, N_HASHES), self._weights
        )
        buckets = self._cells(keys).ravel()
        sizes = np.bincount(buckets, minlength=_TABLES_PER_ROUND << self._cell_bits)
        rows = buckets.argsort() // _TABLES_PER_ROUND
        return (
            projections[:-1],
            shifts,
            lengths_to_offsets(sizes).astype(np.int32),
            rows.astype(np.int32),
        )

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Map bucket keys to storage indices. The last axis indexes the tables of a round."""
        table_offsets = np.arange(_TABLES_PER_ROUND) << self._cell_bits
        return table_offsets + (keys >> np.uint64(64 - self._cell_bits)).astype(
            np.int64
        )


def rerank(
    vectors: np.ndarray, query: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``rows`` and their exact scores. Ties go to the lower row index."""
    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
    scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort([rows, -scores])[:k]
    return rows[order], scores[order]


@functools.cache
def _simulate_success_probabilities() -> np.ndarray:
    """Estimate the success probability at each grid distance by Monte Carlo simulation.

    Projected differences are Gaussian regardless of the data, so this only needs to run once.
    """
    rng = np.random.default_rng(0)
    weights = _generate_key_weights(rng)
    shape = (10_000, N_HASHES)
    queries = rng.random(shape)
    offsets = rng.standard_normal(shape)
    probed_keys = probe_keys(queries, weights)
    neighbour_keys = (
        bucket_keys(queries + distance * offsets, weights)
        for distance in _DISTANCE_GRID
    )
    return np.array(
        [(probed_keys == keys[:, None]).any(axis=1).mean() for keys in neighbour_keys]
    )


def _generate_key_weights(rng: np.random.Generator) -> np.ndarray:
    return rng.integers(0, 1 << 64, N_HASHES, np.uint64)
