"""Top-k cosine similarity search between two blocks of vectors that fit in one task."""

import numpy as np

from sightmill.functions.vectors import lengths, rowwise_dot

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 64
_EXTRA_CANDIDATES = 32

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class NearestNeighborIndex:
    """An exact cosine similarity index over a block of corpus vectors and their ids.

    A matrix product finds every pair that could be in the top k, allowing for rounding error. It
    runs in single precision unless the vectors are too similar for that. The candidates are then
    rescored pair by pair, so that identical vectors tie exactly regardless of their block.
    """

    def __init__(self, corpus: np.ndarray, ids: np.ndarray):
        self.corpus = corpus
        self.ids = ids
        self.lengths = lengths(corpus)
        self._units = {}

    def best(self, queries: np.ndarray, k: int) -> Matches:
        """Return query indices, corpus indices and cosines for each query's top ``k`` matches.

        Ties are broken by the lowest id.
        """
        k = min(k, len(self.corpus))
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(queries) if k else 0, _QUERY_BATCH_SIZE):
            query_idx, corpus_idx, cosines = self._best_of_few(
                queries[start : start + _QUERY_BATCH_SIZE], k
            )
            matches.append((start + query_idx, corpus_idx, cosines))
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _best_of_few(self, queries: np.ndarray, k: int) -> Matches:
        query_norms = lengths(queries)
        for dtype in (np.float32, np.float64):
            query_idx, corpus_idx = self._contenders(
                _normalize_rows(queries, query_norms, dtype), k
            )
            if len(query_idx) <= (k + _EXTRA_CANDIDATES) * len(queries):
                break
        split_points = range(_PAIR_BATCH_SIZE, len(query_idx), _PAIR_BATCH_SIZE)
        pair_batches = zip(
            np.split(query_idx, split_points), np.split(corpus_idx, split_points)
        )
        dots = np.concatenate(
            [rowwise_dot(queries[a], self.corpus[b]) for a, b in pair_batches]
        )
        cosines = dots / (query_norms[query_idx] * self.lengths[corpus_idx])
        order = np.lexsort((self.ids[corpus_idx], -cosines, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = order[rank < k]
        return query_idx[top_k], corpus_idx[top_k], cosines[top_k]

    def _contenders(
        self, unit_queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices (ascending) and corpus indices of top-k candidate pairs."""
        dtype = unit_queries.dtype
        if dtype not in self._units:
            self._units[dtype] = _normalize_rows(self.corpus, self.lengths, dtype)
        approx_cosines = unit_queries @ self._units[dtype].T
        kth_best = (
            approx_cosines.max(axis=1)
            if k == 1
            else np.partition(approx_cosines, -k, axis=1)[:, -k]
        )
        margin = (unit_queries.shape[1] + 2) * np.finfo(dtype).eps
        return np.divmod(
            np.flatnonzero(approx_cosines >= (kth_best - margin)[:, None]),
            len(self.ids),
        )


def partition_by_direction(
    vectors: np.ndarray, sizes: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Partition row indices into groups of vectors with similar direction.

    A group is split along its first principal component until its ``sizes`` sum to at most
    ``capacity`` or it holds a single row.
    """
    unit_vectors = _normalize_rows(vectors, lengths(vectors), np.float64)
    groups, pending = [], [np.arange(len(vectors))]
    while pending:
        indices = pending.pop()
        if len(indices) == 1 or sizes[indices].sum() <= capacity:
            groups.append(indices)
            continue
        centred = unit_vectors[indices] - unit_vectors[indices].mean(axis=0)
        projections = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0]
        split_point = np.clip(
            np.count_nonzero(projections < 0),
            len(indices) // 8 or 1,
            len(indices) * 7 // 8,
        )
        pending.extend(np.split(indices[np.argsort(projections)], [split_point]))
    return groups


def _normalize_rows(matrix: np.ndarray, row_norms: np.ndarray, dtype) -> np.ndarray:
    return np.divide(matrix, row_norms[:, None], out=np.empty(matrix.shape, dtype))
