"""Word shingle sets, with MinHash signatures and exact pairwise intersection sizes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sightmill.llm.batches import lengths_to_offsets, concat_ranges
from sightmill.llm.words import TokenizedBatch, extend_hashes

N_MINHASHES = 128

_SHINGLE_BATCH_SIZE = 2**15
_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class ShingleSets:
    """One sorted array of distinct 64-bit shingle hashes per text."""

    sets: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build ASCII-lowercased word shingles. Short texts yield one shingle, blank texts none."""
        words = TokenizedBatch.split(pc.ascii_lower(texts))
        # Zero-pad each text so short ones fill a shingle and no shingle spans two texts.
        offsets = lengths_to_offsets(words.lengths + shingle_size)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.hashes
        hashes = padded
        for shift in range(1, shingle_size):
            hashes = extend_hashes(hashes[:-1], padded[shift:])
        counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
        return cls(
            [_distinct(hashes[start : start + n]) for start, n in zip(offsets, counts)]
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.array([len(shingles) for shingles in self.sets], np.int64)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self.sets]

    def minhashes(self, seed: int) -> np.ndarray:
        """Return each set's MinHash signature: 32 bits for each of ``N_MINHASHES`` permutations."""
        multipliers = np.random.default_rng(seed).integers(
            2**64, size=N_MINHASHES, dtype=np.uint64
        )
        shingles = np.concatenate(self.sets)
        set_indices = np.repeat(np.arange(len(self.sets)), self.sizes())
        signatures = np.full((len(self.sets), N_MINHASHES), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            set_starts = np.flatnonzero(np.diff(set_indices[batch], prepend=-1))
            minima = [
                np.minimum.reduceat(shingles[batch] * multiplier, set_starts)
                for multiplier in multipliers | 1
            ]
            rows = set_indices[batch][set_starts]
            signatures[rows] = np.minimum(signatures[rows], np.transpose(minima))
        return (signatures >> np.uint64(8)).astype("<u4")

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes."""
        n_sets, sizes = len(self.sets), self.sizes()
        shingles = np.concatenate(self.sets)
        sort_order = np.argsort(shingles)
        is_run_start = np.append(_run_start_mask(shingles[sort_order]), True)
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        rows = np.repeat(np.arange(n_sets), sizes)[sort_order[is_shared]]
        columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        batch_width = max(1, _MAX_MATRIX_CELLS // n_sets)
        for start in range(0, columns.max(initial=-1) + 1, batch_width):
            batch = slice(*np.searchsorted(columns, [start, start + batch_width]))
            incidence = np.zeros((n_sets, columns[batch][-1] - start + 1), np.float32)
            incidence[rows[batch], columns[batch] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, sizes)
        return overlaps


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_run_start_mask(values)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
