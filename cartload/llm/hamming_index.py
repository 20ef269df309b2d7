"""Find all indexed fingerprints within a Hamming radius using multi-index hashing.

If two 64-bit fingerprints differ in at most r bits, one of their four 16-bit blocks differs in at
most r / 4 (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Queries far outnumber indexed fingerprints here, so each fingerprint is indexed under all
block values near its own, and a query needs only one lookup per block.
"""

import math
from collections.abc import Iterator

import numpy as np

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_QUERY_BATCH_SIZE = 2**15


class HammingIndex:
    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES, dtype=np.uint16))
        self._tables = []
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            # Exceeding all four per-block radii requires at least radius + 1 differing bits.
            flip_masks = np.flatnonzero(
                popcounts <= (radius - block) // _BLOCKS
            ).astype(np.uint16)
            neighbors = (values[:, None] ^ flip_masks).ravel()
            postings = (
                np.argsort(neighbors, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            bucket_sizes = np.bincount(neighbors, minlength=_BLOCK_VALUES)
            bucket_starts = np.concatenate([[0], np.cumsum(bucket_sizes)]).astype(
                np.int32
            )
            self._tables.append((bucket_sizes > 0, bucket_starts, postings))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, fingerprint index, distance) rows, possibly with duplicates."""
        matches = [np.empty((0, 3), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            matches += self._matches(queries[start : start + _QUERY_BATCH_SIZE], start)
        return np.vstack(matches)

    def _matches(self, queries: np.ndarray, batch_start: int) -> Iterator[np.ndarray]:
        for values, (occupied, bucket_starts, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(values))
            buckets = values[hits].astype(np.intp)
            starts = bucket_starts[buckets]
            sizes = bucket_starts[buckets + 1] - starts
            query_idx = np.repeat(hits, sizes)
            offsets = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            candidate_idx = postings[np.arange(len(query_idx)) + offsets]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[candidate_idx]
            )
            if len(matches := np.flatnonzero(distances <= self._radius)):
                yield np.column_stack(
                    [
                        batch_start + query_idx[matches],
                        candidate_idx[matches],
                        distances[matches],
                    ]
                )


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of index entries stored for each fingerprint."""
    radii = ((radius - block) // _BLOCKS for block in range(_BLOCKS))
    return sum(
        math.comb(64 // _BLOCKS, bits)
        for max_bits in radii
        for bits in range(max_bits + 1)
    )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
