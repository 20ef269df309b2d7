"""Sliding-window SimHash fingerprints, computed at a cost independent of the window size."""

from collections.abc import Sequence

import numpy as np

from cartload.llm.text import combine_hashes

# Windows per batch, chosen so that their bit counts fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**11


def shingle_hashes(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash each shingle of ``shingle_words`` consecutive words."""
    num_shingles = max(len(word_hashes) - shingle_words + 1, 0)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_words):
        hashes = combine_hashes(hashes, word_hashes[offset : offset + num_shingles])
    return hashes


def window_fingerprints(
    shingles: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return the SimHash of every sliding window of shingles, with one array per window size.

    A fingerprint bit is set if more than half of the window's shingles have it set. Bit counts are
    derived from prefix sums. The counters are just wide enough for the largest window, and several
    are packed into each machine word for addition. They can overflow into each other, but the
    overflow cancels out when two prefix sums are subtracted.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    results = [
        np.empty(max(len(shingles) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    for start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
        batch_shingles = shingles[
            start : start + _WINDOW_BATCH_SIZE + max(window_sizes)
        ]
        bits = np.unpackbits(batch_shingles.view(np.uint8), bitorder="little").astype(
            counter_dtype, copy=False
        )
        prefix_sums = np.zeros(
            (len(batch_shingles) + 1, 8 * counter_dtype.itemsize), np.uint64
        )
        np.cumsum(
            bits.view(np.uint64).reshape(len(batch_shingles), -1),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, fingerprints in zip(window_sizes, results):
            output = fingerprints[start : start + _WINDOW_BATCH_SIZE]
            bit_counts = (
                prefix_sums[size : size + len(output)] - prefix_sums[: len(output)]
            ).view(counter_dtype)
            output[:] = np.packbits(bit_counts > size // 2, bitorder="little").view(
                np.uint64
            )
    return results


def span_fingerprints(
    shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return SimHashes for a small set of shingle spans, given their starts and positive sizes."""
    offsets = np.cumsum(sizes) - sizes
    span_shingles = shingles[
        np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    ]
    bits = np.unpackbits(span_shingles.view(np.uint8), bitorder="little").reshape(
        len(span_shingles), -1
    )
    bit_counts = np.add.reduceat(bits, offsets, dtype=np.min_scalar_type(sizes.max()))
    return np.packbits(bit_counts > sizes[:, None] // 2, bitorder="little").view(
        np.uint64
    )
