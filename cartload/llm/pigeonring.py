"""Find 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a segment from which *every* chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
2018). The shortest chains have a threshold of zero, so they serve as blocking keys for grouping
candidates in Spark. Longer chains prune the candidates before the full Hamming distance check.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.components import find_component_roots
from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize

BITS = 64
SLICE_SIZE = 1024


class Pigeonring:
    """Chain filters over a ring of ``num_segments``, to find pairs within ``max_distance`` bits.

    The default of ``2 * max_distance + 1`` segments gives two-segment keys. At a distance of 2,
    these have 25 or 26 bits and produce a tenth as many candidates as a three-segment ring.
    """

    def __init__(self, max_distance: int, num_segments: int | None = None):
        ring_size = (
            min(2 * max_distance + 1, BITS) if num_segments is None else num_segments
        )
        if not 0 <= max_distance < ring_size <= BITS:
            raise ValueError(
                f"{ring_size} segments cannot find a distance of {max_distance}"
            )
        self.max_distance = max_distance
        boundaries = [BITS * index // ring_size for index in range(ring_size + 1)]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        thresholds = [
            length * max_distance // ring_size for length in range(1, ring_size + 1)
        ]
        # For each start and threshold, keep the longest chain's mask; it subsumes the shorter ones.
        self._chains = [
            dict(
                zip(
                    thresholds,
                    map(np.uint64, accumulate(masks[start:] + masks[:start])),
                )
            )
            for start in range(ring_size)
        ]

    @property
    def key_masks(self) -> list[int]:
        """The blocking key bitmask for each start segment, as a signed integer."""
        return [int(chains[0].view(np.int64)) for chains in self._chains]

    def close_pairs(
        self, start: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unequal pairs that pass all chains at ``start``. Inputs must share its key."""
        differences = (left[:, None] ^ right).ravel().view(np.uint64)
        candidates = np.flatnonzero(differences)
        # The last chain covers the whole ring at max_distance, so it is the full Hamming check.
        for threshold, mask in self._chains[start].items():
            if threshold:
                candidates = candidates[
                    np.bitwise_count(differences[candidates] & mask) <= threshold
                ]
        return left[candidates // len(right)], right[candidates % len(right)]


def spanning_links(
    fingerprints_df: DataFrame, ring: Pigeonring, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs.

    ``fingerprints_df`` must have one column of distinct values. Buckets larger than ``slice_size``
    are split into slices, and every pair of slices is compared separately, so no match is missed.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["start"].to_pylist(), batch["left"], batch["right"])
            pairs = (
                ring.close_pairs(start, left.values.to_numpy(), right.values.to_numpy())
                for start, left, right in tiles
            )
            if forests := [
                _spanning_forest(src, dst) for src, dst in pairs if len(src)
            ]:
                yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])

    tiles_df = _build_tiles(fingerprints_df.toDF("fingerprint"), ring, slice_size)
    return tiles_df.mapInArrow(find_edges, "a bigint, b bigint")


def _build_tiles(
    fingerprints_df: DataFrame, ring: Pigeonring, slice_size: int
) -> DataFrame:
    fingerprint = F.col("fingerprint")
    blocking_keys = F.array(*map(fingerprint.bitwiseAND, ring.key_masks))
    entries_df = fingerprints_df.select(
        fingerprint, F.posexplode(blocking_keys).alias("start", "key")
    )
    slice_counts_df = entries_df.groupBy("start", "key").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    entries_df = lookup(
        entries_df, materialize(slice_counts_df.where("slices > 1")), ["start", "key"]
    )

    num_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.pmod(F.xxhash64(fingerprint), num_slices).alias("own")
    other_slice = F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("other")
    replicated_df = entries_df.select(
        "start", "key", fingerprint, own_slice, other_slice
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    tile_keys = ["start", "key", "low", "high"]
    grouped = replicated_df.repartition(*tile_keys).groupBy(*tile_keys)
    tiles_df = grouped.agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), fingerprint)).alias("left"),
        F.collect_list(F.when(F.col("own") == F.col("high"), fingerprint)).alias(
            "right"
        ),
        F.count("*").alias("members"),
    )
    return tiles_df.where("members > 1").select("start", "left", "right")


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge per non-root node, preserving its connected components."""
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[find_component_roots(*np.split(node_idx, 2), len(nodes))]
    return np.stack([roots, nodes])[:, roots != nodes]
