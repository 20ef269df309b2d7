"""Detect verbatim or lightly edited benchmark items in documents.

A sliding window of the item's length moves over each document one word at a time. Its SimHash is
looked up in a Hamming index of the items, which has no false negatives within its radius. Each
candidate is then verified against the actual shingles, along with its neighboring windows, because
the window with the lowest Hamming distance may not be the most similar. The items are shipped to
the tasks, so documents are never shuffled.

Items of similar length are bucketed into one window size, so a benchmark with hundreds of lengths
needs only a few dozen sizes. An item slightly longer than its window size is indexed by its first
and last windows and verified at full length. A document slightly shorter than a window is looked
up as a whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import apply_batch_udf
from cartload.llm.hamming_index import HammingIndex, entries_per_fingerprint
from cartload.llm.text import encode_utf8, word_hashes
from cartload.llm.windows import shingle_hashes, span_fingerprints, window_fingerprints
from cartload.runtime.frames import unique_column_name
from cartload.runtime.scratch import materialize

# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
# A larger radius needs more index entries per item, so fewer items fit in each pass.
_INDEX_ENTRIES_PER_PASS = 2**26

# (document index, window start, [item index, offset of the matching window within the item])
_Hit = tuple[int, int, list[int]]


class ContaminationMatch(NamedTuple):
    """A benchmark item found in a document: its span (0-based, normalized words) and similarity."""

    item_id: object
    first_word: int
    words: int
    similarity: float


def plain_text(text: bytes) -> bytes:
    """Lowercase text and replace non-alphanumerics with spaces so matching ignores formatting."""
    if not text.isascii():
        text = (
            _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace"))
            .lower()
            .encode()
        )
    return text.lower().translate(_PUNCTUATION_TO_SPACES)


def window_similarities(
    item_words: Sequence[bytes],
    doc_words: Sequence[bytes],
    starts: range,
    shingle_words: int,
) -> Iterator[float]:
    """Yield the similarity between an item and the same-length window at each start, in one pass.

    The metric is Jaccard similarity over shingles, weighted by frequency. Windows are truncated at
    the document boundaries.
    """

    def get_shingle(words: Sequence[bytes], offset: int) -> tuple[bytes, ...]:
        return tuple(words[offset : offset + shingle_words])

    item_size = len(item_words) - shingle_words + 1
    valid_offsets = range(len(doc_words) - shingle_words + 1)
    unmatched = Counter(get_shingle(item_words, offset) for offset in range(item_size))
    intersection = window_size = 0
    for start in range(starts.start - item_size + 1, starts.stop):
        if (last := start + item_size - 1) in valid_offsets:
            unmatched[added := get_shingle(doc_words, last)] -= 1
            intersection = intersection + (unmatched[added] >= 0)
            window_size = window_size + 1
        if start in starts:
            yield intersection / (item_size + window_size - intersection)
            if start in valid_offsets:
                unmatched[removed := get_shingle(doc_words, start)] += 1
                intersection = intersection - (unmatched[removed] > 0)
                window_size = window_size - 1


@dataclass(frozen=True)
class Decontaminator:
    """Finds the passages whose similarity with a benchmark item is at least ``min_similarity``.

    Items shorter than one shingle require an exact match. Null or empty items and documents never
    match, and long texts are not truncated. Ties are resolved in favor of the earliest passage.
    Each row is evaluated independently, including duplicates.

    Attributes:
        radius: Maximum Hamming distance between a document window and an item window. The distance
            is 0 for a verbatim passage and about 10 +/- 3 at a similarity of 0.8. Derived from
            ``min_similarity`` by default; see ``search_radius``.
        size_slack: Maximum fraction by which a window may be shorter than its items. Zero uses a
            separate window size for every item length.
        items_per_pass, bytes_per_pass: Limits on the benchmark data held by one task. Larger
            benchmarks require multiple passes over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    size_slack: float = 0.1
    items_per_pass: int = 20_000
    bytes_per_pass: int = 2**24
    text_column: str = "text"

    def __post_init__(self):
        ratios_valid = 0 < self.min_similarity <= 1 and 0 <= self.size_slack < 1
        if self.shingle_words < 1 or (self.radius or 0) < 0 or not ratios_valid:
            raise ValueError(f"Settings out of range: {self}")

    @property
    def search_radius(self) -> int:
        """``radius``, or the mean distance at ``min_similarity`` plus two standard deviations."""
        if self.radius is not None:
            return self.radius
        # A bit differs with probability angle / pi; Jaccard similarity s maps to cosine 2s / (1 + s).
        flip_prob = (
            math.acos(2 * self.min_similarity / (1 + self.min_similarity)) / math.pi
        )
        return round(64 * flip_prob + 2 * math.sqrt(64 * flip_prob * (1 - flip_prob)))

    def with_leaks(
        self, docs_df: DataFrame, benchmark_df: DataFrame, output_col: str = "leaks"
    ) -> DataFrame:
        """Add an array column with the best ``ContaminationMatch`` for each item found.

        ``benchmark_df`` must have ``item_id`` and ``text`` columns.
        """
        id_type = benchmark_df.schema["item_id"].dataType.simpleString()
        fields = f"item_id: {id_type}, first_word: int, words: int, similarity: double"
        return_type = f"array<struct<{fields}>>"
        df = docs_df.withColumn(output_col, F.array().cast(return_type))
        for pass_idx, items in enumerate(self._passes(benchmark_df)):
            matches = apply_batch_udf(
                _Scanner(self, items).scan, return_type, encode_utf8(self.text_column)
            )
            df = (materialize(df) if pass_idx else df).withColumn(
                output_col, F.concat(output_col, matches)
            )
        return df.withColumn(output_col, F.sort_array(F.array_distinct(output_col)))

    def keep_clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark items."""
        temp_col = unique_column_name("leaks", docs_df)
        return (
            self.with_leaks(docs_df, benchmark_df, temp_col)
            .where(F.size(temp_col) == 0)
            .drop(temp_col)
        )

    def window_size(self, num_shingles: int) -> int:
        """Round a shingle count down to its size bucket. ``size_slack`` sets the bucket spacing."""
        size = 1
        while (next_size := int(size / (1 - self.size_slack)) + 1) <= num_shingles:
            size = next_size
        return size

    def _passes(self, benchmark_df: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
        entries_per_item = 2 * entries_per_fingerprint(self.search_radius)
        max_items = min(
            self.items_per_pass, _INDEX_ENTRIES_PER_PASS // entries_per_item
        )
        items, num_bytes = [], 0
        for item_id, text in benchmark_df.select(
            "item_id", encode_utf8("text")
        ).toLocalIterator():
            items.append((item_id, bytes(text)))
            num_bytes += len(text)
            if len(items) >= max_items or num_bytes >= self.bytes_per_pass:
                yield items
                items, num_bytes = [], 0
        if items:
            yield items


class _WindowIndex(NamedTuple):
    """A Hamming index of same-size item windows, with each window's source item and offset."""

    size: int
    index: HammingIndex
    origins: np.ndarray


class _Scanner:
    """Searches texts for one pass's benchmark items. Indexes are built lazily inside the task."""

    def __init__(self, settings: Decontaminator, items: Sequence[tuple[object, bytes]]):
        self._settings, self._items = settings, items

    def scan(self, texts: Sequence[bytes]) -> Iterator[list[ContaminationMatch]]:
        docs = list(map(plain_text, texts))
        candidates = self._candidates(docs)
        for doc_idx, doc in enumerate(docs):
            yield (
                self._verified(doc.split(), candidates[doc_idx])
                if doc_idx in candidates
                else []
            )

    def _candidates(self, docs: Sequence[bytes]) -> dict[int, dict[int, set[int]]]:
        """Return candidate start offsets in words, keyed by document index and then item index."""
        hashes, lengths = word_hashes(docs)
        doc_offsets = np.cumsum(lengths) - lengths
        candidates = defaultdict(lambda: defaultdict(set))
        for shingle_words, window_indexes in self._shelves.items():
            shingles = shingle_hashes(hashes, shingle_words)
            counts = lengths - shingle_words + 1
            in_benchmark = self._item_shingles[shingle_words].get_indexer(shingles) >= 0
            lo, hi = np.searchsorted(
                np.flatnonzero(in_benchmark), [doc_offsets, doc_offsets + counts]
            )
            for doc_idx, window_start, (item_idx, offset) in chain(
                self._close_windows(
                    window_indexes, shingles, doc_offsets, counts, hi - lo
                ),
                self._close_short_documents(
                    window_indexes, shingles, doc_offsets, counts
                ),
            ):
                candidates[doc_idx][item_idx].add(window_start - offset)
        return candidates

    def _close_windows(
        self,
        window_indexes: list[_WindowIndex],
        shingles: np.ndarray,
        doc_offsets: np.ndarray,
        counts: np.ndarray,
        overlap_counts: np.ndarray,
    ) -> Iterator[_Hit]:
        """Look up every document window in the indexes and yield the hits.

        ``overlap_counts`` is the number of shingles in each document that occur in any item.
        """
        fingerprints_by_size = window_fingerprints(
            shingles, [entry.size for entry in window_indexes]
        )
        for (size, index, origins), fingerprints in zip(
            window_indexes, fingerprints_by_size
        ):
            positions, entry_ids, _ = index.search(fingerprints).T
            doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
            window_starts = positions - doc_offsets[doc_indices]
            # Documents are concatenated for scanning, so some windows cross a document boundary.
            within_doc = window_starts + size <= counts[doc_indices]
            # With too few shared shingles, no window can match, regardless of Hamming distance.
            mask = within_doc & (
                overlap_counts[doc_indices] / size >= self._settings.min_similarity
            )
            yield from zip(
                *(
                    array[mask].tolist()
                    for array in (doc_indices, window_starts, origins[entry_ids])
                )
            )

    def _close_short_documents(
        self,
        window_indexes: list[_WindowIndex],
        shingles: np.ndarray,
        doc_offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[_Hit]:
        """Look up documents shorter than a window but long enough to reach ``min_similarity``."""
        for size, index, origins in window_indexes:
            is_eligible = (counts < size) & (
                counts / size >= self._settings.min_similarity
            )
            if len(doc_indices := np.flatnonzero(is_eligible)):
                hits = index.search(
                    span_fingerprints(
                        shingles, doc_offsets[doc_indices], counts[doc_indices]
                    )
                )
                yield from (
                    (doc_indices[i].item(), 0, origins[entry_id].tolist())
                    for i, entry_id, _ in hits
                )

    def _verified(
        self, doc_words: list[bytes], candidates: dict[int, set[int]]
    ) -> list[ContaminationMatch]:
        best_matches = (
            self._closest(doc_words, item_idx, starts)
            for item_idx, starts in candidates.items()
        )
        return [
            match
            for match in best_matches
            if match.similarity >= self._settings.min_similarity
        ]

    def _closest(
        self, doc_words: list[bytes], item_idx: int, starts: set[int]
    ) -> ContaminationMatch:
        """Return the best match among windows that overlap a candidate by at least half."""
        item_id, text = self._items[item_idx]
        item_words = plain_text(text).split()
        shingle_words = min(self._settings.shingle_words, len(item_words))
        scored_windows = (
            pair
            for start_range in _expand_to_ranges(starts, len(item_words) // 2)
            for pair in zip(
                start_range,
                window_similarities(item_words, doc_words, start_range, shingle_words),
            )
        )
        start, similarity = max(scored_windows, key=itemgetter(1))
        span_start = max(start, 0)
        span_end = min(start + len(item_words), len(doc_words))
        return ContaminationMatch(
            item_id, span_start, span_end - span_start, similarity
        )

    def _shingled_items(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (item index, shingle length, shingle hashes) for each non-empty item."""
        for item_idx, (_, text) in enumerate(self._items):
            hashes, _ = word_hashes([plain_text(text)])
            if shingle_words := min(self._settings.shingle_words, len(hashes)):
                yield item_idx, shingle_words, shingle_hashes(hashes, shingle_words)

    @cached_property
    def _item_shingles(self) -> dict[int, pd.Index]:
        """Distinct shingle hashes across all items, keyed by shingle length."""
        shingles_by_length = defaultdict(list)
        for _, shingle_words, shingles in self._shingled_items():
            shingles_by_length[shingle_words].append(shingles)
        return {
            length: pd.Index(np.unique(np.hstack(arrays)))
            for length, arrays in shingles_by_length.items()
        }

    @cached_property
    def _shelves(self) -> dict[int, list[_WindowIndex]]:
        """Window indexes, one per window size, keyed by shingle length."""
        windows = defaultdict(list)
        for item_idx, shingle_words, shingles in self._shingled_items():
            size = self._settings.window_size(len(shingles))
            (fingerprints,) = window_fingerprints(shingles, [size])
            for offset in {0, len(fingerprints) - 1}:
                windows[shingle_words, size].append(
                    (fingerprints[offset], (item_idx, offset))
                )
        window_indexes = defaultdict(list)
        for (shingle_words, size), entries in windows.items():
            fingerprints, origins = map(np.array, zip(*entries))
            index = HammingIndex(fingerprints, self._settings.search_radius)
            window_indexes[shingle_words].append(_WindowIndex(size, index, origins))
        return window_indexes


def _expand_to_ranges(positions: Iterable[int], radius: int) -> list[range]:
    """Expand each position by ``radius`` and merge the results into sorted, disjoint ranges."""
    ranges = []
    for pos in sorted(positions):
        overlaps = ranges and pos - radius <= ranges[-1].stop
        ranges.append(
            range(ranges.pop().start if overlaps else pos - radius, pos + radius + 1)
        )
    return ranges
