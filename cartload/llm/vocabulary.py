"""A common vocabulary for the target and background language models.

The vocabulary is stored in a distributed table, so it can be of any size. The most frequent words
are sent to every task, so bigrams of two such words are encoded locally. All other bigrams are
shuffled to the shards that hold their words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import iter_slices
from cartload.llm.parcels import (
    Batches,
    partition_keys,
    rebatch_records,
    pack,
    partial_sum_by_key,
    unpack,
)
from cartload.llm.text import word_hashes
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize

TARGET, BACKGROUND = 0, 1
UNKNOWN, BOUNDARY = 0, 1
CHUNK_BYTES = 2**21

# Sentinel appended to the word hashes of each text.
_END_OF_TEXT = 0
# Message kinds: vocabulary entries, unresolved bigrams and encoded bigrams. Each task sorts its
# messages by kind so that the vocabulary is fully loaded before the first lookup.
_WORDS, _OPEN, _NUMBERED = range(3)
# Which words of an unresolved bigram are still hashes. Record layout: the next word to look up, the
# other word, this state, the other word's two counts (if it was looked up), and the text's tags.
_FIRST, _SECOND, _BOTH = range(3)
_SHARD_MESSAGE_SCHEMA = "shard int, kind int, parcel binary"


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token IDs and to their counts in the target and background corpora.

    Token 0 represents all unknown words and token 1 the boundary between texts. The ``shared``
    words come next, followed by the ``rare`` words, which are stored in a DataFrame with columns
    ``word``, ``token``, ``target`` and ``background``.
    """

    shared: SharedVocabulary
    rare: DataFrame
    totals: tuple[int, int]

    @classmethod
    def fit(cls, texts: DataFrame, min_count: int, max_shared_words: int) -> Vocabulary:
        """Build a vocabulary of the words occurring at least ``min_count`` times in either corpus.

        ``texts`` must have ``corpus`` and ``text`` columns. The threshold applies per corpus, since
        a text may appear in both. Words below it are counted as unknown. At most
        ``max_shared_words`` words are sent to every task.
        """
        corpora = "target", "background"
        sum_exprs = [F.sum(name).alias(name) for name in corpora]
        partial_counts = texts.mapInArrow(
            _count_words, "word bigint, target bigint, background bigint"
        )
        word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
        is_word = F.col("word") != _END_OF_TEXT
        is_known = F.greatest(*corpora) >= min_count
        totals, unknown_counts, boundary_counts = (
            tuple(total or 0 for total in df.agg(*sum_exprs).first())
            for df in (
                word_counts,
                word_counts.where(is_word & ~is_known),
                word_counts.where(~is_word),
            )
        )

        known_words = word_counts.where(is_word & is_known)
        frequency = F.col("target") + F.col("background")
        # Safe to collect: n tokens have fewer than sqrt(2 n) distinct word frequencies.
        histogram = sorted(
            known_words.groupBy(frequency).count().collect(), reverse=True
        )
        cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
        is_shared = frequency > next(
            (freq for (freq, _), n in cumulative if n > max_shared_words), 0
        )
        hashes, *counts = (
            column.to_numpy()
            for column in known_words.where(is_shared).toArrow().columns
        )
        order = np.lexsort((hashes, -sum(counts)))
        # Each corpus's counts must be contiguous, or NumPy copies them all on every lookup.
        counts = np.ascontiguousarray(
            np.column_stack(
                [unknown_counts, boundary_counts, np.stack(counts)[:, order]]
            )
        )

        size = 2 + sum(num_words for _, num_words in histogram)
        if size > math.isqrt(2**63):
            raise ValueError(
                f"The bigrams of {size} words cannot be numbered in 64 bits"
            )
        rare_words = _assign_token_ids(
            known_words.where(~is_shared), first=counts.shape[1]
        )
        return cls(
            SharedVocabulary(np.r_[_END_OF_TEXT, hashes[order]], counts, size),
            rare_words,
            totals,
        )

    @property
    def size(self) -> int:
        return self.shared.vocabulary_size

    @property
    def routed_tokens(self) -> int:
        """The number of tokens across both corpora that are not shared and need a table lookup."""
        return sum(self.totals) - int(self.shared.counts[:, BOUNDARY:].sum())

    def rare_bigrams(
        self, texts: DataFrame, tag_cols: Sequence[str], num_shards: int
    ) -> tuple[DataFrame, Callable[[Batches], Iterator[np.ndarray]]]:
        """Resolve the bigrams that ``SharedVocabulary.bigrams`` omits.

        Returns a DataFrame of shard messages and a function that reads them within a task. The
        reader yields matrices with one column per occurrence. Their rows are the bigram ID, the
        target and background counts of the first and then the second word (zero unless the word is
        in ``rare``), and the text's values for the integer columns named in ``tag_cols``.
        """
        router = _BigramRouter(self.size, num_shards)
        word_messages = self.rare.mapInArrow(router.send_words, _SHARD_MESSAGE_SCHEMA)

        def copartition_with_words(messages: DataFrame) -> DataFrame:
            partitioned_df = union_by_name([word_messages, messages]).repartitionById(
                num_shards, "shard"
            )
            return partitioned_df.sortWithinPartitions("kind")

        send_bigrams = partial(router.send_bigrams, self.shared)
        messages = copartition_with_words(
            texts.select("text", *tag_cols).mapInArrow(
                send_bigrams, _SHARD_MESSAGE_SCHEMA
            )
        )
        return (
            copartition_with_words(
                messages.mapInArrow(router.send_on, _SHARD_MESSAGE_SCHEMA)
            ),
            router.receive,
        )


@dataclass(frozen=True)
class SharedVocabulary:
    """The part of the vocabulary replicated to every task, with ``counts[corpus, token]``."""

    word_hashes: np.ndarray
    counts: np.ndarray
    vocabulary_size: int

    def bigrams(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and text index of each bigram of two shared words.

        Bigram IDs are encoded as ``previous * vocabulary_size + token``.
        """
        _, tokens, text_indices = self._looked_up(texts)
        # The last token is a boundary, so rolling also puts a boundary before the first text.
        previous = np.roll(tokens, 1)
        both_shared = (previous > 0) & (tokens > 0)
        return (previous * self.vocabulary_size + tokens)[both_shared], text_indices[
            both_shared
        ]

    def open_bigrams(self, texts: Sequence[bytes], *tags: Sequence[int]) -> np.ndarray:
        """Return a record for each bigram with a non-shared word, including its text's tags."""
        hashes, tokens, text_indices = self._looked_up(texts)
        words = np.where(tokens, tokens, hashes)
        is_hash = tokens == 0
        positions = np.flatnonzero(np.roll(is_hash, 1) | is_hash)
        first_is_hash = is_hash[positions - 1]
        second_is_hash = is_hash[positions]
        state = np.select(
            [first_is_hash & second_is_hash, first_is_hash], [_BOTH, _FIRST], _SECOND
        )
        zero_counts = np.zeros((2, len(positions)), np.int64)
        tag_rows = (np.int64(tag)[text_indices[positions]] for tag in tags)
        return np.vstack(
            [
                words[positions - first_is_hash],
                words[positions - ~first_is_hash],
                state,
                zero_counts,
                *tag_rows,
            ]
        )

    def counts_of(self, corpus: int, tokens: np.ndarray) -> np.ndarray:
        """Return each token's count in the corpus, or zero if the token is not shared."""
        return self.counts[corpus].take(tokens, mode="clip") * (
            tokens < self.counts.shape[1]
        )

    def _looked_up(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, token ID (zero if not shared) and text index."""
        hashes, lengths = _tokenize(texts)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        return hashes, self._positions.get_indexer(hashes) + 1, text_indices

    @cached_property
    def _positions(self) -> pd.Index:
        return pd.Index(self.word_hashes)


class LookupTable:
    """An in-memory key-value table for vectorized lookups."""

    def __init__(self, records: np.ndarray):
        self._keys = records[0].copy()
        # Missing keys get index -1, so append a column of zeros as their default value.
        self._values = np.ascontiguousarray(np.pad(records[1:], [(0, 0), (0, 1)]))

    def values_of(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._positions.get_indexer(keys), axis=1)

    @cached_property
    def _positions(self) -> pd.Index:
        return pd.Index(self._keys)


@dataclass(frozen=True)
class _BigramRouter:
    """Routes a bigram to the shard of each unresolved word in turn to look up its token IDs."""

    vocabulary_size: int
    shards: int

    def send_words(self, batches: Batches) -> Batches:
        matrices = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return (self._dealt(_WORDS, records) for records in rebatch_records(matrices))

    def send_bigrams(self, shared_vocab: SharedVocabulary, batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_slices(*batch.columns, size=CHUNK_BYTES)
        )
        matrices = (shared_vocab.open_bigrams(*chunk) for chunk in chunks)
        return (self._dealt(_OPEN, records) for records in rebatch_records(matrices))

    def send_on(self, batches: Batches) -> Batches:
        return (
            self._dealt(kind, records) for kind, records in self._looked_up(batches)
        )

    def receive(self, batches: Batches) -> Iterator[np.ndarray]:
        """Run the second lookup, after which every bigram is resolved."""
        return (records for _, records in self._looked_up(batches))

    def _looked_up(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a shard's ``(kind, records)`` after looking up one word per unresolved bigram."""
        empty_records = np.empty((4, 0), np.int64)
        table = LookupTable(empty_records)
        rows = (
            row
            for batch in batches
            for row in zip(batch["kind"].to_pylist(), batch["parcel"])
        )
        for kind, group in groupby(rows, itemgetter(0)):
            matrices = (unpack(payload.as_py()) for _, payload in group)
            if kind == _WORDS:
                table = LookupTable(np.hstack([empty_records, *matrices]))
            elif kind == _NUMBERED:
                yield from ((kind, records) for records in matrices)
            else:
                for records in rebatch_records(matrices):
                    yield from self._advanced(records, table)

    def _advanced(
        self, records: np.ndarray, table: LookupTable
    ) -> Iterator[tuple[int, np.ndarray]]:
        (word, other_word, state), other_counts, tags = np.split(records, [3, 5])
        # Words missing from the table default to zeros, which maps them to the unknown token.
        (token,), counts = np.split(table.values_of(word), [1])
        is_unresolved = state == _BOTH
        is_second = state == _SECOND
        if is_unresolved.any():
            swapped_fields = (
                other_word,
                token,
                np.full_like(state, _SECOND),
                counts,
                tags,
            )
            yield _OPEN, np.vstack(
                [field[..., is_unresolved] for field in swapped_fields]
            )
        if not is_unresolved.all():
            first_token, second_token = np.where(
                is_second, [other_word, token], [token, other_word]
            )
            both_counts = np.where(
                is_second, [other_counts, counts], [counts, other_counts]
            )
            encoded_fields = (
                first_token * self.vocabulary_size + second_token,
                *both_counts,
                tags,
            )
            yield _NUMBERED, np.vstack(encoded_fields).compress(~is_unresolved, axis=1)

    def _dealt(self, kind: int, records: np.ndarray) -> pa.RecordBatch:
        records = records.take(np.argsort(records[0]), axis=1)
        # Encoded bigrams can go to any shard, provided the choice is stable across task retries.
        passthrough = [(TaskContext.get().partitionId() % self.shards, slice(None))]
        partitions = (
            passthrough
            if kind == _NUMBERED
            else partition_keys(np.ascontiguousarray(records[0]), self.shards)
        )
        messages = (
            (shard, kind, pack(*records[:, indices])) for shard, indices in partitions
        )
        columns = map(pa.array, zip(*messages), (pa.int32(), pa.int32(), pa.binary()))
        return pa.record_batch(list(columns), ["shard", "kind", "parcel"])


def counts_by_corpus(
    keys_of: Callable[[Sequence[bytes]], np.ndarray], batches: Batches
) -> Iterator[np.ndarray]:
    """Yield keys and their target and background counts per chunk of ``corpus`` and ``text``."""
    for batch in batches:
        for texts, corpora in iter_slices(
            batch["text"], batch["corpus"], size=CHUNK_BYTES
        ):
            for corpus in set(corpora):
                corpus_texts = [
                    text
                    for text, text_corpus in zip(texts, corpora)
                    if text_corpus == corpus
                ]
                keys, counts = np.unique(keys_of(corpus_texts), return_counts=True)
                yield np.stack(
                    [keys, counts * (corpus == TARGET), counts * (corpus == BACKGROUND)]
                )


def _assign_token_ids(words: DataFrame, first: int) -> DataFrame:
    """Assign consecutive token IDs starting at ``first``, in partition order."""
    indexed_df = words.withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df)
    partition_stats = sorted(
        indexed_df.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    for partition_id, min_row_id, count in partition_stats:
        offsets[partition_id], first = first - min_row_id, first + count
    token = F.col("place") + F.get(F.lit(offsets), F.col("part"))
    return indexed_df.select("word", token.alias("token"), "target", "background")


def _count_words(batches: Batches) -> Batches:
    for counts in partial_sum_by_key(
        counts_by_corpus(lambda texts: _tokenize(texts)[0], batches)
    ):
        yield pa.record_batch(list(counts), ["word", "target", "background"])


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = word_hashes([text.lower() for text in texts])
    return (
        np.insert(hashes.view(np.int64), np.cumsum(lengths), _END_OF_TEXT),
        lengths + 1,
    )
