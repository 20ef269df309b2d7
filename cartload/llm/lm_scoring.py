"""Score documents by how much better a target model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis ("Intelligent selection of language model
training data", 2010). The two bigram models are matched so that the score reflects the text rather
than differences between the models: they share a vocabulary and smoothing, and the larger corpus's
counts are scaled down to the size of the smaller.

Every bigram in both corpora is counted, with no limit on the size of the count table. The most
frequent bigrams are broadcast and scored map-side, which keeps hot keys out of the shuffle. All
other occurrences are packed into binary payloads and shuffled to the matching shard of the count
table, and their losses are shuffled again to aggregate by document. Bigrams containing a rare word
are first routed to that word's vocabulary shard to look up its counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import iter_slices
from cartload.llm.parcels import (
    Batches,
    partition_keys,
    pack,
    partial_sum_by_key,
    shuffle_and_sum_by_key,
    unpack,
)
from cartload.llm.text import encode_utf8
from cartload.llm.vocabulary import (
    BACKGROUND,
    CHUNK_BYTES,
    TARGET,
    LookupTable,
    SharedVocabulary,
    Vocabulary,
    counts_by_corpus,
)
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize

# Fixed-point scale for losses. Summing integers makes the result independent of row order.
_UNITS_PER_BIT = 2**24
# Payload kinds. Each partition is sorted by kind so that all counts are loaded before any lookup.
_COUNTS, _OCCURRENCES, _SUMS = range(3)
_SHUFFLE_SCHEMA = "shard int, kind int, parcel binary, documents array<bigint>"


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and memory limits. Only ``min_count`` and ``prior`` affect scores.

    Attributes:
        min_count: Minimum count in either corpus for a word to be included in the vocabulary.
        prior: The weight, in tokens, of the unigram model in each context's estimate.
        shared_words, shared_bigrams: Maximum number of words and bigrams broadcast to all tasks.
        records_per_task: Approximate number of sharded words, bigrams or documents per task.
    """

    min_count: int = 2
    prior: float = 100.0
    shared_words: int = 2**20
    shared_bigrams: int = 2**20
    records_per_task: int = 2**20


@dataclass(frozen=True)
class MatchedModels:
    """Two bigram models. ``counts`` holds ``target`` and ``background`` counts per ``bigram``."""

    vocabulary: Vocabulary
    counts: DataFrame
    settings: ModelSettings

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        settings: ModelSettings = ModelSettings(),
        text: str = "text",
    ) -> MatchedModels:
        """Count the words and bigrams in all rows of both corpora, including duplicates."""
        texts_df = union_by_name(
            df.select(F.lit(corpus).alias("corpus"), encode_utf8(text).alias("text"))
            for corpus, df in ((TARGET, target), (BACKGROUND, background))
        )
        vocabulary = Vocabulary.fit(texts_df, settings.min_count, settings.shared_words)
        shared_vocab = vocabulary.shared
        word_shards = _num_shards(texts_df, vocabulary.routed_tokens, settings)
        rare_df, read_rare = vocabulary.rare_bigrams(texts_df, ["corpus"], word_shards)

        def count_rare(batches: Batches) -> Iterator[np.ndarray]:
            for bigrams, *_, corpus in read_rare(batches):
                yield np.stack([bigrams, corpus == TARGET, corpus == BACKGROUND])

        max_bigrams = min(sum(vocabulary.totals), vocabulary.size**2)
        shards = _num_shards(texts_df, max_bigrams, settings)
        columns = ["bigram", "target", "background"]
        count_shared = partial(
            counts_by_corpus, lambda chunk: shared_vocab.bigrams(chunk)[0]
        )
        counts_df = shuffle_and_sum_by_key(
            [(texts_df, count_shared), (rare_df, count_rare)], columns, shards
        )
        return cls(vocabulary, materialize(counts_df), settings)

    def score(
        self,
        docs: DataFrame,
        in_target: Column | bool = False,
        in_background: Column | bool = False,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``tokens``, ``target_loss``, ``background_loss`` and ``score`` for each id.

        Losses are in bits per token. The score is the target loss minus the background loss, so
        lower means closer to the target. End-of-text counts as a token, so null and empty texts
        have one token. Rows with the same id (including null) are scored together. If either
        corpus was empty, all scores are zero.

        ``in_target`` and ``in_background`` flag the documents each model was fitted on. Their
        tokens are scored with leave-one-out counts to avoid favouring the training data.
        """
        total_tokens = sum(self.vocabulary.totals)
        # Fewer than shared_bigrams bigrams can exceed this threshold, bounding the broadcast size.
        is_shared = (
            F.col("target") + F.col("background")
            > total_tokens / self.settings.shared_bigrams
        )
        shared_counts = [
            column.to_numpy()
            for column in self.counts.where(is_shared).toArrow().columns
        ]
        tail_counts_df = self.counts.where(~is_shared)
        shards = _num_shards(
            docs, max(tail_counts_df.count(), docs.count()), self.settings
        )
        scorer = _Scorer(
            self.vocabulary.shared, self.vocabulary.totals, self.settings, shards
        )

        corpus_mask = sum(
            F.when(F.lit(in_corpus), 1 << corpus).otherwise(0)
            for corpus, in_corpus in ((TARGET, in_target), (BACKGROUND, in_background))
        )
        doc_key = F.xxhash64(id_column).alias("document")
        texts_df = docs.select(
            doc_key, corpus_mask.alias("seen"), encode_utf8(text).alias("text")
        )
        word_shards = _num_shards(docs, self.vocabulary.routed_tokens, self.settings)
        rare_df, read_rare = self.vocabulary.rare_bigrams(
            texts_df, ["document", "seen"], word_shards
        )
        shared_table = LookupTable(np.stack(shared_counts))
        shuffle_inputs = (
            tail_counts_df.mapInArrow(partial(_shard_counts, shards), _SHUFFLE_SCHEMA),
            texts_df.mapInArrow(
                partial(scorer.send_occurrences, shared_table), _SHUFFLE_SCHEMA
            ),
            rare_df.mapInArrow(
                partial(scorer.send_rare_occurrences, shared_table, read_rare),
                _SHUFFLE_SCHEMA,
            ),
        )
        shuffled_df = (
            union_by_name(shuffle_inputs)
            .repartitionById(shards, "shard")
            .sortWithinPartitions("kind")
        )
        columns = ["document", "tokens", "target", "background"]
        losses_df = shuffle_and_sum_by_key(
            [(shuffled_df, scorer.losses)], columns, shards
        )

        ids_df = docs.select(doc_key, F.col(id_column).alias("id")).dropDuplicates(
            ["document"]
        )
        normalizer = F.col("tokens") * _UNITS_PER_BIT
        return losses_df.join(ids_df.hint("merge"), "document").select(
            F.col("id").alias(id_column),
            "tokens",
            (F.col("target") / normalizer).alias("target_loss"),
            (F.col("background") / normalizer).alias("background_loss"),
            ((F.col("target") - F.col("background")) / normalizer).alias("score"),
        )


@dataclass(frozen=True)
class _Scorer:
    """Map-side and reduce-side scoring steps that run on executors.

    Occurrences are parallel arrays of bigram ids, document indices and corpus membership bitmasks.
    Those from ``Vocabulary.rare_bigrams`` also include its four arrays of word counts.
    """

    words: SharedVocabulary
    totals: tuple[int, int]
    settings: ModelSettings
    shards: int

    def send_occurrences(self, shared_table: LookupTable, batches: Batches) -> Batches:
        for batch in batches:
            columns = (batch[name] for name in ("text", "document", "seen"))
            for texts, doc_keys, corpus_masks in iter_slices(
                *columns, size=CHUNK_BYTES
            ):
                bigrams, doc_indices = self.words.bigrams(texts)
                occurrences = bigrams, doc_indices, np.int8(corpus_masks)[doc_indices]
                yield _to_record_batch(
                    self._parcels(shared_table, occurrences, np.int64(doc_keys))
                )

    def send_rare_occurrences(
        self, shared_table: LookupTable, read_rare: Callable, batches: Batches
    ) -> Batches:
        for bigrams, *word_counts, doc_keys, corpus_masks in read_rare(batches):
            doc_indices, doc_keys = pd.factorize(doc_keys)
            yield _to_record_batch(
                self._parcels(
                    shared_table,
                    (bigrams, doc_indices, corpus_masks, *word_counts),
                    doc_keys,
                )
            )

    def losses(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield partial per-document token counts and losses from a shard's payloads."""
        count_chunks = [np.empty((3, 0), np.int64)]
        count_table = None
        for batch in batches:
            for kind, payload, doc_keys in zip(
                batch["kind"].to_pylist(), *batch.columns[2:]
            ):
                records = unpack(payload.as_py())
                if kind == _COUNTS:
                    count_chunks.append(records)
                elif kind == _SUMS:
                    yield np.vstack([doc_keys.values.to_numpy(), records[1:]])
                else:
                    if count_table is None:
                        count_table = LookupTable(np.hstack(count_chunks))
                        count_chunks = []
                    sums = self._sums(
                        records, count_table.values_of(records[0]), len(doc_keys)
                    )
                    yield np.vstack([doc_keys.values.to_numpy(), *sums])

    def _parcels(
        self,
        shared_table: LookupTable,
        occurrences: Sequence[np.ndarray],
        doc_keys: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield ``(shard, kind, payload, doc_keys)``. Payload records index into ``doc_keys``."""
        counts = shared_table.values_of(occurrences[0])
        is_local = counts.any(axis=0)
        local_indices = np.flatnonzero(is_local)
        remote_indices = np.flatnonzero(~is_local)
        counts = counts.take(local_indices, axis=1)
        sums = self._sums(
            [field[local_indices] for field in occurrences], counts, len(doc_keys)
        )
        # Any shard can forward these partial sums, as long as a retried task picks the same one.
        sums_shard = TaskContext.get().partitionId() % self.shards
        yield sums_shard, _SUMS, pack(np.arange(len(doc_keys)), *sums), doc_keys

        order = remote_indices[np.argsort(occurrences[0][remote_indices])]
        for shard, shard_indices in partition_keys(occurrences[0][order], self.shards):
            indices = order[shard_indices]
            bigrams, doc_indices, *other_fields = (
                field[indices] for field in occurrences
            )
            doc_codes, unique_doc_indices = pd.factorize(doc_indices)
            yield shard, _OCCURRENCES, pack(
                bigrams, doc_codes, *other_fields
            ), doc_keys[unique_doc_indices]

    def _sums(
        self, occurrences: Sequence[np.ndarray], counts: np.ndarray, num_docs: int
    ) -> list[np.ndarray]:
        """Return each document's bigram count and its total loss under each model."""
        bigrams, doc_indices, corpus_masks, *rare_counts = occurrences
        tokens = np.stack(np.divmod(bigrams, self.words.vocabulary_size))
        sums = [np.bincount(doc_indices, minlength=num_docs)]
        prior = self.settings.prior
        for corpus, total in enumerate(self.totals):
            unigram_counts, in_corpus = (
                self.words.counts_of(corpus, tokens),
                np.int64(corpus_masks) >> corpus & 1,
            )
            if rare_counts:
                unigram_counts += rare_counts[corpus::2]
            scale = min(self.totals) / max(total, 1)
            bigram_count, context_count, token_count, total_count = (
                np.maximum(count - in_corpus, 0) * scale
                for count in (counts[corpus], *unigram_counts, total)
            )
            unigram_prob = (token_count + 1) / (
                total_count + self.words.vocabulary_size
            )
            loss_bits = -np.log2(
                (bigram_count + prior * unigram_prob) / (context_count + prior)
            )
            sums.append(
                np.bincount(
                    doc_indices, np.rint(loss_bits * _UNITS_PER_BIT), num_docs
                ).astype(np.int64)
            )
        return sums


def _shard_counts(shards: int, batches: Batches) -> Batches:
    matrices = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    for records in partial_sum_by_key(matrices):
        partitions = partition_keys(records[0], shards)
        yield _to_record_batch(
            (shard, _COUNTS, pack(*records[:, indices]), None)
            for shard, indices in partitions
        )


def _num_shards(df: DataFrame, num_records: int, settings: ModelSettings) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(num_records / settings.records_per_task))


def _to_record_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    types = pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())
    columns = list(map(pa.array, zip(*rows), types))
    return pa.record_batch(columns, ["shard", "kind", "parcel", "documents"])
