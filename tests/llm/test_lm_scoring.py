import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.llm.lm_scoring import MatchedModels, ModelSettings
from cartload.llm.parcels import pack, unpack
from cartload.llm.text import word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def compute_reference_losses(corpora, text, in_corpora, settings) -> list[float]:
    """Naively compute a text's token count, loss under each model and loss difference."""

    def tokenize(doc):
        return (doc or "").encode().lower().split()

    target, background = (
        Counter(w for doc in corpus for w in tokenize(doc)) for corpus in corpora
    )
    word_counts = target | background

    def extract_bigrams(doc):
        tokens = (
            word if word_counts[word] >= settings.min_count else "?"
            for word in tokenize(doc)
        )
        return list(pairwise(["|", *tokens, "|"]))

    counts = [
        Counter(pair for doc in corpus for pair in extract_bigrams(doc))
        for corpus in corpora
    ]
    vocab_size = 2 + sum(count >= settings.min_count for count in word_counts.values())
    losses = []
    for bigrams, in_corpus in zip(counts, in_corpora):
        scale = min(counter.total() for counter in counts) / bigrams.total()
        unigrams = Counter(token for _, token in bigrams.elements())
        token_losses = []
        for previous, token in extract_bigrams(text):
            unigram_prob = ((unigrams[token] - in_corpus) * scale + 1) / (
                (bigrams.total() - in_corpus) * scale + vocab_size
            )
            smoothed_count = (
                bigrams[previous, token] - in_corpus
            ) * scale + settings.prior * unigram_prob
            token_losses.append(
                -math.log2(
                    smoothed_count
                    / ((unigrams[previous] - in_corpus) * scale + settings.prior)
                )
            )
        losses.append(sum(token_losses) / len(token_losses))
    return [len(extract_bigrams(text)), *losses, losses[0] - losses[1]]


def generate_word_sequence(rng: random.Random, step: int) -> str:
    """Generate text with uniform unigram frequencies and a bigram distribution set by `step`."""
    positions = np.cumsum(rng.choices([step, step + 1, rng.randrange(30)], k=80))
    return " ".join(f"W{position % 30}" for position in positions)


@pytest.mark.parametrize(
    "settings",
    [ModelSettings(), ModelSettings(shared_bigrams=5000, records_per_task=50)],
    ids=["all bigrams shared", "rare bigrams shuffled"],
)
def test_scores_match_reference_implementation(spark, settings):
    rng = random.Random(0)
    texts = (
        [generate_word_sequence(rng, step) for step in [1] * 20 + [7] * 20]
        + EDGE_CASE_TEXTS
        + ["w1 w20 new w3"]
    )
    docs = with_conflicting_columns(make_documents(spark, texts))
    in_target = F.col("doc_id") < 15
    in_background = F.col("doc_id") < len(texts) - 1
    models = MatchedModels.fit(
        docs.where(in_target), docs.where(in_background), settings
    )
    scores = {
        row[0]: row[1:]
        for row in models.score(docs, in_target, in_background).collect()
    }
    assert len(scores) == len(texts)
    for doc_id in (0, 14, 15, 25, *range(40, len(texts))):
        in_corpora = doc_id < 15, doc_id < len(texts) - 1
        expected = compute_reference_losses(
            (texts[:15], texts[:-1]), texts[doc_id], in_corpora, settings
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-6)
    assert max(scores[n][-1] for n in range(15, 20)) < min(
        scores[n][-1] for n in range(20, 40)
    )


def test_scores_use_both_corpora_regardless_of_shared_vocabulary_size(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{int(400 ** rng.random())}" for _ in range(30)) for _ in range(30)
    ]
    texts += [
        "only background",
        "background only",
        *EDGE_CASE_TEXTS,
        "w1 never seen w399 w2 only",
    ]
    docs = make_documents(spark, texts)
    in_target = F.col("doc_id") < 12
    in_background = F.col("doc_id").between(4, len(texts) - 2)
    results = []
    for shared_words in (0, 10, 1000):
        settings = ModelSettings(shared_words=shared_words, shared_bigrams=300)
        models = MatchedModels.fit(
            docs.where(in_target), docs.where(in_background), settings
        )
        assert len(models.vocabulary.shared.word_hashes) <= shared_words + 1
        results.append(sorted(models.score(docs, in_target, in_background).collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == len(texts)
    for doc_id, *scores in results[0]:
        in_corpora = doc_id < 12, 4 <= doc_id < len(texts) - 1
        expected = compute_reference_losses(
            (texts[:12], texts[4:-1]), texts[doc_id], in_corpora, settings
        )
        assert scores == pytest.approx(expected, abs=1e-6)


def test_vocabulary_can_exceed_shared_words_limit(spark):
    text = F.expr(
        "array_join(transform(sequence(1, 1000), n -> concat(id, '-', n)), ' ')"
    )
    docs = spark.range(1100).select(text.alias("text"))
    models = MatchedModels.fit(docs.union(docs), docs)
    assert models.vocabulary.size == 2 + 1100 * 1000 > ModelSettings().shared_words
    assert models.counts.groupBy("target", "background").count().collect() == [
        (2, 1, 1100 * 1001)
    ]


def test_word_lookup_does_not_copy_vocabulary(spark):
    docs = spark.range(50_000).selectExpr("concat(id, ' ', id) AS text")
    shared_vocab = MatchedModels.fit(docs, docs).vocabulary.shared
    tracemalloc.start()
    counts = [
        shared_vocab.counts_of(corpus, np.arange(2, 12)).tolist() for corpus in (0, 1)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == [[2] * 10] * 2
    assert peak_bytes < shared_vocab.counts.nbytes / 10


def test_empty_target_scores_zero_and_rows_are_aggregated_by_doc_id(spark):
    docs = make_documents(spark, ["a b", "a b", "c", None], ids=[1, 1, None, None])
    scores = (
        MatchedModels.fit(docs.limit(0), docs)
        .score(docs)
        .select("doc_id", "tokens", "score")
    )
    assert set(scores.collect()) == {(1, 6, 0.0), (None, 3, 0.0)}


def test_packing_is_lossless_and_compact():
    keys = np.sort(np.random.default_rng(0).integers(2**36, size=50_000))
    packed = pack(keys, keys % 3, -keys % 2)
    assert (unpack(packed) == [keys, keys % 3, -keys % 2]).all()
    assert len(packed) < 4 * len(keys)
    for records in ([[0], [0]], [[-(2**63), 2**63 - 1], [-1, 256]]):
        assert unpack(pack(*np.int64(records))).tolist() == records


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    fragments = [*map(str.encode, " \t\r\x0b\x08\x0e\x00ab青"), b"a" * 7, b"a" * 30]
    texts = [b"".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    hashes, lengths = word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert lengths.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )
