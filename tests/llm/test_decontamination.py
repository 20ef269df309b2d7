import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartload.llm.decontamination import Decontaminator, plain_text, window_similarities
from cartload.llm.hamming_index import HammingIndex
from cartload.llm.windows import span_fingerprints, window_fingerprints
from cartload.runtime.frames import literal_frame
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return literal_frame(
        spark, enumerate(items), "item_id bigint, text string"
    ).coalesce(1)


def weighted_similarity(
    left: list[bytes], right: list[bytes], shingle_size: int
) -> float:
    a, b = (
        Counter(zip(*(words[n:] for n in range(shingle_size))))
        for words in (left, right)
    )
    return (a & b).total() / (a | b).total()


def find_leaks_by_document(spark, decontaminator, texts, items) -> list[list]:
    leaks_df = decontaminator.with_leaks(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    return [leaks for _, leaks in sorted(leaks_df.select("doc_id", "leaks").collect())]


def make_contaminated_text(rng: random.Random, item: str, num_edits: int) -> str:
    words = item.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "changed"
    return f"{generate_prose(rng, 30)} {' '.join(words)} {generate_prose(rng, 30)}"


@pytest.mark.parametrize("radius", [0, 2, 3, 9, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = np.uint64(
        [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))] * 2
    )
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3000)
    ]
    queries = np.resize(fingerprints, len(flip_masks)) ^ np.uint64(flip_masks)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    matches = HammingIndex(fingerprints, radius).search(queries)
    assert np.unique(matches[:, :2], axis=0).tolist() == expected.tolist()


@pytest.mark.parametrize("size", [1, 10, 255, 256, 2700])
def test_window_fingerprints_match_bitwise_majority(size):
    shingles = np.random.default_rng(0).integers(
        2**64, size=2500, dtype=np.uint64
    ) | np.uint64(5)
    bits = shingles[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    expected = [
        sum(
            1 << bit
            for bit in np.flatnonzero(
                2 * bits[n : n + size].sum(axis=0) > size
            ).tolist()
        )
        for n in range(len(shingles) - size + 1)
    ]
    assert window_fingerprints(shingles, [size])[0].tolist() == expected


@pytest.mark.parametrize("items_per_pass", [100, 4])
def test_detects_items_regardless_of_position_case_and_punctuation(
    spark, items_per_pass
):
    rng = random.Random(1)
    items = [generate_prose(rng, num_words) for num_words in (14, 37, 300)] + [
        "¿Cuál año?",
        None,
        " - ",
    ]
    midpoint = len(items[1]) // 2
    texts = [
        items[0],
        f"{generate_prose(rng, 16_370)} {items[1].upper().replace(' ', '!! ')} {generate_prose(rng, 5)}",
        f"{items[2]} and CUÁL\u00a0“año” " * 3,
        items[1][:midpoint],
        items[1][midpoint:],
        *EDGE_CASE_TEXTS,
    ]
    leaks_by_doc = find_leaks_by_document(
        spark, Decontaminator(items_per_pass=items_per_pass), texts, items
    )
    assert leaks_by_doc[:2] == [[(0, 0, 14, 1.0)], [(1, 16_370, 37, 1.0)]]
    assert leaks_by_doc[2] == [(2, 0, 300, 1.0), (3, 301, 2, 1.0)]
    assert not any(leaks_by_doc[3:])


def test_edited_items_against_brute_force(spark):
    rng = random.Random(2)
    items = [generate_prose(rng, rng.randint(50, 120)) for _ in range(120)]
    texts = [
        make_contaminated_text(rng, item, 1 + item_id % 3)
        for item_id, item in enumerate(items)
    ]
    max_similarities = []
    for pair in zip(items, texts):
        item, text = (plain_text(raw_text.encode()).split() for raw_text in pair)
        max_similarities.append(
            max(
                weighted_similarity(item, text[n : n + len(item)], 5) for n in range(61)
            )
        )
    expected_ids = {
        doc_id
        for doc_id, similarity in enumerate(max_similarities)
        if similarity >= 0.8
    }
    leaks_by_doc = find_leaks_by_document(spark, Decontaminator(), texts, items)
    detected_ids = {
        doc_id
        for doc_id, leaks in enumerate(leaks_by_doc)
        if [leak.item_id for leak in leaks] == [doc_id]
    }
    assert detected_ids <= expected_ids and sum(map(len, leaks_by_doc)) == len(
        detected_ids
    )
    assert 30 < 0.97 * len(expected_ids) <= len(detected_ids) < 100
    assert all(
        leaks_by_doc[doc_id][0].similarity == max_similarities[doc_id]
        for doc_id in detected_ids
    )


def test_radius_derived_from_threshold_detects_borderline_matches(spark):
    rng = random.Random(5)
    items = [generate_prose(rng, 50).split() for _ in range(300)]
    texts = [" ".join([*item[:25], "changed", *item[26:]]) for item in items]
    small_radius_hits, default_radius_hits = (
        sum(
            map(
                bool,
                find_leaks_by_document(
                    spark, decontaminator, texts, list(map(" ".join, items))
                ),
            )
        )
        for decontaminator in (Decontaminator(radius=11), Decontaminator())
    )
    assert small_radius_hits < 0.98 * len(items) <= default_radius_hits
    assert [Decontaminator(min_similarity=s).search_radius for s in (1, 0.9, 0.8)] == [
        0,
        12,
        15,
    ]


def test_detects_slightly_truncated_items(spark):
    rng = random.Random(4)
    items = [generate_prose(rng, num_words) for num_words in range(60, 100)]
    slightly_truncated, heavily_truncated = (
        [" ".join(item.split()[:-num_dropped]) for item in items]
        for num_dropped in (2, 30)
    )
    leaks_by_doc = find_leaks_by_document(
        spark, Decontaminator(), slightly_truncated + heavily_truncated, items
    )
    assert leaks_by_doc[:40] == [
        [(n, 0, 58 + n, (54 + n) / (56 + n))] for n in range(40)
    ]
    assert not any(leaks_by_doc[40:])


def test_span_fingerprints_match_window_fingerprints():
    shingles = np.random.default_rng(1).integers(2**64, size=900, dtype=np.uint64)
    spans = [(0, 1), (5, 10), (7, 255), (300, 600)]
    expected = [
        window_fingerprints(shingles, [size])[0][start] for start, size in spans
    ]
    assert span_fingerprints(shingles, *np.transpose(spans)).tolist() == expected


@given(*[st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=n) for n in (2, 0)])
@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
def test_window_similarities_match_brute_force(item, doc):
    for starts in (range(-len(item), len(doc) + 2), range(2, 5)):
        windows = [doc[max(start, 0) : start + len(item)] for start in starts]
        expected = [weighted_similarity(item, window, 2) for window in windows]
        assert list(window_similarities(item, doc, starts, 2)) == expected


def test_similarity_weights_shingles_by_frequency():
    assert list(
        window_similarities(b"a a a b".split(), b"a b b b".split(), range(1), 1)
    ) == [2 / 6]


def test_preserves_clean_documents_without_shuffle(spark):
    item = generate_prose(random.Random(3), 20)
    docs_df = with_conflicting_columns(
        make_documents(spark, [item, "clean", "clean", None], [1, 2, 2, None])
    )
    clean_df = Decontaminator().keep_clean(docs_df, make_benchmark(spark, [item]))
    assert clean_df.collect() == docs_df.collect()[1:]
    assert_conflicting_columns_preserved(clean_df.collect())
    assert "Exchange" not in get_query_plan(clean_df)
    assert Decontaminator().keep_clean(docs_df, make_benchmark(spark, [])).count() == 4
