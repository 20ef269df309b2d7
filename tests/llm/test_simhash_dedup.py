import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartload.llm.pigeonring import Pigeonring, spanning_links
from cartload.llm.simhash_dedup import SimHashDedup
from cartload.runtime.frames import literal_frame
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    find_connected_components,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


@pytest.mark.parametrize(
    ("limit", "segments"), [(1, None), (2, None), (2, 3), (2, 8), (3, None)]
)
def test_pigeonring_finds_exactly_the_pairs_within_hamming_threshold(limit, segments):
    ring = Pigeonring(limit, segments)
    bit_flips = [
        bits
        for size in range(1, limit + 2)
        for bits in combinations(range(0, 64, 3), size)
    ]
    candidates = np.int64(
        [to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_flips]
    )
    matches = set()
    for start, mask in enumerate(ring.key_masks):
        matches.update(
            ring.close_pairs(start, np.int64([0]), candidates[candidates & mask == 0])[
                1
            ].tolist()
        )
    assert matches == {
        candidate
        for candidate in candidates.tolist()
        if hamming_distance(0, candidate) <= limit
    }


def test_prunes_candidate_when_chain_exceeds_threshold():
    ring = Pigeonring(2)
    two_bits_in_third_segment = np.int64([0b11 << 30])
    assert not two_bits_in_third_segment & ring.key_masks[0]
    assert not len(ring.close_pairs(0, np.int64([0]), two_bits_in_third_segment)[0])


@pytest.mark.parametrize("slice_size", [1024, 16])
def test_splitting_skewed_buckets_preserves_connected_components(spark, slice_size):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted({to_signed_int64(value) for value in fingerprints})
    edges_df = spanning_links(
        literal_frame(spark, zip(fingerprints), "f bigint"), Pigeonring(2), slice_size
    )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        similar_pairs
    )


def test_clusters_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    originals = [generate_prose(rng, 400) for _ in range(4)]
    texts = EDGE_CASE_TEXTS + [
        f"{rng.choice(originals)} {generate_prose(rng, n % 9)}" for n in range(40)
    ]
    ids = [*rng.sample(range(-20, 100), len(texts)), None, 500, 500]
    texts += [originals[0].upper(), "a repeated row", "a repeated row"]
    fingerprints = list(map(plain_fingerprint, texts))
    clusters = find_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= 2
    )
    assert any(len(cluster) > 1 for cluster in clusters.values())
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                i
                for i, f in zip(ids, fingerprints)
                if f in clusters[fingerprint] and i is not None
            ),
        )
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert_rows(SimHashDedup().classes(make_documents(spark, texts, ids)), expected)


@pytest.mark.parametrize("paths", ["spark", "as_if_large"])
def test_deduplication_keeps_one_row_per_cluster(spark, request, paths):
    request.getfixturevalue(paths)
    a, b, c, d = (generate_prose(random.Random(seed), 50) for seed in range(4))
    rows = [(3, a), (2, a), (2, a), (None, a), (2, b), (None, c), (None, c)]
    rows += [(9, d), (8, ""), (7, None)]
    docs = with_conflicting_columns(make_documents(spark, *reversed(list(zip(*rows)))))
    deduped_df = SimHashDedup().keep_one(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, a), (2, b), (None, c), (9, d), (7, None)],
    )
    assert_conflicting_columns_preserved(deduped_df.collect())
