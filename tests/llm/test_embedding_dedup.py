import math

import numpy as np
import pytest

from cartload.llm.cosine_tiles import RotatedVectors
from cartload.llm.embedding_dedup import EmbeddingDedup
from cartload.runtime.frames import literal_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    with_conflicting_columns,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def cosine_similarity(left, right) -> float:
    if (
        left in INVALID_EMBEDDINGS
        or right in INVALID_EMBEDDINGS
        or len(left) != len(right)
    ):
        return -math.inf
    left, right = (np.divide(vector, np.abs(vector).max()) for vector in (left, right))
    return left @ right / math.sqrt((left @ left) * (right @ right))


@pytest.mark.parametrize(
    ("tile_values", "paths"), [(2**19, "spark"), (40 * 30, "as_if_large")]
)
def test_edge_counts_and_components_match_brute_force(
    spark, request, tile_values, paths
):
    request.getfixturevalue(paths)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 40)) * np.r_[6, np.ones(39)]
    skewed_cluster_ids = np.r_[np.zeros(70, int), rng.integers(30, size=130)]
    noise = rng.normal(size=(200, 40)) * rng.uniform(0, 0.5, (200, 1))
    vectors = (centroids[skewed_cluster_ids] + noise).tolist()
    vectors += [
        *vectors[:5],
        *INVALID_EMBEDDINGS * 2,
        [1e300, 1e299],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [*zip(ids, vectors), (ids[7], vectors[7])]
    edges = [
        (src, dst)
        for src, (_, left) in enumerate(rows)
        for dst, (_, right) in enumerate(rows)
        if src != dst and cosine_similarity(left, right) >= 0.95
    ]
    components = find_connected_components(edges)
    expected = []
    for index, (vec_id, _) in enumerate(rows):
        component_id = min(rows[member][0] for member in components[index] | {index})
        expected.append(
            (
                vec_id,
                sum(src == index for src, _ in edges),
                component_id,
                component_id == vec_id,
            )
        )

    embeddings_df = literal_frame(spark, rows, "vec_id bigint, embedding array<double>")
    actual = (
        EmbeddingDedup(0.95, tile_values)
        .with_classes(with_conflicting_columns(embeddings_df))
        .collect()
    )
    assert sorted(
        (r.vec_id, r.n_links, r.component_id, r.kept) for r in actual
    ) == sorted(expected)
    assert_conflicting_columns_preserved(actual)


def test_bounds_prune_candidates_below_threshold():
    vectors = np.random.default_rng(1).normal(size=(1200, 64))
    vectors[1100] = 3 * vectors[5]
    rotated = RotatedVectors(vectors, np.eye(64))
    rows, columns = rotated.survivors(np.arange(600), np.arange(600, 1200), 0.95)
    assert (rows.tolist(), columns.tolist()) == ([5], [1100])
    assert np.ravel(list(rotated.links(range(1200), range(1200), 0.95))).tolist() == [
        5,
        1100,
    ]


@pytest.mark.parametrize("width", [3, 16, 17, 70])
@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.95])
def test_pruning_has_no_false_negatives(width, threshold):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(20, width))[rng.integers(20, size=600)]
    vectors = centroids + rng.normal(size=(600, width)) * rng.uniform(0, 0.5, (600, 1))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    edges = RotatedVectors(vectors, np.eye(width)).links(
        range(600), range(600), threshold
    )
    assert sorted(np.hstack(list(edges)).T.tolist()) == expected.tolist()


def test_threshold_comparison_uses_double_precision():
    just_above, just_below = (
        [c, math.sqrt(1 - c * c)] for c in (0.95 + 1e-12, 0.95 - 1e-12)
    )
    rotated = RotatedVectors(np.array([[1, 0], just_above, just_below]), np.eye(2))
    assert np.ravel(list(rotated.links(range(1), range(1, 3), 0.95))).tolist() == [0, 1]
