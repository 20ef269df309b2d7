import random

import numpy as np
import pytest

from cartload.llm.quality import Gaussian, QualityModel
from cartload.runtime.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def junk(rng: random.Random) -> str:
    """Generate synthetic low-quality text with symbol noise, all caps or repetition."""
    words = generate_prose(rng, rng.randint(40, 300)).split()
    variants = [
        [word + "###" for word in words],
        [word.upper() for word in words],
        words[:2] * 90,
    ]
    return " ".join(rng.choice(variants))


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [
        generate_prose(rng, rng.randint(10, 300)) if n % 3 else junk(rng)
        for n in range(300)
    ]


def test_classifies_held_out_texts_and_scores_edge_cases(spark, texts, as_if_large):
    docs = with_conflicting_columns(make_documents(spark, texts + EDGE_CASE_TEXTS))
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (300, None),
        (301, 7),
    ]
    model = QualityModel.fit(docs, make_labels(spark, labels), max_examples=150)
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert [scores[n] >= 0.3 for n in range(200, 300)] == [
        n % 3 > 0 for n in range(200, 300)
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[300] == pytest.approx(scores[301]), "null scores as empty does"


@pytest.mark.parametrize(("known", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, texts, known, share):
    model = QualityModel.fit(
        make_documents(spark, texts[:5]), make_labels(spark, known)
    )
    assert model.probabilities([b"", texts[0].encode()]) == pytest.approx([share] * 2)


def test_fits_with_one_example_per_class(spark, texts):
    model = QualityModel.fit(
        make_documents(spark, texts[:2]), make_labels(spark, [(0, 0), (1, 1)])
    )
    assert model.probabilities(
        [text.encode() for text in texts[:2]]
    ).round().tolist() == [0, 1]


def test_log_density_from_cached_factor_matches_reference_formula():
    points = np.random.default_rng(0).normal(size=(9, 3)) @ [
        [2, 1, 0],
        [0, 1, 1],
        [0, 0, 3],
    ]
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    distances = [d @ np.linalg.solve(covariance, d) for d in points - mean]
    expected = (
        np.log(0.25) - (np.log(np.linalg.det(covariance)) + np.array(distances)) / 2
    )
    assert Gaussian(mean, covariance, 0.25).log_density(points) == pytest.approx(
        expected
    )
