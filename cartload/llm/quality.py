"""Document quality classification using quadratic discriminant analysis (QDA).

Each class is a Gaussian over transformed text statistics. Junk varies far more than good text, so
each class has its own covariance matrix. Both are regularized with shrinkage (Friedman,
"Regularized discriminant analysis", 1989), which keeps the model stable with few examples or a
constant feature.

In a very short text, a single number or repeated line can produce an extreme ratio. Each feature is
therefore centered on its weighted mean in good text and down-weighted for shorter texts.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import apply_batch_udf, iter_slices
from cartload.llm.moments import Moments, moments_by_group
from cartload.llm.text import encode_utf8, words
from cartload.operators.joins import lookup_narrow
from cartload.runtime.scratch import materialize

MAX_EXAMPLES = 200_000

_PROSE_PUNCTUATION = ".,;:'\"()-?"
# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    string.whitespace.encode(),
    b"\n",
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
_SHORT_WORD_BYTES = 3
_NUM_SIZE_FEATURES = 2
_NUM_FEATURES = _NUM_SIZE_FEATURES + len(_BYTE_CLASSES) + 5
# Word count at which a text's confidence weight is 0.5.
_HALF_CONFIDENCE_WORDS = 50


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row per text: length, the other features weighted by confidence, and confidence.

    Sizes are log-transformed and ratios are arcsine-transformed to stabilize their variance.
    """
    stats = np.array([_compute_text_stats(text) for text in texts]).reshape(
        -1, _NUM_FEATURES
    )
    transformed = np.hstack(
        [
            np.log1p(stats[:, :_NUM_SIZE_FEATURES]),
            np.arcsin(np.sqrt(stats[:, _NUM_SIZE_FEATURES:])),
        ]
    )
    confidence = stats[:, :1] / (stats[:, :1] + _HALF_CONFIDENCE_WORDS)
    return np.hstack([transformed[:, :1], transformed[:, 1:] * confidence, confidence])


def _extract_batch_features(batch: pa.RecordBatch) -> np.ndarray:
    return np.vstack(
        [extract_text_features(texts) for (texts,) in iter_slices(batch["text"])]
    )


def _compute_text_stats(text: bytes) -> list[float]:
    tokens, lines = words(text), text.splitlines()
    word_counts = Counter(tokens)
    num_words = max(len(tokens), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_short_words = sum(
        n for word, n in word_counts.items() if len(word) <= _SHORT_WORD_BYTES
    )
    duplicate_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    return [
        len(tokens),
        len(text) / num_words,
        *byte_counts @ _BYTE_CLASS_MATRIX / max(len(text), 1),
        num_short_words / num_words,
        (len(tokens) - len(word_counts)) / num_words,
        (max(word_counts.values(), default=1) - 1) / num_words,
        (num_words - 1 - len(set(pairwise(tokens)))) / num_words,
        duplicate_line_bytes / max(len(text), 1),
    ]


class Gaussian:
    """A class density weighted by its prior. The covariance is factored once, at construction."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, prior: float):
        cholesky = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky).T
        self._log_weight = np.log(prior) - np.log(np.diag(cholesky)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        mahalanobis = np.square((points - self._mean) @ self._whitening).sum(axis=1)
        return self._log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """QDA classifier. ``centring`` maps ``extract_text_features`` rows to the Gaussians' inputs."""

    centring: np.ndarray
    junk: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
        max_examples: int = MAX_EXAMPLES,
        text: str = "text",
    ) -> QualityModel:
        """Fit the model on the labeled documents, using only their text as input.

        If either class has no examples, every score is the fraction of good examples with add-one
        smoothing, which is 0.5 if there are no examples at all.

        Args:
            labels: Two columns: an id, named as in ``docs``, and 1 for good or 0 for junk. Other
                values and null ids are ignored. An id with both labels counts as junk.
            pooling: Weight of the pooled covariance when blended with each class's covariance.
            shrinkage: Strength of the subsequent shrinkage towards the overall feature variances.
            max_examples: Maximum number of labels to use, sampled by a hash of the id.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "Pooling must be from 0 to 1, and shrinkage above 0 and up to 1"
            )
        id_column, label_column = labels.columns
        valid_labels = labels.where(
            F.isnotnull(id_column) & F.col(label_column).cast("int").isin(0, 1)
        )
        deduped_labels = valid_labels.groupBy(F.col(id_column).alias("id")).agg(
            F.min(label_column).cast("int").alias("group")
        )
        sampled_labels = materialize(
            deduped_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
        )
        texts = docs.select(
            F.col(id_column).alias("id"), encode_utf8(text).alias("text")
        )
        examples = lookup_narrow(texts, sampled_labels, "id", "inner").select(
            "group", "text"
        )
        class_moments = moments_by_group(
            examples, _extract_batch_features, _NUM_FEATURES + 1
        )
        return cls.from_moments(class_moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, class_moments: dict[int, Moments], pooling: float, shrinkage: float
    ) -> QualityModel:
        class_counts = np.array(
            [
                class_moments[label].rows if label in class_moments else 0
                for label in (0, 1)
            ]
        )
        priors = (class_counts + 1) / (class_counts.sum() + 2)
        centring = np.eye(_NUM_FEATURES + 1, _NUM_FEATURES)
        if not class_counts.all():
            standard_normal = np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES)
            return cls(
                centring, *(Gaussian(*standard_normal, prior) for prior in priors)
            )
        # Subtracting confidence * weighted mean is linear, so it can be applied to the moments.
        centring[-1, 1:] = -class_moments[1].mean[1:-1] / (
            class_moments[1].mean[-1] or 1
        )
        junk = class_moments[0].mapped(centring)
        good = class_moments[1].mapped(centring)
        weights = class_counts / class_counts.sum()
        pooled_cov = weights[0] * junk.covariance + weights[1] * good.covariance
        variances = np.diag(pooled_cov) + weights.prod() * np.square(
            good.mean - junk.mean
        )
        # A constant feature gets the same variance in both classes, so it cannot affect the score.
        diagonal_cov = np.diag(np.where(variances > 1e-9, variances, 1))

        def build_gaussian(moments: Moments, prior: float) -> Gaussian:
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            return Gaussian(
                moments.mean,
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov,
                prior,
            )

        return cls(centring, *map(build_gaussian, (junk, good), priors))

    def score(self, text: str = "text") -> Column:
        """Return the probability that a text is good. Null text is scored as an empty string."""
        return apply_batch_udf(self.probabilities, "double", encode_utf8(text))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        features = extract_text_features(texts) @ self.centring
        log_odds = self.good.log_density(features) - self.junk.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))
