"""Detection and redaction of credentials in text.

High-recall patterns generate candidates, most of which are hashes, identifiers or placeholders. A
random forest trained on labeled findings filters out these false positives. Detection,
classification and redaction run in a single pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.columns import apply_batch_udf, with_fields
from cartload.llm.forest import Forest, load_forest, train_forest
from cartload.llm.secret_candidates import Finding, extract_features, iter_findings
from cartload.llm.text import sanitize_utf8
from cartload.runtime.scratch import cached, scratch_location

REDACTED = "<REDACTED>"

_EXAMPLES_PER_TASK = 100_000
_FINDINGS_SCHEMA = (
    "array<struct<candidate: string, path: string, before: string, after: string>>"
)
_SCAN_RESULT_SCHEMA = (
    "struct<text: string, dismissed: int, "
    "secrets: array<struct<start: int, end: int, probability: double>>>"
)


def findings_to_label(
    docs: DataFrame, text: str = "text", path: str | None = None
) -> DataFrame:
    """Return one ``Finding`` row per candidate, to be labeled as training data for a scanner."""

    def list_findings(*fields: str | None) -> list[Finding]:
        return [finding for _, finding in iter_findings(*fields)]

    findings = apply_batch_udf(
        partial(map, list_findings), _FINDINGS_SCHEMA, *_text_and_path(text, path)
    )
    return docs.select(findings.alias("found")).select(F.inline("found"))


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if the forest's probability is at least ``threshold``."""

    forest: Forest
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        location: str | None = None,
        trees: int = 40,
        depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings with a non-null ``is_secret``, treating other nulls as empty strings.

        The model is saved to ``location``, if given. Raises ValueError unless the findings include
        both secrets and false positives.
        """
        labeled = findings.where(F.isnotnull("is_secret"))
        num_examples, num_secrets = labeled.agg(
            F.count("*"), F.count_if("is_secret")
        ).first()
        if num_secrets in (0, num_examples):
            raise ValueError("Training needs both secrets and false alarms")

        def featurize(*fields: str | None) -> np.ndarray:
            return np.float64(
                extract_features(Finding(*(field or "" for field in fields)))
            )

        # Tree sampling depends on partitioning and row order, so derive both from the data alone.
        partitioned = labeled.repartitionById(
            num_examples // _EXAMPLES_PER_TASK + 1, F.hash(*Finding._fields)
        ).sortWithinPartitions(*Finding._fields, "is_secret")
        features = apply_batch_udf(
            partial(map, featurize), "array<double>", *Finding._fields
        )
        label = F.col("is_secret").cast("double")
        location = location or scratch_location(findings.sparkSession)
        with cached(
            partitioned.select(features.alias("features"), label.alias("label"))
        ) as examples:
            return cls(train_forest(examples, location, trees, depth, seed))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> SecretScanner:
        return cls(load_forest(spark, location))

    def scan(
        self, docs: DataFrame, text: str = "text", path: str | None = None
    ) -> DataFrame:
        """Redact ``text`` and add the detected ``secrets`` and the ``dismissed`` candidate count.

        Each secret has a ``probability`` and zero-based ``start`` and ``end`` character offsets in
        the original text. ``path`` names the column holding the document's source path. Null text
        stays null, a null path is treated as empty, and each row is scanned independently.
        """
        result = self._scanned(text, path)
        return with_fields(
            docs, result, text=text, secrets="secrets", dismissed="dismissed"
        )

    def redact(
        self, docs: DataFrame, text: str = "text", path: str | None = None
    ) -> DataFrame:
        """Redact ``text`` as ``scan`` does, without adding columns."""
        return with_fields(docs, self._scanned(text, path), text=text)

    def _scanned(self, text: str, path: str | None) -> Column:
        scan_batch = partial(map, partial(_scan_text, self.forest, self.threshold))
        return apply_batch_udf(
            scan_batch, _SCAN_RESULT_SCHEMA, *_text_and_path(text, path)
        )


def _scan_text(
    forest: Forest, threshold: float, text: str | None, path: str | None
) -> tuple:
    if not (findings := list(iter_findings(text, path))):
        return text, 0, []
    probabilities = forest.probabilities(
        np.float64([extract_features(finding) for _, finding in findings])
    )
    secrets = [
        (start, start + len(finding.candidate), probability)
        for (start, finding), probability in zip(findings, probabilities.tolist())
        if probability >= threshold
    ]
    return _redact_secrets(text, secrets), len(findings) - len(secrets), secrets


def _text_and_path(text: str, path: str | None) -> tuple[Column, Column]:
    return sanitize_utf8(text), sanitize_utf8(path) if path else F.lit("")


def _redact_secrets(text: str, secrets: Sequence[tuple[int, int, float]]) -> str:
    """Redact each span, merging overlaps. ``secrets`` must be sorted by start offset."""
    segments, position = [], 0
    for start, end, _ in secrets:
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return REDACTED.join([*segments, text[position:]])
