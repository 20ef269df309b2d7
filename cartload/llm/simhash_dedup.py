"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Texts are hashed map-side, without a shuffle. Fingerprints are deduplicated before the search, so a
group of exact duplicates costs the same as one document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.classes import with_component_minimum
from cartload.llm.columns import join_on, apply_batch_udf
from cartload.llm.pigeonring import BITS, SLICE_SIZE, Pigeonring, spanning_links
from cartload.llm.text import compute_hashes, encode_utf8, words
from cartload.operators.joins import lookup, lookup_narrow
from cartload.runtime.scratch import materialize

# The largest batch that cannot overflow a uint16 counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint (bitwise majority of shingle hashes) as a signed integer.

    A shingle is ``shingle_words`` consecutive words joined by spaces, weighted by its frequency.
    A shorter text forms a single shingle, and a text without words has a fingerprint of zero.
    """
    tokens = words(text)
    shifted_tokens = (
        islice(tokens, offset, None)
        for offset in range(min(shingle_words, len(tokens)))
    )
    shingles = map(b" ".join, zip(*shifted_tokens))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hashes := compute_hashes(islice(shingles, _SHINGLE_BATCH_SIZE))):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents by linking fingerprints that differ in at most ``max_distance`` bits.

    Null and blank texts have a fingerprint of zero and are clustered like any others. ``segments``
    and ``slice_size`` only tune search performance (see ``pigeonring``) and never affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int | None = None
    slice_size: int = SLICE_SIZE
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicates.

        ``component_id`` is the smallest id in the row's connected component, including its own. It
        is null only if every id in the component is null.
        """
        return self._classified(docs).select(
            F.col("document.id").alias(self.id_column),
            "fingerprint",
            F.col("first.id").alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one full row per cluster, keeping the smallest id (nulls last).

        Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one
        is kept.
        """
        doc_counts = self._classified(docs).groupBy("document", "first").count()
        is_representative = F.col("document") == F.col("first")
        affected_keys = doc_counts.where(~is_representative | (F.col("count") > 1))
        affected_keys = materialize(
            affected_keys.select("document", is_representative.alias("stays"))
        )
        unaffected_docs = join_on(
            docs,
            self._identity,
            affected_keys.select("document"),
            "left_anti",
            lookup_narrow,
        )
        duplicate_keys = affected_keys.where("stays").select("document")
        if duplicate_keys.isEmpty():
            return unaffected_docs
        duplicate_docs = join_on(
            docs, self._identity, duplicate_keys, "left_semi", lookup_narrow
        )
        return unaffected_docs.union(
            duplicate_docs.dropDuplicates([self.id_column, self.text_column])
        )

    @property
    def _identity(self) -> Column:
        """Composite key that disambiguates duplicate ids and sorts the representative first."""
        return F.struct(
            F.isnull(self.id_column).alias("unnamed"),
            F.col(self.id_column).alias("id"),
            F.xxhash64(self.text_column).alias("text_hash"),
        )

    def _classified(self, docs: DataFrame) -> DataFrame:
        fingerprint = apply_batch_udf(
            self._fingerprints, "bigint", encode_utf8(self.text_column)
        )
        doc_key = self._identity.alias("document")
        hashed_docs = materialize(docs.select(doc_key, fingerprint.alias("node")))
        nodes = materialize(
            hashed_docs.groupBy("node").agg(F.min("document").alias("first"))
        )
        ring = Pigeonring(self.max_distance, self.segments)
        edges = spanning_links(nodes.select("node"), ring, self.slice_size)
        components = materialize(with_component_minimum(nodes, edges))
        return lookup(hashed_docs, components, "node").withColumnRenamed(
            "node", "fingerprint"
        )

    def _fingerprints(self, texts: list[bytes]) -> Iterator[int]:
        return (simhash(text, self.shingle_words) for text in texts)
