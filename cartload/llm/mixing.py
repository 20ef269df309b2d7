"""Resample sources so that each contributes words in proportion to its weight.

A source's sampling rate is its target size divided by its actual size. Each document gets
floor(rate) copies, plus one if a hash of its id falls below the rate's fractional part. Only
per-source totals are shuffled, and sampling is deterministic regardless of partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import join_on
from cartload.llm.text import word_count
from cartload.operators.ordering import with_rank
from cartload.runtime.frames import literal_frame, unique_column_name
from cartload.runtime.scratch import materialize

# Adds a non-negative ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name. The key None matches documents with a null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = literal_frame(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return _join_on_source(sources_df, "source", weights_df, "weight").fillna(
            default, "weight"
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_rank(sources_df, [F.asc_nulls_last("source")], "rank")
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_idx]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class Mixer:
    """Allocates ``total_share`` times the corpus's word count across its sources by weight.

    Each source is capped at ``max_repeats`` times its size, and any shortfall is redistributed to
    the others by weight. Null is treated as a regular source. A null text has zero words, and a
    source with no words has a rate of zero. Duplicate rows are counted separately and get the
    same number of copies. Rows with a null id are sampled by a hash of their text.
    """

    weigh: WeightFunction
    total_share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``source_size`` and ``target`` (in words), ``weight`` and ``rate`` per source."""
        return self._plan(self._sized(docs))

    def quotas(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``source``, ``size`` and ``copies``, with its source's ``plan``.

        The text column is read once and is not included in the result.
        """
        doc_sizes_df = materialize(self._sized(docs))
        plan_df = self._plan(doc_sizes_df)
        joined_df = _join_on_source(
            doc_sizes_df, "source", plan_df, *plan_df.columns[1:]
        )
        quotas_df = joined_df.withColumn(
            "copies", _num_copies(F.col("rate"), F.col("draw"))
        ).drop("draw")
        return quotas_df.withColumnRenamed("id", self.id_column)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, numbered from 1 in ``copy``."""
        rate_column = unique_column_name("rate", docs)
        copies = _num_copies(F.col(rate_column), self._draw)
        copy_numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
        joined_df = _join_on_source(
            docs, self.source_column, self.plan(docs), F.col("rate").alias(rate_column)
        )
        return joined_df.withColumn("copy", F.explode(copy_numbers)).drop(rate_column)

    @property
    def _supply(self) -> Column:
        return F.col("source_size") * float(self.max_repeats)

    @property
    def _draw(self) -> Column:
        """A uniform value in [0, 1) per document, from 53 hash bits (a double's precision)."""
        fallback_key = F.when(F.isnull(self.id_column), F.col(self.text_column))
        hashed = F.xxhash64(F.lit(self.seed), self.id_column, fallback_key)
        return F.shiftrightunsigned(hashed, 11) / 2**53

    def _sized(self, docs: DataFrame) -> DataFrame:
        columns = (
            self.id_column,
            self.source_column,
            word_count(self.text_column),
            self._draw,
        )
        return docs.select(*columns).toDF("id", "source", "size", "draw")

    def _plan(self, doc_sizes_df: DataFrame) -> DataFrame:
        source_sizes_df = doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources_df = materialize(self.weigh(materialize(source_sizes_df)))
        size = F.col("source_size")
        requested = self._words_per_weight(sources_df) * F.col("weight")
        rate = F.when(
            size > 0, F.least(requested / size, F.lit(self.max_repeats))
        ).otherwise(0.0)
        return sources_df.withColumns(
            {"target": F.least(requested, self._supply), "rate": rate}
        )

    def _words_per_weight(self, sources_df: DataFrame) -> float:
        """Raise the words per unit weight until no more sources hit their cap (water-filling)."""
        level = 0.0
        while True:
            is_capped = self._supply <= level * F.col("weight")
            total_words, capped_words, uncapped_weight, min_weight = sources_df.agg(
                F.sum("source_size"),
                F.sum(F.when(is_capped, self._supply).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
                F.min("weight"),
            ).first()
            if (min_weight or 0) < 0:
                raise ValueError(f"A source cannot weigh {min_weight}")
            next_level = (
                (self.total_share * total_words - capped_words) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level:
                return level
            level = next_level


def _join_on_source(
    df: DataFrame, source_column: str, lookup_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add columns from ``lookup_df`` using a null-safe join on the source."""
    join_key = F.struct(F.col(source_column).alias("source"))
    return join_on(df, join_key, lookup_df.select(F.struct("source"), *columns))


def _num_copies(rate: Column, draw: Column) -> Column:
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
