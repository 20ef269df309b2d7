"""Detect near-duplicate embeddings with an exact all-pairs cosine similarity search.

Exact duplicates are collapsed first. The distinct vectors are partitioned into evenly sized tiles
along their first principal axis, and each vector is replicated only to tiles within range on that
axis. Each tile pair is one unit of work (see ``cosine_tiles``) and emits one count and one edge per
vector, regardless of how many pairs match. Because the search is exact, its cost is quadratic when
the vectors are uniformly distributed over all directions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.llm.classes import with_component_minimum
from cartload.llm.columns import join_on
from cartload.llm.cosine_tiles import TOLERANCE, RotatedVectors, normalize_rows
from cartload.llm.moments import as_matrix, moments_by_group
from cartload.operators.components import find_component_roots
from cartload.runtime.frames import empty_frame, literal_frame, union_by_name
from cartload.runtime.scratch import materialize

# Number of histogram bins over [-1, 1] on the first principal axis, used to assign tiles.
_BINS = 1024
_PAIRS_PER_CORE = 2
_MATCH_SCHEMA = "node bigint, root bigint, partners bigint"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Matches vectors whose cosine similarity, in double precision, is at least ``threshold``.

    ``tile_values`` is the approximate maximum number of vector elements per tile. It bounds memory
    usage and does not affect the results.
    """

    threshold: float = 0.95
    tile_values: int = 2**21
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError(f"A cosine cannot be {self.threshold}")

    def with_classes(self, df: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` and ``kept`` to every row.

        ``n_links`` is the number of other rows that match directly, ``component_id`` is the minimum
        ID in the row's connected component, and ``kept`` is true if that is the row's own ID.

        Null, empty and zero vectors never match, nor do vectors with null or non-finite elements
        or vectors of different dimensions. Duplicate rows match each other. A row with a null ID
        is never ``kept``.
        """
        vector = F.col(self.vector_column)
        row_id = F.col(self.id_column)
        digest = F.when(_is_valid_vector(vector), _digest(vector))
        distinct_df = (
            df.groupBy(digest.alias("digest"), vector.alias("vector"))
            .agg(F.min(row_id).alias("first"), F.count("*").alias("copies"))
            .where(F.isnotnull("digest"))
        )
        nodes_df = materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )

        matches_df = materialize(self._search(nodes_df))
        neighbor_counts_df = matches_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        components_df = with_component_minimum(
            nodes_df.drop("vector"), matches_df.select("node", "root")
        )
        degree = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
        lookup_df = components_df.join(neighbor_counts_df, "node", "left").select(
            "digest", degree.alias("n_links"), F.col("first").alias("component_id")
        )
        component_id = F.coalesce("component_id", row_id)
        return join_on(df, digest, materialize(lookup_df)).withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": component_id,
                "kept": F.coalesce(row_id == component_id, F.lit(False)),
            }
        )

    def _search(self, nodes_df: DataFrame) -> DataFrame:
        """Return each matched node's neighbor row count and local component root, per tile pair."""
        vector_dim = F.size("vector")
        dim_counts = nodes_df.groupBy(vector_dim).count().where("count > 1").collect()
        match_dfs = (
            self._search_space(nodes_df.where(vector_dim == dim), dim)
            for dim, _ in dim_counts
        )
        return union_by_name(
            [
                empty_frame(nodes_df.sparkSession, StructType.fromDDL(_MATCH_SCHEMA)),
                *match_dfs,
            ]
        )

    def _search_space(self, nodes_df: DataFrame, dim: int) -> DataFrame:
        def normalize_batch(batch: pa.RecordBatch) -> np.ndarray:
            return normalize_rows(as_matrix(batch["vector"], dim))

        vectors_df = nodes_df.select(F.lit(0).alias("group"), "vector")
        moments = moments_by_group(vectors_df, normalize_batch, dim)[0]
        axes = np.ascontiguousarray(
            np.linalg.eigh(moments.covariance).eigenvectors[:, ::-1]
        )

        def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
            return _compare_tiles(tile_pair.sort_by("tile"), axes, self.threshold)

        # Vectors are replicated per tile, so use the largest tiles that give each core a few pairs.
        cores = nodes_df.sparkSession.sparkContext.defaultParallelism
        target_rows = math.ceil(moments.rows / math.isqrt(2 * _PAIRS_PER_CORE * cores))
        tiled_df = self._placed(
            nodes_df, axes[:, 0], min(target_rows, self.tile_values // dim + 1)
        )
        return tiled_df.groupBy("low", "high").applyInArrow(
            compare_tile_pair, _MATCH_SCHEMA
        )

    def _placed(
        self, nodes_df: DataFrame, axis: np.ndarray, tile_rows: int
    ) -> DataFrame:
        """Assign each node a ``tile`` and emit a row per candidate tile pair (``low``, ``high``)."""
        binned_df = nodes_df.select(
            "node",
            "copies",
            "vector",
            _projection_bin(F.col("vector"), axis).alias("bin"),
        )
        sizes = np.zeros(_BINS, np.int64)
        for bin_id, size in binned_df.groupBy("bin").count().collect():
            sizes[bin_id] = size
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # Matching unit vectors are at most this far apart along any axis.
        max_distance = math.sqrt(2 - 2 * self.threshold) + TOLERANCE
        bin_radius = math.ceil(max_distance * _BINS / 2)
        bin_ids = np.arange(_BINS)
        first_tile = starts[np.maximum(bin_ids - bin_radius, 0)] // tile_rows
        last_tile = (ends[np.minimum(bin_ids + bin_radius, _BINS - 1)] - 1) // tile_rows
        layout_df = literal_frame(
            nodes_df.sparkSession,
            np.column_stack([bin_ids, starts, sizes, first_tile, last_tile]).tolist(),
            "bin bigint, start bigint, size bigint, first_tile bigint, last_tile bigint",
        )
        # Hash nodes to positions within their bin so dense near-duplicate clusters do not cause skew.
        position = F.col("start") + F.pmod(F.xxhash64("node"), "size")
        tiled_df = binned_df.join(F.broadcast(layout_df), "bin").select(
            "node",
            "copies",
            "vector",
            F.floor(position / tile_rows).alias("tile"),
            F.explode(F.sequence("first_tile", "last_tile")).alias("other"),
        )
        pair_cols = {
            "low": F.least("tile", "other"),
            "high": F.greatest("tile", "other"),
        }
        return tiled_df.withColumns(pair_cols).drop("other")


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    nodes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    left = range(np.searchsorted(tiles, tile_pair["low"][0].as_py(), side="right"))
    right = range(np.searchsorted(tiles, tile_pair["high"][0].as_py()), len(tiles))
    vectors = RotatedVectors(
        as_matrix(tile_pair["vector"].combine_chunks(), len(axes)), axes
    )

    neighbor_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in vectors.links(left, right, threshold):
        np.add.at(neighbor_counts, a, copies[b])
        np.add.at(neighbor_counts, b, copies[a])
        roots = find_component_roots(roots[a], roots[b], len(nodes))[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": neighbor_counts}
    ).filter(neighbor_counts > 0)


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.struct(
        F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
    )


def _projection_bin(vector: Column, axis: np.ndarray) -> Column:
    """Return the bin of the unit vector's projection on ``axis``. Runs in Spark for determinism."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    values = vector.cast("array<double>")
    max_abs = F.greatest(F.array_max(values), -F.array_min(values))
    scaled = F.zip_with(
        values, F.array_repeat(max_abs, len(axis)), lambda value, scale: value / scale
    )
    dot_product = sum_array(
        F.zip_with(scaled, F.lit(axis.tolist()), lambda value, weight: value * weight)
    )
    projection = dot_product / F.sqrt(
        sum_array(F.transform(scaled, lambda value: value * value))
    )
    return F.greatest(
        F.lit(0), F.least(F.floor((projection + 1) * _BINS / 2), F.lit(_BINS - 1))
    )
