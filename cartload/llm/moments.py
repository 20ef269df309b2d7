"""Compute vector means and covariances with map-side aggregation."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    def mapped(self, matrix: np.ndarray) -> "Moments":
        """Return the moments of the vectors after right-multiplying them by ``matrix``."""
        return Moments(
            self.rows, self.mean @ matrix, matrix.T @ self.covariance @ matrix
        )


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert Arrow lists of length ``dim`` to the rows of a float64 matrix."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dim)
    )


def moments_by_group(
    df: DataFrame, extract_vectors: Callable[[pa.RecordBatch], np.ndarray], dim: int
) -> dict[int, Moments]:
    """Compute vector moments for each value of the low-cardinality integer column ``group``.

    ``extract_vectors`` returns a batch's vectors as a matrix. One matrix per group is collected.
    """
    gram_dim = dim + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = defaultdict(lambda: np.zeros((gram_dim, gram_dim)))
        for batch in batches:
            # With a column of ones, the Gram matrix holds the count, sums and cross products.
            matrix = np.insert(extract_vectors(batch), 0, 1, axis=1)
            groups = batch["group"].to_numpy()
            for group in np.unique(groups).tolist():
                group_vectors = matrix[groups == group]
                gram_matrices[group] += group_vectors.T @ group_vectors
        cells = np.arange(gram_dim * gram_dim)
        for group, gram_matrix in gram_matrices.items():
            labels = np.full_like(cells, group)
            yield pa.record_batch(
                {"group": labels, "cell": cells, "total": gram_matrix.ravel()}
            )

    partial_sums_df = df.mapInArrow(
        aggregate_partition, "group bigint, cell bigint, total double"
    )
    totals = (
        partial_sums_df.groupBy("group", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = totals.sort_by([("group", "ascending"), ("cell", "ascending")])
    gram_matrices = totals["total"].to_numpy().reshape(-1, gram_dim, gram_dim)
    return dict(
        zip(
            totals["group"].unique().to_pylist(),
            map(_moments_from_gram_matrix, gram_matrices),
        )
    )


def _moments_from_gram_matrix(product: np.ndarray) -> Moments:
    num_rows = product[0, 0]
    mean = product[0, 1:] / num_rows
    return Moments(
        int(num_rows), mean, product[1:, 1:] / num_rows - np.outer(mean, mean)
    )
