"""Deduplicate by key, keeping whole rows.

Every operator here reduces each task's rows per key before the shuffle, so a heavily skewed key
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``."""
    # Spark turns this filter into a limit per group, which it applies on both sides of the shuffle.
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= limit)


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``; null counts as oldest."""
    latest_first = [F.desc_nulls_last(name) for name in version_cols]
    return top_n_per_key(df, keys, latest_first, 1, "_rank").drop("_rank")


def deduplicate(
    df: DataFrame, keys: Sequence[str], copies_column: str | None = None
) -> DataFrame:
    """Deduplicate unversioned input by key, with a result independent of input order.

    Keeps the first row by the non-key columns, each ascending with nulls last. Null keys form one
    group. If set, ``copies_column`` is added with the row count of each group.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_exprs = [expr for name in value_cols for expr in (F.isnull(name), F.col(name))]
    deduped_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*sort_exprs)).alias("_survivor"),
        F.count("*").alias("_copies"),
    )
    output_cols = [name if name in keys else f"_survivor.{name}" for name in df.columns]
    count_cols = [F.col("_copies").alias(copies_column)] if copies_column else []
    return deduped_df.select(*output_cols, *count_cols)
