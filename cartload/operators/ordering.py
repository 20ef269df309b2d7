"""Row numbering and lag that scale to groups of any size.

A window sends a whole group to one task. Here the rows are range-partitioned evenly, regardless of
group boundaries. Windows run within each partition, and one summary row per partition carries the
ordering across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.dedup import top_n_per_key
from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize


def with_previous(
    rows: DataFrame, group: str, order: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct with the previous row's ``order`` columns, or null for a group's first row.

    ``order`` must have no ties within a group.
    """
    partitioned_df = _range_partition(rows, [group, *order])
    sort_key = F.struct(F.col(group).alias("group"), F.struct(*order).alias("order"))
    bounds_df = partitioned_df.groupBy("_slice").agg(F.max(sort_key).alias("end"))
    prev_bounds_df = bounds_df.select(
        "_slice", F.lag("end").over(Window.orderBy("_slice")).alias("_carried")
    )
    local_lag = F.lag(F.struct(*order)).over(
        Window.partitionBy(group, "_slice").orderBy(*order)
    )
    boundary_lag = F.when(
        F.col("_carried.group").eqNullSafe(F.col(group)), F.col("_carried.order")
    )
    # One row per shuffle partition is small enough to broadcast.
    joined_df = partitioned_df.join(F.broadcast(prev_bounds_df), "_slice")
    return joined_df.select(
        *rows.columns, F.coalesce(local_lag, boundary_lag).alias(name)
    )


def with_rank(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``."""
    partitioned_df = _range_partition(rows, order)
    counts_df = partitioned_df.groupBy("_slice").count()
    offset = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets_df = counts_df.select("_slice", offset.alias("_offset"))
    local_rank = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    # One row per shuffle partition is small enough to broadcast.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.select(*rows.columns, (F.col("_offset") + local_rank).alias(name))


def with_stored_position(
    df: DataFrame,
    partition: Column | str,
    sort_by: str = "_file",
    name: str = "position",
) -> DataFrame:
    """Replace ``_file`` and ``_index`` with each row's 1-based position in its partition's files.

    Files are ordered by their first ``sort_by`` value. The position reflects the physical row
    order, without sorting any rows, so it shows whether a sorted write preserved its order.
    """
    # Keep strings in the grouping keys while counting, as aggregating them makes Spark sort all rows.
    first_value = F.when(F.col("_index") == 0, F.col(sort_by))
    keys_df = df.select("_file", partition, first_value).toDF(
        "_file", "partition", "first"
    )
    counts_df = keys_df.groupBy(keys_df.columns).count()
    files_df = counts_df.groupBy("_file").agg(
        F.first("partition").alias("partition"),
        F.max("first").alias("first"),
        F.sum("count").alias("rows"),
    )
    running_total = F.sum("rows").over(
        Window.partitionBy("partition").orderBy("first", "_file")
    )
    offsets_df = files_df.select(
        "_file", (running_total - F.col("rows")).alias("_offset")
    )
    joined_df = lookup(df, materialize(offsets_df), "_file", "inner")
    position = F.col("_offset") + F.col("_index") + 1
    return joined_df.withColumn(name, position).drop("_file", "_index", "_offset")


def last_n_per_group(
    rows: DataFrame, group: str, order: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows per group, with their 0-based ``position`` in the group."""
    tail_df = top_n_per_key(
        rows, [group], [F.desc(name) for name in order], limit, "_from_end"
    )
    counts_df = rows.groupBy(group).agg(F.count("*").alias("_rows"))
    position = (F.col("_rows") - F.col("_from_end")).alias("position")
    return tail_df.join(counts_df, group).select(*rows.columns, position)


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Materialize, because range boundaries are sampled and would change on recomputation.
    return materialize(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
