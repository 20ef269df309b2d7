"""Summarize a write by comparing table snapshots from before and after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.runtime.frames import union_by_name


def summarize_upsert(
    before_df: DataFrame,
    after_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    partition_by: str,
) -> DataFrame:
    """Count each partition's rows before, after and moved out by an upsert; flag it if touched."""
    destinations_df = batch_df.select(key, F.struct(partition_by).alias("_destination"))
    is_matched = F.col("_destination").isNotNull()
    before_flags_df = before_df.join(destinations_df, key, "left").select(
        partition_by,
        F.lit(True).alias("rows_before"),
        (is_matched & (F.col("_destination") != F.struct(partition_by))).alias(
            "rows_moved_out"
        ),
        is_matched.alias("touched"),
    )
    after_flags_df = after_df.select(partition_by, F.lit(True).alias("rows_after"))
    batch_flags_df = batch_df.select(partition_by, F.lit(True).alias("touched"))
    flags = ["rows_before", "rows_after", "rows_moved_out", "touched"]
    counts_df = _count_flags(
        [before_flags_df, after_flags_df, batch_flags_df], partition_by, flags
    )
    return counts_df.withColumn("touched", F.col("touched") > 0)


def summarize_overwrite(
    before_df: DataFrame, after_df: DataFrame, key: str, partition_by: str
) -> DataFrame:
    """Count each partition's rows before and after an overwrite, and rows whose key was removed."""
    after_keys_df = after_df.select(key, F.lit(True).alias("_survives"))
    before_flags_df = before_df.join(after_keys_df, key, "left").select(
        partition_by,
        F.lit(True).alias("rows_before"),
        F.isnull("_survives").alias("rows_lost"),
    )
    after_flags_df = after_df.select(partition_by, F.lit(True).alias("rows_after"))
    return _count_flags(
        [before_flags_df, after_flags_df],
        partition_by,
        ["rows_before", "rows_after", "rows_lost"],
    )


def summarize_deletion(
    before_df: DataFrame, after_df: DataFrame, partition_by: str
) -> DataFrame:
    """Count each partition's rows before and after a deletion, and the rows deleted."""
    snapshots = {"rows_before": before_df, "rows_after": after_df}
    flag_dfs = [
        df.select(partition_by, F.lit(True).alias(name))
        for name, df in snapshots.items()
    ]
    rows_deleted = (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted")
    counts_df = _count_flags(flag_dfs, partition_by, list(snapshots))
    return counts_df.select(partition_by, "rows_before", rows_deleted, "rows_after")


def summarize_rollback(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Return each prior key's current values and ``effect``: removed, reverted or unchanged."""
    previous_df = before_df.select(key, F.struct(*after_df.columns).alias("_before"))
    joined_df = previous_df.join(
        after_df.withColumn("_after", F.struct(*after_df.columns)), key, "left"
    )
    effect = (
        F.when(F.isnull("_after"), "removed")
        .when(F.col("_after") == F.col("_before"), "unchanged")
        .otherwise("reverted")
    )
    return joined_df.select(*after_df.columns, effect.alias("effect"))


def _count_flags(
    dfs: list[DataFrame], partition_by: str, flags: list[str]
) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(partition_by)
        .agg(*(F.count_if(f).alias(f) for f in flags))
    )
