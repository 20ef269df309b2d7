"""SQL MERGE implemented with joins. Keys compare with '=', so a key with a null never matches.

Every ``source_df`` must have at most one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.values import all_not_null
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.sizing import fits_broadcast


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    unique_target: bool = True,
) -> DataFrame:
    """Upsert: update all columns of matched rows, insert unmatched source rows, keep the rest.

    Pass ``unique_target=False`` if the target may contain duplicate keys; every matching row is
    then updated, at the cost of an extra join.
    """
    if unique_target:
        return union_by_name(
            [
                target_df.join(source_df, list(keys), "left_anti").select(
                    target_df.columns
                ),
                source_df,
            ]
        )
    keyed_df = source_df.where(all_not_null(keys))
    replacements_df = keyed_df.select(*keys, F.struct("*").alias("_replacement"))
    aligned_df = union_by_name([target_df, source_df.limit(0)])
    merged_row = F.coalesce("_replacement", F.struct(*source_df.columns)).alias("row")
    updated_df = (
        lookup(aligned_df, replacements_df, keys).select(merged_row).select("row.*")
    )
    inserted_df = keyed_df.join(
        target_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return union_by_name(
        [updated_df, inserted_df, source_df.where(~all_not_null(keys))]
    )


def find_new_or_changed_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return source rows with no identical target row, using null-safe equality."""
    aliases = {name: f"_target_{name}" for name in source_df.columns}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    existing_df = target_df.select(*aliases).withColumnsRenamed(aliases)
    if fits_broadcast(source_df):
        # Prefilter the target with a broadcast semi join on the small batch to avoid shuffling it.
        existing_df = existing_df.join(F.broadcast(source_df), conditions, "left_semi")
    return source_df.join(existing_df, conditions, "left_anti")


def apply_patches(
    target_df: DataFrame,
    patches_df: DataFrame,
    key: str,
    columns: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Apply partial updates to ``columns`` and return the full row for each patched key.

    A patch sets exactly the columns named in its ``header`` array, even to null. Each column takes
    its value from the latest patch that sets it, or else keeps the target's value. All patches are
    combined in one aggregation, which is equivalent to applying them sequentially.
    """
    latest = [
        F.max_by(
            F.struct(name),
            F.when(F.array_contains("header", name), F.struct(*version_cols)),
        )
        for name in columns
    ]
    updates_df = patches_df.groupBy(key).agg(
        *(v.alias(f"_set_{c}") for c, v in zip(columns, latest))
    )
    patched_cols = []
    for name in columns:
        patch = F.col(f"_set_{name}")
        current = F.col(name) if name in target_df.columns else None
        patched_cols.append(
            F.when(patch.isNotNull(), patch[name]).otherwise(current).alias(name)
        )
    unpatched_cols = [name for name in target_df.columns if name not in columns]
    return updates_df.join(target_df, key, "left").select(
        *unpatched_cols, *patched_cols
    )
