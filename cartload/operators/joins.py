"""Many-to-one joins to parent or aggregate rows that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.values import quoted
from cartload.runtime.frames import unique_column_name
from cartload.runtime.sizing import fits_broadcast, fits_one_task, input_bytes

# Fraction of rows sampled to detect hot keys. Sampling only affects which task a row
# goes to; every row is still joined.
PROBED_SHARE = 0.01
_MAX_SALTS = 1000

# With a few numeric columns, this many rows make a hash table of tens of megabytes.
NARROW_BROADCAST_ROWS = 500_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` without sending all rows of a hot key to one task.

    A dimension that passes the size check is broadcast. Otherwise fact rows with hot keys are
    salted, and only those keys' dimension rows are replicated. Adaptive query execution is not
    enough, as it cannot split a join whose input is an aggregate. Both paths give the same result.

    Args:
        on: The join keys, with the same names on both sides. A null key never matches.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        where: An additional join condition, on columns whose names are unique to one side.
        keys_like: A DataFrame with the same keys as ``facts`` that is cheaper to compute, used to
            detect hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt_col = unique_column_name("salt", facts, dimension)
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    elif not fits_one_task(facts):
        num_salts = min(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
        )
        is_hot = _hot_key_condition(
            facts if keys_like is None else keys_like, keys, 1 / (2 * num_salts)
        )
        if is_hot is not None:
            facts, dimension = _add_salt(facts, dimension, is_hot, salt_col, num_salts)
            keys.append(salt_col)
        if how == "inner" and math.isinf(input_bytes(facts)):
            # Spark would estimate expanded facts at the size of their source and broadcast them.
            dimension = dimension.hint("merge")
    aliases = {
        key: unique_column_name(f"dimension_{key}", facts, dimension) for key in keys
    }
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined_df = facts.join(dimension.withColumnsRenamed(aliases), conditions, how)
    return joined_df.drop(salt_col, *aliases.values())


def lookup_narrow(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, for wide facts that are costly to shuffle and a stored dimension of ids.

    The dimension's rows must have a small fixed width, so that its row count bounds its size.
    """
    if dimension.count() <= NARROW_BROADCAST_ROWS:
        joined_df = facts.join(
            F.broadcast(dimension), on if isinstance(on, str) else list(on), how
        )
    else:
        joined_df = lookup(facts, dimension, on, how)
    return joined_df.select(
        *map(quoted, dict.fromkeys(facts.columns + joined_df.columns))
    )


def _add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    is_hot: Column,
    salt_col: str,
    num_salts: int,
) -> tuple[DataFrame, DataFrame]:
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return facts.withColumn(salt_col, fact_salt), dimension.withColumn(
        salt_col, dimension_salt
    )


def _hot_key_condition(
    rows: DataFrame, keys: list[str], min_share: float
) -> Column | None:
    """Return a predicate for keys with at least ``min_share`` of sampled rows, or None if none."""
    # Cast to this DataFrame's key types before hashing, so that equal keys are hot on both sides.
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    counts_df = (
        rows.select(key_hash.alias("hash"))
        .sample(PROBED_SHARE, 0)
        .rollup("hash")
        .count()
    )
    # The rollup's grand total sorts first, and at most 1 / min_share keys can be hot.
    top = counts_df.orderBy(F.desc("count"), "hash").take(int(1 / min_share) + 1)
    hot_hashes = [
        row["hash"] for row in top[1:] if row["count"] >= min_share * top[0]["count"]
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
