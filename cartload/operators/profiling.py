"""Data profiling for deliveries: null counts, cardinality, hot keys and row lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartload.functions.parsing import represents_integer
from cartload.functions.sketches import distinct_estimate, distinct_sketch
from cartload.functions.values import empty_to_null, is_missing
from cartload.operators.dedup import top_n_per_key
from cartload.runtime.frames import literal_frame, union_by_name
from cartload.runtime.scratch import materialize

# At this size, a frequent-items sketch has a count error below 0.05% of the number of input values.
_TRACKED_VALUES = 6000
_SKETCH_MERGE_TASKS = 1000


def find_null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or empty."""
    return rows.where(is_missing(column))


def lookup_numeric_id(rows: DataFrame, column: str, number: int) -> DataFrame:
    """Return rows whose string id represents ``number``; ``exact_match`` flags the canonical form.

    Non-numeric ids do not match, whereas a direct numeric comparison would raise an error.
    """
    matched_df = rows.where(represents_integer(F.col(column), number))
    return matched_df.withColumn("exact_match", F.col(column) == str(number))


def null_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and missing values for each column in a single scan."""
    return _aggregate_per_column(
        rows.groupBy(),
        columns,
        lambda name: [
            F.count("*").alias("row_count"),
            F.count_if(is_missing(name)).alias("null_count"),
        ],
    )


def distinct_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's value count and approximate distinct count in a single scan."""
    sketches_df = _build_sketches(
        _values(rows, columns), distinct_sketch, F.hll_union_agg
    )
    estimates_df = sketches_df.withColumn(
        "distinct_estimate", distinct_estimate(F.col("sketch"))
    )
    names_df = literal_frame(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(estimates_df.drop("sketch"), "column_name", "left").fillna(0)


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most frequent values of each column, with estimated row counts.

    A single scan builds a fixed-size sketch per column without shuffling the values. If a column
    has no frequent values, its sketch may return too few items; it then falls back to exact counts.
    """
    values_df = _values(rows, columns)
    sketch_size = F.lit(_TRACKED_VALUES)
    sketches_df = _build_sketches(
        values_df,
        lambda value: F.call_function("approx_top_k_accumulate", value, sketch_size),
        lambda sketch: F.call_function("approx_top_k_combine", sketch, sketch_size),
    )
    # Request one extra item because the sketch counts null like any other value.
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(limit + 1))
    non_null_top_k = F.filter(top_k, lambda entry: entry["item"].isNotNull())
    top_k_df = materialize(sketches_df.withColumn("top", non_null_top_k).drop("sketch"))
    fallback_cols = [
        row.column_name
        for row in top_k_df.collect()
        if len(row.top) < limit and sum(n for _, n in row.top) != row.value_count
    ]
    count_dfs = [
        top_k_df.where(~F.col("column_name").isin(fallback_cols)).select(
            "column_name", F.inline("top")
        )
    ]
    for name in fallback_cols:
        exact_counts_df = (
            values_df.dropna(subset=name).groupBy(F.col(name).alias("item")).count()
        )
        count_dfs.append(exact_counts_df.withColumn("column_name", F.lit(name)))
    ranked_df = top_n_per_key(
        union_by_name(count_dfs),
        ["column_name"],
        [F.desc("count"), "item"],
        limit,
        "hot_rank",
    )
    return ranked_df.join(top_k_df, "column_name").select(
        "column_name",
        "hot_rank",
        F.col("item").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        "value_count",
    )


def _values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns as strings, converting empty values to null."""
    return rows.select(
        [empty_to_null(F.col(name).cast("string")).alias(name) for name in columns]
    )


def _build_sketches(
    values_df: DataFrame,
    build: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Compute each column's ``value_count`` and ``sketch``. Empty input produces no rows.

    Partial sketches are merged in two stages because a large scan produces too many for one task.
    """
    partial_df = _aggregate_per_column(
        values_df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS),
        values_df.columns,
        lambda name: [
            F.count(name).alias("value_count"),
            build(F.col(name)).alias("sketch"),
        ],
    )
    return partial_df.groupBy("column_name").agg(
        F.sum("value_count").alias("value_count"),
        merge(F.col("sketch")).alias("sketch"),
    )


def _aggregate_per_column(
    grouped: GroupedData,
    columns: Sequence[str],
    build_aggs: Callable[[str], list[Column]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    results = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(name))
        for name in columns
    ]
    return grouped.agg(F.array(*results).alias("results")).select(F.inline("results"))
