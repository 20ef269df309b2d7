"""Table history: point-in-time snapshots, row versions and per-delivery changes.

Everything is derived from the table's *states*: one row per key for the stored table, with a null
``delivery_id``, plus one row per key and subsequent delivery. Deliveries are deduplicated first,
so a window over one key sees at most one row per delivery, however often the key was sent.
Deliveries are not replayed; each result is computed for all of them in a single pass.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartload.functions.values import trim_to_null
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.dedup import keep_latest
from cartload.operators.joins import lookup
from cartload.operators.origin import delivery_origin
from cartload.runtime.clock import utc_literal
from cartload.runtime.frames import union_by_name
from cartload.specs import TableSpec


def delivery_states(
    spec: TableSpec, raw_df: DataFrame, with_origin: bool = False
) -> DataFrame:
    """Return the last row per key and delivery, cast to the schema. Null keys are dropped."""
    typed_df = cast_to_schema(raw_df, spec.schema).dropna(subset=spec.key)
    latest_df = keep_latest(typed_df, [spec.key, "delivery_id"], ["line_no"])
    origin_cols = [delivery_origin(raw_df)] if with_origin else []
    return latest_df.select(*spec.columns, "delivery_id", *origin_cols)


def table_states(spec: TableSpec, stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Union the stored rows with the states from each delivery."""
    return union_by_name(
        [stored_df.select(spec.columns), delivery_states(spec, raw_df)]
    )


def with_landed_at(states_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add ``landed_at`` from the delivery log, dropping unlogged deliveries as not yet landed."""
    joined_df = lookup(
        states_df, deliveries_df.select("delivery_id", "landed_at"), "delivery_id"
    )
    return joined_df.where(
        F.col("delivery_id").isNull() | F.col("landed_at").isNotNull()
    )


def as_of(
    spec: TableSpec, timed_states_df: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the snapshot at ``timestamp``, using each key's highest delivery id landed by then."""
    visible_df = timed_states_df.where(_is_visible_at(timestamp))
    return keep_latest(visible_df, [spec.key], ["delivery_id"]).select(spec.columns)


def diff_snapshots(
    spec: TableSpec, timed_states_df: DataFrame, old_ts: datetime, new_ts: datetime
) -> DataFrame:
    """Return keys inserted or updated between two timestamps, with ``old_`` and ``new_`` values."""
    sides = {"old": old_ts, "new": new_ts}
    values = F.struct(*spec.value_columns)
    version = F.struct("delivery_id")
    diff_df = timed_states_df.groupBy(spec.key).agg(
        *(
            F.max_by(values, F.when(_is_visible_at(ts), version)).alias(s)
            for s, ts in sides.items()
        )
    )
    return diff_df.where(
        F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    ).select(
        spec.key,
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        *(
            F.col(s)[name].alias(f"{s}_{name}")
            for name in spec.value_columns
            for s in sides
        ),
    )


def versions(spec: TableSpec, states_df: DataFrame) -> DataFrame:
    """Return each key's SCD Type 2 versions, with the deliveries that opened and closed them.

    A state identical to the previous one does not create a new version.
    """
    window = _key_history_window(spec)
    values = F.struct(*spec.value_columns)
    flagged_df = states_df.withColumn(
        "_repeat", values.eqNullSafe(F.lag(values).over(window))
    )
    return flagged_df.where(~F.col("_repeat")).select(
        spec.key,
        F.row_number().over(window).alias("version_no"),
        *spec.value_columns,
        F.col("delivery_id").alias("from_delivery"),
        F.lead("delivery_id").over(window).alias("to_delivery"),
    )


def join_as_of(
    facts_df: DataFrame,
    timestamp_col: str,
    spec: TableSpec,
    timed_states_df: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to its parent row in ``spec``'s table as of the time in ``timestamp_col``.

    ``origin`` is the source of the values: 'delivery', 'stored' or 'none'. A null timestamp matches
    only the stored row. States are first converted to non-overlapping validity periods, so each
    fact matches at most once and needs no ranking afterwards. See ``lookup`` for ``keys_like``.
    """
    following_window = _key_history_window(spec).rowsBetween(
        1, Window.unboundedFollowing
    )
    periods_df = timed_states_df.select(
        *spec.columns,
        F.when(F.col("delivery_id").isNull(), "stored")
        .otherwise("delivery")
        .alias("origin"),
        F.col("landed_at").alias("_from"),
        F.min("landed_at").over(following_window).alias("_until"),
    )
    started = F.col("_from").isNull() | (F.col("_from") <= F.col(timestamp_col))
    ended = F.coalesce(F.col("_until") <= F.col(timestamp_col), F.lit(False))
    joined_df = lookup(
        facts_df, periods_df, spec.key, where=started & ~ended, keys_like=keys_like
    )
    return joined_df.drop("_from", "_until").fillna({"origin": "none"})


def audit_merge(spec: TableSpec, stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compute merge metrics per delivery, with deliveries applied in ascending order.

    Every source row counts as one of: null key, duplicate (superseded by a later line), inserted,
    updated or unchanged. ``moved`` counts the updates that change partition.
    """
    previous = F.lag(F.struct(*spec.value_columns)).over(_key_history_window(spec))
    changes_df = table_states(spec, stored_df, raw_df).withColumn("_before", previous)
    is_insert = F.col("_before").isNull()
    is_unchanged = F.col("_before").eqNullSafe(F.struct(*spec.value_columns))
    is_same_partition = F.col("_before")[spec.partition_by].eqNullSafe(
        F.col(spec.partition_by)
    )
    metrics_df = changes_df.groupBy("delivery_id").agg(
        F.count_if(is_insert).alias("inserted"),
        F.count_if(~is_insert & ~is_unchanged).alias("updated"),
        F.count_if(is_unchanged).alias("unchanged"),
        F.count_if(~is_insert & ~is_same_partition).alias("moved"),
    )
    raw_counts_df = raw_df.groupBy("delivery_id").agg(
        F.count("*").alias("source_rows"),
        F.count_if(trim_to_null(spec.key).isNull()).alias("null_key_rows"),
    )
    # Only one row per delivery remains. The stored table appears as the inserts of a null delivery,
    # which seeds the running row count.
    audit_df = metrics_df.join(raw_counts_df, "delivery_id", "full").fillna(
        0, metrics_df.columns[1:]
    )
    audit_df = audit_df.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("delivery_id"))
    )
    merged_rows = F.col("inserted") + F.col("updated") + F.col("unchanged")
    return audit_df.where(F.col("delivery_id").isNotNull()).select(
        *raw_counts_df.columns,
        (F.col("source_rows") - F.col("null_key_rows") - merged_rows).alias(
            "duplicate_rows"
        ),
        *metrics_df.columns[1:],
        "table_rows",
    )


def summarize_arrival_delays(spec: TableSpec, timed_states_df: DataFrame) -> DataFrame:
    """Count new and known keys per delivery and ``days_late`` (landing minus partition date)."""
    is_new = F.row_number().over(_key_history_window(spec)) == 1
    landed_df = timed_states_df.withColumn("_new", is_new).where(
        F.col("delivery_id").isNotNull()
    )
    days_late = F.datediff(F.col("landed_at").cast("date"), spec.partition_by)
    return landed_df.groupBy("delivery_id", days_late.alias("days_late")).agg(
        F.count_if("_new").alias(f"new_{spec.name}"),
        F.count_if(~F.col("_new")).alias(f"known_{spec.name}"),
    )


def _key_history_window(spec: TableSpec) -> WindowSpec:
    return Window.partitionBy(spec.key).orderBy(F.asc_nulls_first("delivery_id"))


def _is_visible_at(timestamp: datetime) -> Column:
    return F.col("landed_at").isNull() | (F.col("landed_at") <= utc_literal(timestamp))
