"""Primary key, foreign key and row count checks. Violations are reported, never raised."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.values import trim_to_null
from cartload.operators.cleaning import nullify_empty_strings
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.specs import TableSpec


def find_primary_key_violations(spec: TableSpec, raw_df: DataFrame) -> DataFrame:
    """Return null and duplicate keys with their counts of rows, distinct versions and deliveries.

    A key with one version has only exact duplicates; with more, it matters which row is kept.
    """
    by_key = nullify_empty_strings(raw_df, spec.columns).groupBy(
        F.col(spec.key).alias("key_value")
    )
    return by_key.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*spec.value_columns)).alias("versions"),
        F.count_distinct("delivery_id").alias("delivery_count"),
    ).where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def find_foreign_key_violations(
    child_df: DataFrame, parent: TableSpec, stored_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return child rows whose parent is neither stored nor in the same or an earlier delivery.

    ``arrives_in`` is the first delivery that contains the parent, or null if none does.
    """
    parent_id = trim_to_null(parent.key).alias("parent_id")
    stored_ids_df = stored_df.select(parent.key).toDF("parent_id")
    parent_ids_df = union_by_name(
        [stored_ids_df, raw_df.select(parent_id, "delivery_id")]
    )
    first_seen_df = parent_ids_df.groupBy("parent_id").agg(
        F.bool_or(F.isnull("delivery_id")).alias("is_stored"),
        F.min("delivery_id").alias("arrives_in"),
    )
    fk_df = child_df.select("delivery_id", "line_no", parent_id).dropna(
        subset="parent_id"
    )
    has_parent = F.col("is_stored") | (F.col("arrives_in") <= F.col("delivery_id"))
    orphans_df = lookup(fk_df, first_seen_df, "parent_id").where(
        ~F.coalesce(has_parent, F.lit(False))
    )
    foreign_key = F.lit(parent.key).alias("foreign_key")
    return orphans_df.select(
        "delivery_id", "line_no", foreign_key, "parent_id", "arrives_in"
    )


def get_expected_counts(export_log_df: DataFrame) -> DataFrame:
    """Return ``expected_rows`` per table and delivery, summed over the export log's pages."""
    by_delivery = export_log_df.groupBy("table_name", "delivery_id")
    return by_delivery.agg(F.sum("declared_rows").alias("expected_rows"))


def reconcile_row_counts(
    raw_dfs: Mapping[str, DataFrame], export_log_df: DataFrame
) -> DataFrame:
    """Compare each table's delivered row counts with those declared in the export log."""
    actual_df = union_by_name(
        df.groupBy(F.lit(name).alias("table_name"), "delivery_id").count()
        for name, df in raw_dfs.items()
    )
    counts_df = get_expected_counts(export_log_df).join(
        actual_df, ["table_name", "delivery_id"], "full"
    )
    actual_rows = F.coalesce("count", F.lit(0))
    difference = actual_rows - F.col("expected_rows")
    status = (
        F.when(difference == 0, "ok")
        .when(difference < 0, "short")
        .when(difference > 0, "surplus")
        .otherwise("undeclared")
    )
    metrics = {"actual_rows": actual_rows, "difference": difference, "status": status}
    return counts_df.withColumns(metrics).drop("count")


def build_validation_report(
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    minimum_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the violation count per table and check. Every check runs even if others fail.

    The checks cover the primary key, the record count (at least ``minimum_rows``, by default one),
    the not-null columns, and the foreign keys.
    """
    reports = []
    for spec in specs:
        df = tables[spec.name]
        null_counts = [
            F.count_if(F.isnull(name)).alias(name) for name in spec.expected_filled
        ]
        key_counts_df = df.groupBy(spec.key).agg(
            F.count("*").alias("count"), *null_counts
        )
        is_invalid_key = F.isnull(spec.key) | (F.col("count") > 1)
        row_count = F.coalesce(F.sum("count"), F.lit(0))
        violations = {
            "primary_key": F.sum(F.when(is_invalid_key, F.col("count"))),
            "record_count": row_count < (minimum_rows or {}).get(spec.name, 1),
            **{f"not_null:{name}": F.sum(name) for name in spec.expected_filled},
        }
        reports.append(_checks(spec, key_counts_df, violations))
        for parent in spec.parents:
            # Pre-aggregate so that the join sees one row per parent key, regardless of skew.
            fk_counts_df = df.dropna(subset=parent.key).groupBy(parent.key).count()
            orphans_df = fk_counts_df.join(tables[parent.name], parent.key, "left_anti")
            reports.append(
                _checks(spec, orphans_df, {f"foreign_key:{parent.key}": F.sum("count")})
            )
    return union_by_name(reports).withColumn("passed", F.col("violations") == 0)


def _checks(
    spec: TableSpec, df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(name).alias("check_name"),
            F.coalesce(count.cast("bigint"), F.lit(0)).alias("violations"),
        )
        for name, count in violations.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
