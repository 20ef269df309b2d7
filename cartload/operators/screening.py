"""Bulk validation of files or workbooks, rejecting invalid ones without failing the batch."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.errors import NullsFoundError
from cartload.operators.gates import missing_columns, missing_columns_message
from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize
from cartload.specs import TableSpec

MISSING_COLUMNS = "missing_columns"
NULL_KEY = "null_key"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningResult:
    """Validation results for each input unit (a file or workbook).

    Attributes:
        unit: The column that identifies a row's input unit.
        measures: The names of the counts computed per unit, starting with ``row_count``.
        verdicts: One materialized row per unit, with its measures, its ``missing_columns``, and a
            ``fault`` and ``message`` that are null if the unit is accepted.
    """

    spec: TableSpec
    unit: str
    measures: tuple[str, ...]
    verdicts: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.where(F.col("fault").isNull())

    @property
    def refused(self) -> DataFrame:
        return self.verdicts.where(F.col("fault").isNotNull())

    def without_refused(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.refused.select(self.unit), self.unit, "left_anti")

    def report(self) -> None:
        """Log totals for the accepted units and one warning per rejection reason."""
        totals = F.struct(*(F.sum(name).alias(name) for name in self.measures)).alias(
            "totals"
        )
        summary_df = self.verdicts.groupBy("message").agg(
            F.count("*"), F.min(self.unit), totals
        )
        table = self.spec.name
        for message, unit_count, first_unit, totals in summary_df.collect():
            if message is None:
                _log.info(
                    "%s: %d accepted, with %s", table, unit_count, totals.asDict()
                )
            else:
                example = f"{self.unit} {first_unit}"
                _log.warning(
                    "%s: %d refused, such as %s: %s",
                    table,
                    unit_count,
                    example,
                    message,
                )


def screen(
    spec: TableSpec,
    unit: str,
    df: DataFrame,
    headers_df: DataFrame | None = None,
    measures: Mapping[str, Column] | None = None,
) -> ScreeningResult:
    """Reject each unit that has missing required columns or null keys, checked in that order.

    Args:
        df: The ``unit`` column and the table's columns. Scanned once.
        headers_df: ``unit`` and ``header`` for every file, including those without rows. Omit
            if all units are known to have the required columns.
        measures: Additional counts to compute per unit in the same scan.
    """
    measures = {"row_count": F.count("*"), **(measures or {})}
    stats_df = df.groupBy(unit).agg(
        F.bool_or(F.isnull(spec.key)).alias("has_null_key"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    if headers_df is None:
        units_df = stats_df.withColumn(
            "missing_columns", F.array().cast("array<string>")
        )
    else:
        missing = F.flatten(F.collect_set(missing_columns("header", spec.columns)))
        ordered_missing = F.array_intersect(F.lit(spec.columns), missing).alias(
            "missing_columns"
        )
        # A full outer join prevents a broadcast; the optimizer cannot estimate the files' size.
        units_df = (
            headers_df.groupBy(unit).agg(ordered_missing).join(stats_df, unit, "full")
        )
    has_missing_columns = F.size("missing_columns") > 0
    has_null_key = F.col("has_null_key")
    results_df = units_df.select(
        unit,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in measures),
        "missing_columns",
        F.when(has_missing_columns, MISSING_COLUMNS)
        .when(has_null_key, NULL_KEY)
        .alias("fault"),
        F.coalesce(
            missing_columns_message("missing_columns"),
            F.when(has_null_key, NullsFoundError.PREFIX + spec.key),
        ).alias("message"),
    )
    return ScreeningResult(spec, unit, tuple(measures), materialize(results_df))
