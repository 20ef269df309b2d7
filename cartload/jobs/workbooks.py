"""Jobs for the shops that send monthly spreadsheets instead of CSV files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.jobs.load import LoadResult
from cartload.operators.dedup import keep_latest
from cartload.operators.gates import require_columns
from cartload.operators.screening import screen
from cartload.runtime.frames import union_by_name
from cartload.sources.csv_export import CsvExports
from cartload.sources.table import Table
from cartload.sources.workbooks import Workbooks
from cartload.specs import TableSpec

_ROW_ORDER = ("uploaded_at", "file_name", "sheet_no", "row_no")

_log = logging.getLogger(__name__)


def workbooks_to_csv(
    workbooks: Workbooks, spec: TableSpec, output_path: str
) -> DataFrame:
    """Union all sheets by column name, export them as CSV to ``output_path``, and read them back.

    Each row includes its source metadata. Unreadable files are logged and skipped.
    """
    unreadable_count, first_file = workbooks.unreadable.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if unreadable_count:
        _log.warning(
            "%s: %d unreadable workbooks, starting with %s",
            spec.name,
            unreadable_count,
            first_file,
        )
    df = workbooks.rows(spec.schema).select(*spec.columns, *_ROW_ORDER)
    # Deduplication orders by upload time, so keep the fractional seconds other timestamps lose.
    export_df = df.withColumn("uploaded_at", F.col("uploaded_at").cast("string"))
    exports = CsvExports(df.sparkSession, output_path)
    exports.write(export_df)
    return exports.read(df.schema)


def load_workbooks(
    workbooks: Workbooks, spec: TableSpec, output_path: str, target_path: str
) -> LoadResult:
    """Export workbooks as CSV to ``output_path``, then overwrite ``target_path`` from the export.

    A workbook containing a null key is rejected entirely. The remaining rows are deduplicated by
    key, keeping the last row of the latest upload. The validation results also list 'unreadable'
    files.
    """
    df = workbooks_to_csv(workbooks, spec, output_path)
    require_columns(CsvExports(df.sparkSession, output_path).read(), spec.columns)
    validation = screen(spec, "file_name", df)
    validation.report()
    latest_df = keep_latest(validation.without_refused(df), [spec.key], _ROW_ORDER)
    table = Table(df.sparkSession, target_path)
    table.overwrite(latest_df.select(spec.columns), spec.partition_by)
    unreadable_df = workbooks.unreadable.withColumn("fault", F.lit("unreadable"))
    return LoadResult(table, union_by_name([validation.verdicts, unreadable_df]))
