"""Read all sheets of multiple workbooks as one table.

Workbooks are distributed across executors, and large ones are split by sheet. A single sheet is
one unsplittable compressed stream, which the file format limits to about a million rows.
"""

from collections.abc import Iterator
from functools import partial
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.cells import cast_cell
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize
from cartload.runtime.tasks import expand_rows
from cartload.sources import xlsx
from cartload.sources.object_store import Listing
from cartload.sources.store_client import StoreClient

SPLIT_BYTES = 4 * 2**20

_HEADER_ROW = 1
# Sentinel sheet number used to report an unreadable file.
_UNREADABLE_MARKER = 0
_ROW_COLUMNS = """
    sheet_no int, sheet_name string, row_no int, header array<string>,
    cells map<string, struct<text string, flag boolean, number double, digits string>>
"""


class Workbooks:
    """The listed ``.xlsx`` files, parsed once. Row 1 of each sheet is its header.

    A file with any corruption is reported as unreadable and contributes no rows.
    """

    def __init__(self, files: Listing, piece_bytes: int = SPLIT_BYTES):
        parsed_df = expand_rows(
            files.pieces(piece_bytes).rows,
            partial(_read_sheets, files.store.client),
            ["object_key", "size_bytes", "piece", "pieces"],
            _ROW_COLUMNS,
        )
        renames = {"object_key": "file_name", "modified_at": "uploaded_at"}
        parsed_df = materialize(
            parsed_df.withColumnsRenamed(renames).drop("size_bytes", "piece", "pieces")
        )
        corrupt_df = parsed_df.where(F.col("sheet_no") == _UNREADABLE_MARKER)
        self.unreadable = materialize(corrupt_df.select("file_name").distinct())
        self._rows = lookup(parsed_df, self.unreadable, "file_name", "left_anti")

    def rows(self, schema: StructType) -> DataFrame:
        """Return all non-empty data rows, with source metadata and the columns of ``schema``.

        Columns are matched by exact name. Missing columns and cells of another type are null.
        """
        # Extract the cells up front, or Spark would repeat the map lookup for every use of a cell.
        selected_cells = F.transform(
            F.lit(schema.names), lambda name: F.col("cells")[name]
        )
        cells_df = self._rows.where(F.col("row_no") != _HEADER_ROW).withColumn(
            "cells", selected_cells
        )
        typed_columns = [
            cast_cell(F.col("cells")[index], column.dataType).alias(column.name)
            for index, column in enumerate(schema)
        ]
        return cells_df.select(
            "file_name",
            "uploaded_at",
            "sheet_no",
            "sheet_name",
            "row_no",
            *typed_columns,
        )

    def inventory(self) -> DataFrame:
        """List each sheet with its header and data row count, plus each unreadable file."""
        sheets_df = self._rows.groupBy("file_name", "sheet_no", "sheet_name").agg(
            F.max(F.array_join("header", ",")).alias("header"),
            F.count("cells").alias("data_rows"),
        )
        unreadable_columns = {
            "sheet_no": F.lit(_UNREADABLE_MARKER),
            "readable": F.lit(False),
        }
        inventory_df = union_by_name(
            [
                sheets_df.withColumn("readable", F.lit(True)),
                self.unreadable.withColumns(unreadable_columns),
            ]
        )
        return inventory_df.select(
            "file_name", "sheet_no", "readable", "sheet_name", "header", "data_rows"
        )


def _read_sheets(
    client: StoreClient, key: str, size: int, piece: int, pieces: int
) -> Iterator[tuple]:
    """Yield the rows of the sheets assigned to this split."""
    with client.open(key, size) as file:
        try:
            workbook = xlsx.Workbook(ZipFile(file))
            for sheet_no, (name, part) in list(enumerate(workbook.sheets, 1))[
                piece::pieces
            ]:
                for row in _read_sheet_rows(workbook, part):
                    yield sheet_no, name, *row
        except xlsx.CORRUPT_WORKBOOK_ERRORS:
            yield _UNREADABLE_MARKER, None, None, None, None


def _read_sheet_rows(workbook: xlsx.Workbook, part: str) -> Iterator[tuple]:
    """Yield a sheet's rows with cells keyed by column name, then its header, even if empty."""
    header: dict[int, str] = {}
    column_indexes: dict[str, int] = {}
    for row_no, cells in workbook.rows(part):
        if row_no == _HEADER_ROW:
            header = {
                index: cells[index].text for index in sorted(cells) if cells[index].text
            }
            column_indexes = {name: index for index, name in reversed(header.items())}
        else:
            yield row_no, None, [
                (name, cells[index])
                for name, index in column_indexes.items()
                if index in cells
            ]
    yield _HEADER_ROW, list(header.values()), None
