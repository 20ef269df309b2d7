"""Convert spreadsheet cells to typed values; cells that cannot be converted become null.

A cell is a struct of ``text``, ``flag``, ``number`` and the number's stored ``digits``, which may
exceed double precision. Fields that do not apply to the cell's type are null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartload.functions.parsing import parse_date, parse_timestamp

# Spreadsheets store dates and timestamps as serial dates: the number of days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)
_MIN_SERIAL_DAY = (date.min - EXCEL_EPOCH).days
_END_SERIAL_DAY = (date.max - EXCEL_EPOCH).days + 1
_SECONDS_PER_DAY = 86_400


def cell_identifier(cell: Column) -> Column:
    """Return text or an integer as a string, since spreadsheets store all-digit IDs as numbers."""
    integer_value = F.when(
        cell.number == F.rint(cell.number), cell.digits.try_cast("decimal(38,0)")
    )
    return F.coalesce(cell.text, integer_value.cast("string"))


def cell_integer(cell: Column) -> Column:
    return F.when(cell.number == F.rint(cell.number), cell.number.try_cast("int"))


def cell_boolean(cell: Column) -> Column:
    """Convert a boolean cell, or a numeric 1 or 0, to a boolean."""
    return (
        F.when(cell.number == 1, True)
        .when(cell.number == 0, False)
        .otherwise(cell.flag)
    )


def cell_date(cell: Column) -> Column:
    """Convert a serial date (dropping the time of day) or yyyy-MM-dd text to a date."""
    days = _floor_if_in_range(cell.number, _MIN_SERIAL_DAY, _END_SERIAL_DAY).cast("int")
    return F.coalesce(F.date_add(F.lit(EXCEL_EPOCH), days), parse_date(cell.text))


def cell_timestamp(cell: Column) -> Column:
    """Convert a serial date (rounded to the second) or yyyy-MM-dd HH:mm:ss text to a timestamp."""
    seconds = _floor_if_in_range(
        cell.number * _SECONDS_PER_DAY + 0.5,
        _MIN_SERIAL_DAY * _SECONDS_PER_DAY,
        _END_SERIAL_DAY * _SECONDS_PER_DAY,
    )
    timestamp = F.lit(EXCEL_EPOCH).cast("timestamp_ntz") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.coalesce(timestamp, parse_timestamp(cell.text, separators=" "))


_CONVERTERS = {
    "string": cell_identifier,
    "int": cell_integer,
    "double": lambda cell: cell.number,
    "boolean": cell_boolean,
    "date": cell_date,
    "timestamp_ntz": cell_timestamp,
}


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Convert the cell's value to ``data_type``."""
    return _CONVERTERS[data_type.simpleString()](cell)


def _floor_if_in_range(number: Column, start: int, end: int) -> Column:
    return F.when((number >= start) & (number < end), F.floor(number))
