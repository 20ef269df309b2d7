"""Strict parsing of input strings into typed values; malformed values become null.

Spark's built-in casts are too lenient: they accept '2025-4' as a date and 'NaN' as an amount, and
drop time zone suffixes. Each parser therefore validates the whole string's format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Accepted formats for each type. Year 0000 is invalid.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]+([.][0-9]+)?"
INTEGER_PATTERN = "-?[0-9]{1,9}([.]0+)?"
TRUE_PATTERN = "(?i)true|t|yes|y|1"
FALSE_PATTERN = "(?i)false|f|no|n|0"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, without ignoring a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    return F.when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, separators: str = " T") -> Column:
    """Parse yyyy-MM-dd and HH:mm:ss, joined by one of ``separators``, without a time zone."""
    pattern = f"{DATE_PATTERN}[{separators}]{TIME_PATTERN}"
    return F.when(matches_fully(text, pattern), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    return F.when(matches_fully(text, AMOUNT_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer. Accepts '5.0', which DataFrame libraries write for nullable integers."""
    return F.when(
        matches_fully(text, INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def parse_boolean(text: Column) -> Column:
    return F.when(matches_fully(text, TRUE_PATTERN), True).when(
        matches_fully(text, FALSE_PATTERN), False
    )


_PARSERS = {
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
    "double": parse_amount,
    "int": parse_integer,
    "boolean": parse_boolean,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, falling back to ``try_cast`` for types with no strict parser."""
    parser = _PARSERS.get(data_type.simpleString())
    return parser(text) if parser else text.try_cast(data_type)


def represents_integer(text: Column, number: int) -> Column:
    """Check whether the text represents ``number``, e.g. '3', ' 03' or '+3.0' for 3."""
    sign = "-" if number < 0 else "[+]?"
    return matches_fully(text, f" *{sign}0*{abs(number)}([.]0*)? *")
