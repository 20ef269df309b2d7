"""Parse RFC 4180 CSV text into arrays of records and fields.

Spark's CSV reader requires one schema for all files, and exposes neither a record's position nor
its actual field count. These expressions preserve each file's column layout, record positions and
field counts, for files that come from many different producers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.values import empty_to_null

# All quantifiers are possessive, to keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"


def split_records(text: Column) -> Column:
    """Split CSV text with LF or CRLF line endings into records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    plain_fields = F.split(record, ",", -1)
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def parse_header(header: Column) -> Column:
    """Return the column names in a header record, or an empty array for an empty file."""
    return F.when(header != "", split_fields(header)).otherwise(
        F.array().cast("array<string>")
    )


def field_value(fields: Column | str, index: Column | str) -> Column:
    """Return the field at a 0-based index, or null if it is empty or out of range."""
    return empty_to_null(F.get(fields, index))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
