"""Write RFC 4180 CSV with headers, and read the exports back with Spark's built-in reader."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cartload.functions.values import quoted
from cartload.runtime.folder import Folder

# By default Spark escapes with backslashes, trims whitespace on write and quotes empty strings.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If unset, charToEscapeQuoteEscaping is NUL, which the parser then strips from quoted values.
PARSER_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"'}
# Limit the file size, because most readers cannot split a file that may have quoted line breaks.
_RECORDS_PER_FILE = 1_000_000
_COMPLETE_MARKER = "_COMPLETE"
_EXPORT_FOLDER_PATTERN = r"(?s)\A(.*/)?export-[0-9]{8}/"


def write_csv(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    lossless: bool = False,
    header: bool = True,
) -> None:
    """Write a DataFrame as CSV to a new folder, in the formats that the load jobs expect.

    Nulls and empty strings both become empty fields, and timestamps are truncated to seconds.
    With ``lossless``, empty strings are quoted and fractional seconds are preserved.
    """
    (
        df.select([_format_csv_column(field) for field in df.schema])
        .write.partitionBy(*partition_by)
        .options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE)
        .option("emptyValue", '""' if lossless else "")
        .option(
            "timestampNTZFormat",
            "yyyy-MM-dd HH:mm:ss" + (".SSSSSS" if lossless else ""),
        )
        # Unquoted, a record with a single empty field would be a blank line, which readers skip.
        .option("quoteAll", len(df.columns) - len(partition_by) == 1)
        .csv(location, header=header)
    )


def read_csv(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder written by ``write_csv``, by default as string columns named by the header.

    Fails on a mismatched header or malformed value, which Spark would otherwise misalign or null.
    """
    reader = spark.read.options(**PARSER_OPTIONS)
    reader = reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
    if schema is not None and len(schema) > 1:
        # Spark distinguishes a quoted empty string from null only if nullValue is non-empty.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(location, schema)


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


class CsvExports:
    """Versioned CSV exports, stored as one numbered folder per export.

    The latest complete export is the current one. Earlier versions are retained for active
    readers, and a failed export never replaces an existing one.
    """

    _PREFIX = "export-"

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(self, df: DataFrame, lossless: bool = False) -> str:
        """Write the next export and return its folder URI."""
        versions = (int(name.removeprefix(self._PREFIX)) for name in self._names())
        name = f"{self._PREFIX}{max(versions, default=0) + 1:08d}"
        write_csv(df, f"{self._folder.uri}/{name}", lossless=lossless)
        self._folder.write(f"{name}/{_COMPLETE_MARKER}")
        return f"{self._folder.uri}/{name}"

    def current(self) -> str:
        """Return the folder URI of the latest complete export."""
        for name in reversed(self._names()):
            if self._folder.has(f"{name}/{_COMPLETE_MARKER}"):
                return f"{self._folder.uri}/{name}"
        raise FileNotFoundError(f"No complete export under {self._folder.uri}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current export, by default as string columns."""
        return read_csv(self._spark, self.current(), schema)

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(self._PREFIX)]


def is_in_current_export(objects_df: DataFrame) -> Column:
    """Return whether an object is outside any export or in its location's latest complete one."""
    export, location = (
        F.regexp_extract("object_key", _EXPORT_FOLDER_PATTERN, group)
        for group in (0, 1)
    )
    markers_df = objects_df.where(
        F.col("object_key") == F.concat(export, F.lit(_COMPLETE_MARKER))
    )
    latest_by_location = dict(sorted(markers_df.select(location, export).collect()))
    return export.isin("", *latest_by_location.values())


def _format_csv_column(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if field.dataType == BooleanType():
        return F.when(value, "True").when(~value, "False").alias(field.name)
    return value
