"""Exception types that callers may want to handle separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


class CartloadError(Exception):
    """Base class for cartload's job errors."""


class MissingColumnsError(CartloadError):
    """The input is missing required columns."""

    PREFIX = "Missing columns: "

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        super().__init__(f"{self.PREFIX}{self.columns}")


class NullsFoundError(CartloadError):
    """A non-nullable column has a missing value."""

    PREFIX = "Nulls found in column "

    def __init__(self, column: str):
        self.column = column
        super().__init__(f"{self.PREFIX}{column}")


class UnreadableFileError(CartloadError):
    """An input file is corrupt or in an unsupported format."""


class FileChangedError(CartloadError):
    """A file was replaced while being read. None of its data was stored; rerun the job."""

    SUFFIX = " has changed since it was listed"

    def __init__(self, location: str):
        super().__init__(f"{location}{self.SUFFIX}")


class InputRefusedError(CartloadError):
    """A job finished but rejected some of its input. ``report`` holds its normal return value."""

    def __init__(self, message: str, report: DataFrame):
        self.report = report
        super().__init__(message)


class SchemaMismatchError(CartloadError):
    """A batch has columns or types that do not match the target table's schema."""


class DuplicateKeyError(CartloadError):
    """A batch has multiple rows for the same key, which makes a merge ambiguous."""


class TooManyPartitionsError(CartloadError):
    """A batch's partition column has implausibly high cardinality, which indicates bad data."""


class TableNotFoundError(CartloadError):
    """The table, or the requested version of it, does not exist at the location."""


class WriteConflictError(CartloadError):
    """A concurrent writer modified the table during this write."""


class RunInProgressError(CartloadError):
    """Another run is still in progress on the same tables."""
