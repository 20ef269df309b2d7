"""Validate a table's deliveries, rejecting invalid ones without blocking the rest."""

import hashlib
import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.errors import (
    MissingColumnsError,
    NullsFoundError,
    TooManyPartitionsError,
    UnreadableFileError,
)
from cartload.jobs.upsert import MAX_PARTITIONS
from cartload.operators.cleaning import (
    cast_to_schema,
    has_cast_failure,
    non_string_columns,
)
from cartload.operators.dedup import keep_latest
from cartload.operators.origin import delivery_origin
from cartload.operators.screening import MISSING_COLUMNS, NULL_KEY
from cartload.runtime.frames import literal_frame
from cartload.sources.deliveries import (
    DeliveredFile,
    read_deliveries,
    require_unchanged,
)
from cartload.sources.table import Table
from cartload.specs import DELIVERY_ORDER, TableSpec

UNREADABLE = "unreadable"
NULL_VALUE = "null_value"

# Partition values that match this date pattern have bounded cardinality.
_PLAIN_DATE = r"\A(?:19|20)\d\d-(?:0\d|1[0-2])-(?:[0-2]\d|3[01])\z"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The validation result for one table's files in a delivery. ``fault`` is None if accepted."""

    delivery_id: int
    files: Sequence[DeliveredFile]
    counts: Counter
    missing_columns: list[str]
    fault: str | None
    message: str | None


class DeliveryValidation:
    """Validates a table's deliveries in a single scan of the columns being checked.

    An entire delivery is rejected for any of the following, in order of precedence: an unreadable
    file, a missing column, or a null in a non-nullable column.

    Args:
        typed: Clean the values and cast them to the table schema instead of keeping raw strings.
            A failed cast yields null and counts as ``misfit_<column>``, but passes the null check.
        gated: The non-nullable columns other than the key.

    Attributes:
        verdicts: Validation results keyed by delivery ID, in ascending order.
        file_counts: Each file's ``row_count``, ``null_rows`` and other counts, by object key.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        files: Sequence[DeliveredFile],
        typed: bool = False,
        gated: Sequence[str] = (),
    ):
        if unknown := [name for name in gated if name not in spec.columns]:
            raise MissingColumnsError(unknown)
        self.spec = spec
        self._spark, self._typed = spark, typed
        self._gated = list(dict.fromkeys([spec.key, *gated]))
        self._misfits = non_string_columns(spec.schema) if typed else []
        table_files = [file for file in files if file.table_name == spec.name]
        self.file_counts = self._count(
            [file for file in table_files if not file.problem]
        )
        by_delivery = defaultdict(list)
        for file in table_files:
            by_delivery[file.delivery_id].append(file)
        self.verdicts = {n: self._judge(n, by_delivery[n]) for n in sorted(by_delivery)}

    @property
    def accepted(self) -> list[int]:
        return [
            delivery_id
            for delivery_id, result in self.verdicts.items()
            if not result.fault
        ]

    @property
    def refused(self) -> list[ValidationResult]:
        return [result for result in self.verdicts.values() if result.fault]

    def files(self, delivery_ids: Collection[int]) -> list[DeliveredFile]:
        return [
            file
            for delivery_id in delivery_ids
            for file in self.verdicts[delivery_id].files
        ]

    def row_count(self, delivery_ids: Collection[int]) -> int:
        return sum(
            self.verdicts[n].counts["row_count"]
            for n in delivery_ids
            if n in self.verdicts
        )

    def batch(
        self,
        delivery_ids: Collection[int],
        per: Sequence[str] = (),
        added: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest row for each key in the given deliveries, overall or ``per`` group.

        The result has the table's columns, the ``added`` columns, and row lineage. Fails if the
        partition column has over ``MAX_PARTITIONS`` distinct non-date values, since each would
        create a directory.
        """
        df = self._rows(self.files(delivery_ids), added)
        if (
            sum(self.verdicts[n].counts["undated"] for n in delivery_ids)
            > MAX_PARTITIONS
        ):
            column = self.spec.partition_by
            if (
                df.where(self._is_undated()).select(column).distinct().count()
                > MAX_PARTITIONS
            ):
                raise TooManyPartitionsError(
                    f"Over {MAX_PARTITIONS} values of {column}"
                )
        # Line numbers are not unique, so break ties by object key and then by the value columns.
        order_by = [*DELIVERY_ORDER, "object_key", *self.spec.value_columns]
        latest_df = keep_latest(df, [self.spec.key, *per], order_by)
        return latest_df.select(*self.spec.columns, *added, delivery_origin(df), *per)

    def guard(self, table: Table) -> Table:
        """Wrap the table so that writes fail if an accepted file has changed since validation."""
        return table.guarded(lambda: require_unchanged(self.files(self.accepted)))

    def report(self) -> DataFrame:
        """Return one row per delivery: counts, ``missing_columns``, ``fault`` and ``message``."""
        metrics = [
            "row_count",
            "null_rows",
            *(f"misfit_{name}" for name in self._misfits),
        ]
        rows = [
            (
                delivery_id,
                *(r.counts[name] for name in metrics),
                r.missing_columns,
                r.fault,
                r.message,
            )
            for delivery_id, r in self.verdicts.items()
        ]
        counts_ddl = ", ".join(f"{name} bigint" for name in ["delivery_id", *metrics])
        errors_ddl = "missing_columns array<string>, fault string, message string"
        return literal_frame(self._spark, rows, f"{counts_ddl}, {errors_ddl}")

    def require_loadable(self) -> None:
        """Fail on any missing column, and on an unreadable file if nothing else is left to load."""
        missing = {name for result in self.refused for name in result.missing_columns}
        if missing:
            raise MissingColumnsError(
                [name for name in self.spec.columns if name in missing]
            )
        unreadable = [result for result in self.refused if result.fault == UNREADABLE]
        if unreadable and not self.row_count(self.accepted):
            raise UnreadableFileError(unreadable[0].message)

    def _rows(
        self, files: Sequence[DeliveredFile], added: Sequence[str] = ()
    ) -> DataFrame:
        df = read_deliveries(self._spark, files, [*self.spec.columns, *added])
        return cast_to_schema(df, self.spec.schema, "_failures") if self._typed else df

    def _is_undated(self) -> Column:
        if self._typed or not self.spec.partition_by:
            return F.lit(False)
        return ~F.col(self.spec.partition_by).rlike(_PLAIN_DATE)

    def _count(self, files: Sequence[DeliveredFile]) -> dict[str, Counter]:
        def is_blank(name: str) -> Column:
            cast_failed = (
                has_cast_failure(name, "_failures")
                if name in self._misfits
                else F.lit(False)
            )
            return F.isnull(name) & ~cast_failed

        conditions = {
            "row_count": F.lit(True),
            "unnumbered": F.isnull("line_no"),
            "undated": self._is_undated(),
            "null_rows": F.greatest(F.lit(False), *map(is_blank, self._gated)),
            **{f"null_{name}": is_blank(name) for name in self._gated},
            **{
                f"misfit_{name}": has_cast_failure(name, "_failures")
                for name in self._misfits
            },
        }
        counts_df = (
            self._rows(files)
            .groupBy("object_key")
            .agg(*map(F.count_if, conditions.values()))
        )
        file_counts = {
            key: Counter(dict(zip(conditions, counts)))
            for key, *counts in counts_df.collect()
        }
        return defaultdict(Counter, file_counts)

    def _judge(
        self, delivery_id: int, files: Sequence[DeliveredFile]
    ) -> ValidationResult:
        counts = sum((self.file_counts[file.upload.key] for file in files), Counter())
        headers = {file.header for file in files if not file.problem}
        missing = [
            name
            for name in self.spec.columns
            if any(name not in header for header in headers)
        ]
        null_columns = [name for name in self._gated if counts[f"null_{name}"]]
        error_code = message = None
        if read_error := next(filter(None, map(self._problem, files)), None):
            error_code, message = UNREADABLE, read_error
        elif missing:
            error_code = MISSING_COLUMNS
            message = str(MissingColumnsError(missing))
        elif null_columns:
            error_code = NULL_KEY if null_columns[0] == self.spec.key else NULL_VALUE
            message = str(NullsFoundError(null_columns[0]))
        if error_code:
            _log.warning(
                "%s: delivery %d refused: %s", self.spec.name, delivery_id, message
            )
        else:
            _log.info(
                "%s: delivery %d accepted: %s",
                self.spec.name,
                delivery_id,
                dict(counts),
            )
        return ValidationResult(
            delivery_id, files, counts, missing, error_code, message
        )

    def _problem(self, file: DeliveredFile) -> str | None:
        read_error = file.problem
        if unnumbered := self.file_counts[file.upload.key]["unnumbered"]:
            read_error = f"{unnumbered} of its records do not end in their line number"
        return read_error and f"Cannot read {file.upload.key}: {read_error}"


def fingerprint_uploads(files: Sequence[DeliveredFile]) -> str:
    """Return a hash that identifies these uploads. Re-uploading a file changes the hash."""
    return hashlib.sha256(
        repr(sorted(tuple(file.upload) for file in files)).encode()
    ).hexdigest()
