"""Head office deliveries: CSV files partitioned into folders by delivery ID.

A file's delivery ID comes from the ``delivery_id=<n>`` folder in its path and defaults to 0. Its
table comes from the file name (``orders.csv``) or a parent folder (``orders/``).

Every such file is either read or reported with its ``problem``. Only non-data files are skipped:
checksums, hidden and partial files, and incomplete or superseded exports.
As with Spark's built-in file sources, the file list is held on the driver.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import FileChangedError
from cartload.functions.object_keys import extract_delivery_id
from cartload.functions.values import empty_to_null
from cartload.runtime.folder import Folder
from cartload.runtime.frames import empty_frame, literal_frame, union_by_name
from cartload.sources.compressed import CODECS, decompress_files
from cartload.sources.csv_export import is_in_current_export, text_schema, write_csv
from cartload.sources.csv_files import read_headers, read_rows
from cartload.sources.numbered_csv import (
    LINE_NUMBER_COLUMN,
    build_delivery_listing,
    read_numbered_csv,
)
from cartload.sources.object_store import ENTRY_COLUMNS, Listing, ObjectStore
from cartload.sources.store_client import Entry
from cartload.specs import SHOP_TABLES

_CSV_SUFFIX_PATTERN = r"(?i:\.csv)\z"
_COMPRESSED_SUFFIX_PATTERN = rf"(?i:\.csv\.(?:{'|'.join(CODECS)}))\z"
_ANY_TABLE_PATTERN = "|".join(spec.name for spec in SHOP_TABLES)
_TABLE_NAME_PATTERN = rf"(?s).*(?:^|/)({_ANY_TABLE_PATTERN})(?:/|(?i:\.csv)?\.[^./]*\z)"
# Folder markers, names that Spark hides, and the suffixes of checksums, backups and partial files.
_NON_DATA_PATH_PATTERN = (
    r"(?:^|/)[._]|\.(?:crc|md5|sha1|sha256|bak|tmp|part|_COPYING_)\z|/\z"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveredFile:
    """Metadata for one upload of a data file.

    Attributes:
        upload: The file's listing entry in the ``source`` store.
        text: Its entry in the ``plain`` store; for a compressed file, the decompressed copy.
        problem: The reason the file is unreadable, or None.
    """

    source: ObjectStore
    upload: Entry
    plain: ObjectStore
    text: Entry
    table_name: str
    delivery_id: int
    header: tuple[str, ...]
    problem: str | None


def list_deliveries(
    spark: SparkSession, location: str, target_table: str | None = None
) -> list[DeliveredFile]:
    """List the data files at ``location``, which is a folder of deliveries or a single file.

    With ``target_table``, only that table's files are returned, including those with no table name
    in their path. Finding none while other CSV files exist is then an error, so that a wrong
    folder is not mistaken for an empty delivery.
    """
    source = Folder(spark, location)
    if source.is_file():
        parent, _, name = source.uri.rpartition("/")
        listing = (
            ObjectStore(spark, f"{parent}/")
            .list(name)
            .where(F.col("object_key") == name)
        )
    else:
        listing = ObjectStore(spark, location).list()
    key = F.col("object_key")
    files = inspect_files(
        listing.where(
            ~key.rlike(_NON_DATA_PATH_PATTERN) & is_in_current_export(listing.objects)
        ),
        target_table,
    )
    if target_table and not files:
        if skipped := listing.objects.where(
            key.rlike(f"{_CSV_SUFFIX_PATTERN}|{_COMPRESSED_SUFFIX_PATTERN}")
        ).take(1):
            raise FileNotFoundError(
                f"{location} holds only unfinished files or those of tables other than "
                f"{target_table}, such as {skipped[0].object_key}"
            )
    return files


def inspect_files(
    listing: Listing, target_table: str | None = None
) -> list[DeliveredFile]:
    """Read the header of each listed file that belongs to a table, decompressing it if needed."""
    key = F.col("object_key")
    table = F.coalesce(
        empty_to_null(F.regexp_extract(key, _TABLE_NAME_PATTERN, 1)),
        F.lit(target_table),
    )
    for unmatched in listing.objects.where(table.isNull()).take(1):
        _log.warning(
            "Files that name no table stay where they are, such as %s",
            unmatched.object_key,
        )
    objects_df = listing.objects.where(
        table == target_table if target_table else table.isNotNull()
    )
    objects_df = objects_df.withColumns(
        {
            "table_name": table,
            "delivery_id": extract_delivery_id(key),
            "sent_bytes": F.col("size_bytes"),
        }
    )
    uncompressed = Listing(
        listing.store, objects_df.where(key.rlike(_CSV_SUFFIX_PATTERN))
    )
    compressed = Listing(
        listing.store, objects_df.where(key.rlike(_COMPRESSED_SUFFIX_PATTERN))
    )
    non_csv_df = objects_df.where(
        ~key.rlike(f"{_CSV_SUFFIX_PATTERN}|{_COMPRESSED_SUFFIX_PATTERN}")
    )
    inspected = [
        (listing.store, non_csv_df.withColumn("problem", F.lit("not a CSV file")))
    ]
    if not uncompressed.objects.isEmpty():
        inspected.append((listing.store, read_headers(uncompressed)))
    if not compressed.objects.isEmpty():
        decompressed = decompress_files(compressed)
        inspected.append((decompressed.store, read_headers(decompressed)))

    def to_delivered_file(store: ObjectStore, row: dict) -> DeliveredFile:
        entry = Entry(row["object_key"], row["size_bytes"], row["written_us"])
        return DeliveredFile(
            source=listing.store,
            upload=entry._replace(size=row["sent_bytes"]),
            plain=store,
            text=entry,
            table_name=row["table_name"],
            delivery_id=row["delivery_id"],
            header=tuple(row.get("header", ())),
            problem=row.get("problem"),
        )

    files = [
        to_delivered_file(store, row.asDict())
        for store, df in inspected
        for row in df.collect()
    ]
    return sorted(files, key=lambda file: file.upload)


def read_deliveries(
    spark: SparkSession, files: Iterable[DeliveredFile], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings, along with ``line_no``, ``object_key`` and ``delivery_id``.

    Head office files end each record with its ``line_no``, which is null if missing. For any other
    layout, it comes from the column of that name and falls back to the record's position.
    """
    entries_by_layout = defaultdict(list)
    for file in files:
        is_numbered = len(file.header) > 1 and file.header[-1] == LINE_NUMBER_COLUMN
        entries_by_layout[file.plain, file.header if is_numbered else None].append(
            file.text
        )
    scans = [
        (
            read_numbered_csv(store, entries, header, columns)
            if header
            else _read_with_record_numbers(store, entries, columns)
        )
        for (store, header), entries in entries_by_layout.items()
    ]
    lineage_schema = (
        StructType().add(LINE_NUMBER_COLUMN, "long").add("object_key", "string")
    )
    schema = StructType(
        [*text_schema(columns), *lineage_schema.add("delivery_id", "long")]
    )
    return union_by_name(scans or [empty_frame(spark, schema)])


def require_unchanged(files: Sequence[DeliveredFile]) -> None:
    """Fail if a file was replaced since it was listed, as what was read may be of either upload."""
    if files and (
        changed_keys := files[0].source.client.changed([file.upload for file in files])
    ):
        raise FileChangedError(f"{files[0].source.uri}/{changed_keys[0]}")


def uploads(spark: SparkSession, files: Iterable[DeliveredFile]) -> DataFrame:
    """Return the original uploads as listing rows, the format required for archiving."""
    return literal_frame(spark, (file.upload for file in files), ENTRY_COLUMNS)


def write_deliveries(df: DataFrame, location: str) -> None:
    """Write a DataFrame as CSV files partitioned by ``delivery_id``."""
    write_csv(df, location, partition_by=["delivery_id"])


def _read_with_record_numbers(
    store: ObjectStore, entries: list[Entry], columns: Sequence[str]
) -> DataFrame:
    df = read_rows(
        build_delivery_listing(store, entries), [*columns, LINE_NUMBER_COLUMN]
    )
    line_no = F.coalesce(
        F.col(LINE_NUMBER_COLUMN).try_cast("bigint"), "record_no"
    ).alias(LINE_NUMBER_COLUMN)
    return df.select(*columns, line_no, "object_key", "delivery_id")
