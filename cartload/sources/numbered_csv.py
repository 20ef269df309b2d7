"""Read CSV files whose records end with a line number, using Spark's built-in CSV parser.

The line number gives the record order, so no counting pass is needed. Because it is the last
field, neither LF nor CRLF line endings can leak into a value, and a truncated record or an
unclosed quote can be detected by the missing number.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.csv_text import field_value, split_records
from cartload.functions.object_keys import extract_delivery_id
from cartload.runtime.frames import literal_frame, union_by_name
from cartload.sources import csv_blocks
from cartload.sources.csv_export import PARSER_OPTIONS, text_schema
from cartload.sources.object_store import ENTRY_COLUMNS, Listing, ObjectStore
from cartload.sources.store_client import Entry

LINE_NUMBER_COLUMN = "line_no"
# Spark reads a multiLine CSV file in a single task. Files above this size are split into records
# first, and records containing quotes are then passed to the same parser individually.
ONE_TASK_FILE_BYTES = 256 * 2**20
# Splitting costs more per byte, but pays off for a smaller file that exceeds this multiple of the
# average bytes read per core.
_SPLIT_THRESHOLD_FACTOR = 3

_HEADERLESS_PARSER_OPTIONS = {**PARSER_OPTIONS, "header": False}
# Keys that Spark opens and reports verbatim, and does not treat as compressed.
_SIMPLE_KEY_PATTERN = re.compile(
    r"(?:[A-Za-z0-9][A-Za-z0-9=_.-]*/)*[A-Za-z0-9][A-Za-z0-9=_.-]*\.csv"
)
_DELIVERY_PATH_PATTERN = re.compile(r"((?:[^=]*/)?)delivery_id=-?[0-9]{1,18}/([^=]*)")
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
# Values the parser returns for an empty line that ends in CRLF or follows a byte order mark.
_EMPTY_LINES = ("\r", "\ufeff", "\ufeff\r")


def read_numbered_csv(
    store: ObjectStore,
    files: Sequence[Entry],
    header: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns``, ``line_no``, ``object_key`` and ``delivery_id`` from same-header files."""
    fields = text_schema([f"field_{i}" for i in range(len(header))])
    bytes_per_core = (
        sum(file.size for file in files) / store.spark.sparkContext.defaultParallelism
    )
    split_threshold = max(
        _SPLIT_THRESHOLD_FACTOR * bytes_per_core, 2 * csv_blocks.BLOCK_BYTES
    )
    keys_by_path = defaultdict(list)
    files_to_split = []
    for file in files:
        if file.size <= min(
            split_threshold, ONE_TASK_FILE_BYTES
        ) and _SIMPLE_KEY_PATTERN.fullmatch(file.key):
            folder = file.key[: file.key.rfind("/") + 1]
            match = _DELIVERY_PATH_PATTERN.fullmatch(folder)
            keys_by_path[match.groups() if match else (folder, None)].append(file.key)
        else:
            files_to_split.append(file)
    scans = [
        _read_whole_files(store, keys, fields, *parts)
        for parts, keys in keys_by_path.items()
    ]
    if files_to_split:
        scans.append(_read_split_files(store, files_to_split, fields))

    first_field = F.col(fields.names[0])
    last_field = F.col(fields.names[-1])
    is_header = last_field.isin(LINE_NUMBER_COLUMN, f"{LINE_NUMBER_COLUMN}\r")
    is_record = ~F.coalesce(is_header, first_field.isin(*_EMPTY_LINES), F.lit(False))
    field_by_name = {
        name: F.col(field) for name, field in reversed(list(zip(header, fields.names)))
    }
    values = [
        field_by_name.get(name, F.lit(None).cast("string")).alias(name)
        for name in columns
    ]
    line_no = last_field.try_cast("bigint").alias(LINE_NUMBER_COLUMN)
    return (
        union_by_name(scans)
        .where(is_record)
        .select(*values, line_no, "object_key", "delivery_id")
    )


def build_delivery_listing(store: ObjectStore, files: Sequence[Entry]) -> Listing:
    objects_df = literal_frame(store.spark, files, ENTRY_COLUMNS)
    return Listing(
        store, objects_df.withColumn("delivery_id", extract_delivery_id("object_key"))
    )


def _read_whole_files(
    store: ObjectStore,
    keys: list[str],
    fields: StructType,
    prefix: str,
    subpath: str | None,
) -> DataFrame:
    """One scan of files in the folder ``above``, or in ``<above>delivery_id=<n>/<below>``."""
    escaped_root = _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", store.uri)
    paths = [f"{escaped_root}/{key}" for key in keys]
    file_name = F.col("_metadata.file_name")
    reader = store.spark.read.options(**_HEADERLESS_PARSER_OPTIONS, multiLine=True)
    if subpath is None:
        folder = F.lit(prefix)
        lineage_columns = {
            "object_key": F.concat(folder, file_name),
            "delivery_id": extract_delivery_id(folder),
        }
        return reader.csv(paths, fields).withColumns(lineage_columns)
    # Read delivery_id as a partition column to avoid parsing it from the path for every row.
    reader = reader.option("basePath", f"{store.uri}/{prefix}")
    df = reader.csv(paths, text_schema([*fields.names, "delivery_id"]))
    key = F.concat(
        F.lit(f"{prefix}delivery_id="), "delivery_id", F.lit(f"/{subpath}"), file_name
    )
    return df.withColumns(
        {"object_key": key, "delivery_id": F.col("delivery_id").cast("bigint")}
    )


def _read_split_files(
    store: ObjectStore, files: list[Entry], fields: StructType
) -> DataFrame:
    blocks_df = csv_blocks.read_blocks(
        build_delivery_listing(store, files), csv_blocks.BLOCK_BYTES
    )
    records_df = blocks_df.withColumn(
        "record", F.explode(split_records(F.col("text").cast("string")))
    )
    options = {
        name: value
        for name, value in _HEADERLESS_PARSER_OPTIONS.items()
        if name != "lineSep"
    }
    # from_csv treats U+FFFF as a line separator, so replace it with a placeholder while parsing.
    line_sep = F.lit("\uffff")
    placeholder = F.lit(f"<{uuid.uuid4().hex}>")
    parsed_record = F.from_csv(
        F.replace("record", line_sep, placeholder), fields.toDDL(), options
    )
    # Records without quotes can be split on commas, which is much cheaper than invoking the parser.
    has_quotes = F.col("record").contains('"')
    parse_result = F.struct(
        F.when(has_quotes, parsed_record).alias("parsed"),
        F.when(~has_quotes, F.split("record", ",")).alias("plain"),
    )
    # Use a generator so that a filter on the fields does not parse each record a second time.
    parsed_df = records_df.select(
        F.inline(F.array(parse_result)), "object_key", "delivery_id"
    )
    values = {
        name: F.coalesce(
            field_value("plain", i), F.replace(f"parsed.{name}", placeholder, line_sep)
        )
        for i, name in enumerate(fields.names)
    }
    return parsed_df.withColumns(values).drop("parsed", "plain")
