"""Command-line interface: run with ``python -m cartload <job> ...`` or spark-submit."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartload.errors import CartloadError, InputRefusedError
from cartload.jobs.archive import archive_files
from cartload.jobs.compaction import ROWS_PER_FILE, compact
from cartload.jobs.drops import load_with_ledger, refresh_landing_zone, raise_if_refused
from cartload.jobs.fixed_names import FixedNameRefresh
from cartload.jobs.gated import validate_and_upsert
from cartload.jobs.intake import Zones
from cartload.jobs.landing import load_new_uploads, rebuild_from_archive
from cartload.jobs.load import LoadResult, full_load, incremental_load
from cartload.jobs.refresh import refresh
from cartload.jobs.reports import register_tables, run_query, validate_tables
from cartload.jobs.retention import delete_inactive_users
from cartload.jobs.rollback import withdraw_delivery
from cartload.jobs.run_log import refresh_each_delivery
from cartload.jobs.workbooks import load_workbooks, workbooks_to_csv
from cartload.operators.effects import summarize_rollback
from cartload.operators.landing import readiness
from cartload.plans.index import get_named_queries
from cartload.runtime.scratch import discard_scratch
from cartload.session import build_session
from cartload.sources.catalog import Database
from cartload.sources.dataset import SCHEMAS, delivered_schema
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from cartload.sources.workbooks import Workbooks
from cartload.specs import SHOP_TABLES
from cartload.streaming import drain, follow
from cartload.streaming.files import FileIngest
from cartload.streaming.ingest import upsert_rows
from cartload.streaming.notices import refresh_on_notifications

# Exit codes, in addition to 0 for success and argparse's 2 for usage errors.
FAILED, REFUSED_SOME = 1, 3

_SPECS = {spec.name: spec for spec in SHOP_TABLES}

_ARGUMENTS = {
    "table": {"choices": _SPECS, "help": "which of the shop's tables"},
    "source": {
        "help": "a CSV file, or a folder with one delivery_id=<n> folder per delivery"
    },
    "target": {"help": "the location of the stored table"},
    "store": {"help": "the folder that holds the landed files"},
    "raw": {"help": "the folder that deliveries arrive in"},
    "tables": {"help": "the folder with one stored table per name"},
    "results": {"help": "the folder that results are kept in"},
    "archive": {"help": "the folder that handled files are moved to"},
    "checkpoint": {"help": "the folder in which the stream records its progress"},
    "rows": {"help": "a folder that Parquet files of delivered rows arrive in"},
    "notices": {"help": "a folder that Parquet files of upload notices arrive in"},
    "ledger": {"help": "the location of the table of faults"},
    "delivery": {"type": int, "help": "the delivery_id"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "users who last ordered before this day go",
    },
    "text": {"help": "SQL over the tables products, orders and order_items"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "dataset": {"help": "the folder of a recorded dataset"},
    "--prefix": {"default": "raw-data/", "help": "what the landed keys start with"},
    "--archive-prefix": {
        "default": "archive/",
        "help": "what the archived keys start with",
    },
    "--database": {"default": "shop", "help": "the database to register the tables in"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time that names the run",
    },
    "--typed": {
        "action": "store_true",
        "help": "clean the values and give them their types",
    },
    "--gate": {
        "action": "append",
        "default": [],
        "choices": [
            f"{spec.name}.{name}" for spec in SHOP_TABLES for name in spec.columns
        ],
        "metavar": "TABLE.COLUMN",
        "help": "refuse deliveries with a null in this column too; may be repeated",
    },
    "--evolve": {
        "action": "store_true",
        "help": "add the files' new columns to the table",
    },
    "--revocable": {
        "action": "store_true",
        "help": "keep what it takes to withdraw a delivery",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "a past moment, in UTC"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the most in one file",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite a table with the latest row per key from the source deliveries."""
    spec = _SPECS[args.table]
    not_null_columns = _parse_null_checks(args)[args.table]
    result = full_load(
        spark, spec, args.source, args.target, typed=args.typed, gated=not_null_columns
    )
    return _verdicts(result)


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert deliveries into an existing table."""
    options = {name: getattr(args, name) for name in ("typed", "evolve", "revocable")}
    spec = _SPECS[args.table]
    not_null_columns = _parse_null_checks(args)[args.table]
    result = incremental_load(
        spark, spec, args.source, args.target, gated=not_null_columns, **options
    )
    return _verdicts(result)


def _upsert_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Null-check new deliveries, upsert valid ones into all three tables, and log every result."""
    return validate_and_upsert(spark, args.raw, args.tables, _parse_null_checks(args))


def _withdraw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll back one delivery that was upserted with --revocable, keeping all others."""
    spec = _SPECS[args.table]
    table = Table(spark, args.target)
    before_df = table.read()
    after_df = table.read(withdraw_delivery(table, spec, args.delivery))
    return summarize_rollback(before_df, after_df, spec.key).where(
        "effect != 'unchanged'"
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load, catalog and validate all deliveries, then archive them."""
    return refresh(
        spark, _zones(args), args.database, args.run_time, typed=args.typed, strict=True
    )


def _refresh_each(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load deliveries sequentially and log each run."""
    return refresh_each_delivery(spark, _zones(args), args.run_time).orderBy(
        "delivery_id"
    )


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the tables whenever their three source files are re-uploaded."""
    job = FixedNameRefresh(spark, _zones(args))
    _run(job.watch(), args)
    return job.log.read().orderBy(F.desc("run"))


def _readiness(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report which drop folders contain all three required files."""
    return readiness(ObjectStore(spark, args.store).list(args.prefix).objects)


def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate, upsert and archive the complete drop folders."""
    store = ObjectStore(spark, args.store)
    ledger_path = f"{args.tables}/_faults"
    locations = store, args.tables, args.archive, args.prefix
    outcomes_df = refresh_landing_zone(*locations, args.run_time, ledger_path)
    return raise_if_refused(outcomes_df, outcomes_df)


def _load_drops(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert valid drop folders without moving them, and record all validation errors."""
    store = ObjectStore(spark, args.store)
    return load_with_ledger(store, args.tables, args.ledger, args.prefix, args.run_time)


def _load_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the files uploaded since the last run as one timestamped table version."""
    files = ObjectStore(spark, args.store).list(args.prefix)
    spec = _SPECS[args.table]
    return _verdicts(
        load_new_uploads(files, spec, args.target, args.run_time, evolve=args.evolve)
    )


def _read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a stored table at its latest version or as of a timestamp."""
    table = Table(spark, args.target)
    return table.read(args.as_of and table.version_at(args.as_of))


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a table's small files."""
    return compact(Table(spark, args.target), args.rows_per_file)


def _delete_inactive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete users with no orders since the cutoff date, along with their orders and items."""
    return delete_inactive_users(spark, args.tables, args.cutoff)


def _archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move all landed files into a new archive folder."""
    store = ObjectStore(spark, args.store)
    return archive_files(store, args.prefix, args.archive_prefix, args.run_time)


def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a table from the archived drop folders."""
    archived_files = ObjectStore(spark, args.archive).list()
    return _verdicts(
        rebuild_from_archive(archived_files, _SPECS[args.table], args.target)
    )


def _convert_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Union workbook sheets and write them as CSV deliveries."""
    return workbooks_to_csv(
        _list_workbooks(spark, args.store), _SPECS[args.table], args.raw
    )


def _load_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert workbooks to CSV and overwrite a table with their rows."""
    workbooks = _list_workbooks(spark, args.store)
    return _verdicts(
        load_workbooks(workbooks, _SPECS[args.table], args.raw, args.target)
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the stored tables and save the result as CSV."""
    return run_query(_open_database(spark, args), args.text, args.results)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the stored tables' keys, nulls and record counts."""
    return validate_tables(_open_database(spark, args), args.results)


def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Validate, upsert and archive a table's files as they land."""
    store = ObjectStore(spark, args.store)
    table = Table(spark, args.target)
    rejected_files_table = Table(spark, f"{table.location}_refused_files")
    ingest = FileIngest(
        store,
        args.prefix,
        _SPECS[args.table],
        table,
        rejected_files_table,
        args.archive,
    )
    _run(ingest.stream(), args)


def _stream_notices(spark: SparkSession, args: Arguments) -> None:
    """Load, catalog and archive each drop folder once upload notifications show it is complete."""
    notifications_df = spark.readStream.schema(SCHEMAS["upload_events"]).parquet(
        args.notices
    )
    locations = ObjectStore(spark, args.store), args.tables, args.archive
    _run(
        refresh_on_notifications(
            notifications_df, *locations, args.database, args.prefix
        ),
        args,
    )


def _stream_rows(spark: SparkSession, args: Arguments) -> None:
    """Upsert delivered rows into an existing typed table as they arrive."""
    spec = _SPECS[args.table]
    table = Table(spark, args.target)
    stream_df = spark.readStream.schema(delivered_schema(spec)).parquet(args.rows)
    _run(
        upsert_rows(
            stream_df, spec, table, Table(spark, f"{table.location}_without_key")
        ),
        args,
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a recorded dataset."""
    return get_named_queries()[args.name](spark, args.dataset)


_JOBS: dict[str, tuple[Job, str]] = {
    "load": (_load, "table source target --typed --gate"),
    "upsert": (_upsert, "table source target --typed --gate --evolve --revocable"),
    "upsert-all": (_upsert_all, "raw tables --gate"),
    "withdraw": (_withdraw, "table target delivery"),
    "refresh": (_refresh, "raw tables results archive --database --run-time --typed"),
    "refresh-each": (_refresh_each, "raw tables results archive --run-time"),
    "watch": (_watch, "raw tables results archive checkpoint --interval"),
    "readiness": (_readiness, "store --prefix"),
    "land": (_land, "store tables archive --prefix --run-time"),
    "load-drops": (_load_drops, "store tables ledger --prefix --run-time"),
    "load-uploads": (_load_uploads, "table store target --prefix --run-time --evolve"),
    "archive": (_archive, "store --prefix --archive-prefix --run-time"),
    "rebuild": (_rebuild, "table archive target"),
    "convert-workbooks": (_convert_workbooks, "table store raw"),
    "load-workbooks": (_load_workbooks, "table store raw target"),
    "read": (_read, "target --as-of"),
    "compact": (_compact, "target --rows-per-file"),
    "delete-inactive": (_delete_inactive, "tables cutoff"),
    "sql": (_sql, "tables results text --database"),
    "validate": (_validate, "tables results --database"),
    "stream-files": (
        _stream_files,
        "table store target archive checkpoint --prefix --interval",
    ),
    "stream-notices": (
        _stream_notices,
        "notices store tables archive checkpoint --prefix --database --interval",
    ),
    "stream-rows": (_stream_rows, "table rows target checkpoint --interval"),
    "query": (_query, "name dataset"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its report, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cartload").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if (report_df := args.job(spark, args)) is not None:
            _output_report(report_df, args)
        return 0
    except InputRefusedError as exc:
        _output_report(exc.report, args)
        print(exc, file=sys.stderr)
        return REFUSED_SOME
    except (CartloadError, FileNotFoundError) as exc:
        print(f"{type(exc).__name__}: {exc}", file=sys.stderr)
        return FAILED
    finally:
        discard_scratch(spark)


def _output_report(report_df: DataFrame, args: Arguments) -> None:
    if args.save:
        report_df.write.parquet(args.save)
        report_df = report_df.sparkSession.read.parquet(args.save)
    report_df.show(args.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartload")
    parser.add_argument("--master", help="where to run, such as local[8]")
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the report to print"
    )
    parser.add_argument(
        "--save", help="a new folder to write the whole report to, as Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _zones(args: Arguments) -> Zones:
    return Zones(args.raw, args.tables, args.results, args.archive)


def _parse_null_checks(args: Arguments) -> dict[str, list[str]]:
    null_checks = [qualified_name.split(".") for qualified_name in args.gate]
    return {
        name: [column for table, column in null_checks if table == name]
        for name in _SPECS
    }


def _verdicts(result: LoadResult) -> DataFrame:
    if rejected_count := result.verdicts.where(F.isnotnull("fault")).count():
        raise InputRefusedError(f"Refused: {rejected_count}", result.verdicts)
    return result.verdicts


def _list_workbooks(spark: SparkSession, location: str) -> Workbooks:
    files = ObjectStore(spark, location).list()
    return Workbooks(files.where(F.col("object_key").endswith(".xlsx")))


def _open_database(spark: SparkSession, args: Arguments) -> Database:
    database = Database(spark, args.database, args.tables)
    existing_specs = [
        spec
        for spec in SHOP_TABLES
        if Table(spark, f"{args.tables}/{spec.name}").exists()
    ]
    register_tables(database, args.tables, existing_specs)
    return database


def _run(writer: DataStreamWriter, args: Arguments) -> None:
    if args.interval:
        follow(writer, args.checkpoint, args.interval).awaitTermination()
    else:
        drain(writer, args.checkpoint)
