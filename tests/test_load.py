import bz2
import gzip
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartload.errors import (
    MissingColumnsError,
    TableNotFoundError,
    TooManyPartitionsError,
    UnreadableFileError,
)
from cartload.jobs.load import full_load, incremental_load
from cartload.jobs.quarantine import quarantine_bad_rows
from cartload.jobs.upsert import MAX_PARTITIONS, upsert
from cartload.plans.sandbox import Sandbox
from cartload.sources.csv_export import CsvExports
from cartload.sources.table import Table
from cartload.specs import DELIVERY_ORDER, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_rows
from tests.helpers import write_files

HEADER = "product_id,department_id,department,product_name\n"


def test_null_key_rejects_entire_delivery_and_is_reported(spark, tmp_path):
    source = write_files(
        tmp_path / "raw",
        {
            "delivery_id=2/a.csv": f"line_no,{HEADER}9,1,01,x,ninth\n10,1,01,x,tenth\n1,2,1,,old\n",
            "delivery_id=10/a.csv": "product_name,department,department_id,product_id\nnew,,,2\n",
            "delivery_id=10/orders.csv": "order_id\nof another table\n",
            "delivery_id=11/a.csv": f"{HEADER}1,1,x,refused\n",
            "delivery_id=11/b.csv": f"{HEADER},1,x,keyless\n",
        },
    )
    result = full_load(spark, PRODUCTS, source, f"{tmp_path}/table", confirm=True)
    assert_rows(
        result.table.read(), [("1", "01", "x", "tenth"), ("2", None, None, "new")]
    )
    assert_rows(
        result.verdicts.select("delivery_id", "row_count", "message"),
        [(2, 3, None), (10, 1, None), (11, 2, "Nulls found in column product_id")],
    )
    assert (
        result.table.version().number == 1
    ), "upserting the same batch must change nothing"


def test_single_file_loads_and_failed_loads_leave_table_unchanged(spark, tmp_path):
    files = {
        "products.csv": f"{HEADER}1,1,x,first\n1,1,x,last\n",
        "products.csv.old.csv": f"{HEADER}2,1,x,other\n",
        "bad/delivery_id=1/a.csv": f"{HEADER}3,1,x,sound\n",
        "bad/delivery_id=2/a.csv": "product_id,Department,department_id\n",
    }
    write_files(tmp_path, files)
    table = full_load(
        spark, PRODUCTS, f"{tmp_path}/products.csv", f"{tmp_path}/table"
    ).table
    with pytest.raises(MissingColumnsError, match=r"\['department', 'product_name'\]"):
        full_load(spark, PRODUCTS, f"{tmp_path}/bad", table.location)
    with pytest.raises(FileNotFoundError):
        full_load(spark, PRODUCTS, f"{tmp_path}/mistyped.csv", table.location)
    with pytest.raises(FileNotFoundError, match="other than orders"):
        full_load(spark, ORDERS, f"{tmp_path}/products.csv", table.location)
    assert_rows(table.read(), [("1", "1", "x", "last")])


def test_exceeding_partition_limit_fails_before_writing(spark, tmp_path):
    def write_orders(num_partitions: int) -> str:
        # Deliberately corrupt the dates with a numeric suffix to create distinct partition values.
        lines = (
            f"1,{n},U1,,9,2025-04-01 {n % num_partitions}"
            for n in range(MAX_PARTITIONS + 1)
        )
        text = "\n".join([",".join(ORDERS.columns), *lines])
        return write_files(tmp_path / f"raw{num_partitions}", {"orders.csv": text})

    table = full_load(spark, ORDERS, write_orders(2), f"{tmp_path}/table").table
    with pytest.raises(TooManyPartitionsError):
        full_load(spark, ORDERS, write_orders(MAX_PARTITIONS + 1), table.location)
    with pytest.raises(TooManyPartitionsError):
        upsert(table, table.read().withColumn("date", F.col("order_id")), ["order_id"])
    assert table.read().count() == MAX_PARTITIONS + 1
    assert len(list(tmp_path.glob("table/data/*/date=*"))) == 2


def test_incremental_load_requires_existing_table_and_counts_cast_failures(
    spark, tmp_path
):
    text = (
        ",".join(ORDERS.columns)
        + "\n1, A ,U1,soon,$9,2025-04-01\n2,B,U1,,9.5,2025-04-31\n"
    )
    source = write_files(tmp_path / "raw", {"a.csv": text})
    table = Table(spark, f"{tmp_path}/t")
    with pytest.raises(TableNotFoundError):
        incremental_load(spark, ORDERS, source, table.location, typed=True)
    table.create_if_missing(ORDERS.schema, ORDERS.partition_by)
    validation_results = incremental_load(
        spark, ORDERS, source, table.location, typed=True
    ).verdicts
    counts = validation_results.select(
        "misfit_order_timestamp", "misfit_total_amount", "misfit_date"
    )
    assert_rows(counts, [(1, 1, 1)])
    expected = [
        ("1", "A", "U1", None, None, date(2025, 4, 1)),
        ("2", "B", "U1", None, 9.5, None),
    ]
    assert_rows(table.read(), expected)


def test_table_round_trips_through_export_and_typed_load(spark, small_data):
    sandbox = Sandbox(spark, small_data)
    items = sandbox.curated(ORDER_ITEMS)
    export_dir = CsvExports(spark, sandbox.zones.raw).write(items)
    result = full_load(
        spark, ORDER_ITEMS, export_dir, sandbox.location("copy"), typed=True
    )
    assert_rows(result.table.read(), items.collect())


def test_every_row_is_either_accepted_or_quarantined(spark, awkward_data):
    sandbox = Sandbox(spark, awkward_data)
    raw_df = sandbox.raw(ORDERS)
    accepted = sandbox.target("a")
    rejected = sandbox.target("r")
    quarantine_bad_rows(ORDERS, raw_df, accepted, rejected)
    union_df = (
        accepted.read()
        .select(*DELIVERY_ORDER)
        .union(rejected.read().select(*DELIVERY_ORDER))
    )
    assert_rows(union_df, raw_df.select(*DELIVERY_ORDER).collect())
    raw_by_position = {(row.delivery_id, row.line_no): row for row in raw_df.collect()}
    for row in accepted.read().collect():
        raw_row = raw_by_position[row.delivery_id, row.line_no]
        assert all(
            (row[n] is None) == (not (raw_row[n] or "").strip(" "))
            for n in ORDERS.columns
        )


def test_data_files_are_loaded_or_rejected_and_temporary_files_are_skipped(
    spark, tmp_path
):
    def make_product_csv(key: int) -> bytes:
        return f"{HEADER}{key},1,x,y\n1,1,x,from {key}\n".encode()

    # The corrupt files are synthetic test data.
    files = {
        "delivery_id=1/a.csv.gz": gzip.compress(make_product_csv(2)[:60])
        + gzip.compress(make_product_csv(2)[60:]),
        "delivery_id=1/b.CSV.bz2": bz2.compress(make_product_csv(3)),
        "delivery_id=2/products.csv.zst": pa.compress(
            make_product_csv(4), "zstd", asbytes=True
        ),
        "delivery_id=2/_temporary/0/c.csv": make_product_csv(5),
        "delivery_id=2/d.csv._COPYING_": make_product_csv(6),
        "delivery_id=3/cut.csv.gz": gzip.compress(make_product_csv(7))[:-9],
        "delivery_id=3/whole.csv": make_product_csv(8),
        "delivery_id=4/products.zip": b"PK",
        "delivery_id=5/torn.csv": f'{HEADER.strip()},line_no\n9,1,"x,y,1\n10,1,x,y,2\n',
    }
    result = full_load(
        spark, PRODUCTS, write_files(tmp_path / "raw", files), f"{tmp_path}/table"
    )
    expected = [("1", "from 4"), ("2", "y"), ("3", "y"), ("4", "y")]
    assert_rows(result.table.read().select("product_id", "product_name"), expected)
    assert_rows(
        result.file_report().select("delivery_id", "status", "stored_rows"),
        [(1, "loaded", 1), (1, "loaded", 1), (2, "loaded", 2)]
        + [(delivery_id, "refused", 0) for delivery_id in (3, 3, 4, 5)],
    )
    with pytest.raises(UnreadableFileError, match="cut.csv.gz"):
        full_load(
            spark, PRODUCTS, f"{tmp_path}/raw/delivery_id=3", result.table.location
        )
    in_progress_dir = write_files(
        tmp_path / "busy", {"_temporary/a.csv": make_product_csv(5)}
    )
    with pytest.raises(FileNotFoundError, match="unfinished"):
        full_load(spark, PRODUCTS, in_progress_dir, result.table.location)
    assert result.table.version().number == 1


def test_load_reads_only_latest_complete_export(spark, tmp_path):
    exports = CsvExports(spark, f"{tmp_path}/raw/products")
    rows = [("1", "1", "x", "old"), ("2", "1", "x", "gone")]
    initial_df = spark.createDataFrame(rows, PRODUCTS.schema)
    exports.write(initial_df)
    exports.write(
        initial_df.where("product_id = '1'").withColumn("product_name", F.lit("new"))
    )
    write_files(
        tmp_path / "raw/products/export-00000003",
        {"part-0.csv": f"{HEADER}3,1,x,half\n"},
    )
    table = full_load(spark, PRODUCTS, f"{tmp_path}/raw", f"{tmp_path}/table").table
    assert_rows(table.read(), [("1", "1", "x", "new")])


def test_incremental_load_supports_extra_null_checks_and_schema_evolution(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/table")
    initial_df = spark.createDataFrame([("0", "1", "x", "old")], PRODUCTS.schema)
    table.overwrite(initial_df, PRODUCTS.partition_by)
    files = {
        "delivery_id=1/a.csv": f"brand,Brand,{HEADER}Acme,no,1,2,x,hose\n",
        "delivery_id=2/a.csv": f"colour,{HEADER}red,2,2,x,\n",
    }
    source = write_files(tmp_path / "raw", files)
    options = {"gated": ["product_name"]}
    result = incremental_load(
        spark, PRODUCTS, source, table.location, evolve=True, **options
    )
    messages = [(None,), ("Nulls found in column product_name",)]
    assert_rows(result.verdicts.select("message"), messages)
    incremental_load(spark, PRODUCTS, source, table.location, **options)
    assert_rows(
        table.read(), [("0", "1", "x", "old", None), ("1", "2", "x", "hose", "Acme")]
    )
