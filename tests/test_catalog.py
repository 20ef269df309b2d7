import uuid

import pytest
from pyspark.sql import functions as F

from cartload.jobs.reports import preview_tables, run_query
from cartload.jobs.upsert import upsert
from cartload.operators.integrity import build_validation_report
from cartload.plans.catalog import catalog_preview
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import literal_frame
from cartload.sources.catalog import Database
from cartload.sources.table import NULL_PARTITION_NAME, Table
from cartload.specs import ORDERS, PRODUCTS, SHOP_TABLES
from tests.comparison import assert_rows
from tests.datasets import write_dataset
from tests.helpers import stopped_at


def make_df(spark, *rows):
    return literal_frame(spark, rows, "key string, part string")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    partitioned_table = Table(spark, str(tmp_path / "a table"))
    partitioned_table.overwrite(
        make_df(spark, ("a", "1"), ("b", "01"), ("c", None)), "part"
    )
    return partitioned_table


def test_reregistering_syncs_added_and_removed_partitions(spark, database, table):
    database.register("things", table)
    assert_rows(
        database.sql("SELECT * FROM things"), [("a", "1"), ("b", "01"), ("c", None)]
    )
    table.replace_partitions(
        table.version(), {"01"}, make_df(spark, ("d", "2"), ("e", "1"))
    )
    database.register("things", table)
    database.register("things", table)
    expected = [("a", "1"), ("c", None), ("d", "2"), ("e", "1")]
    assert_rows(database.sql("SELECT * FROM things"), expected)
    assert_rows(database.table("things"), expected)
    assert table.read(table.version(1)).count() == 3


def test_existing_catalog_entry_is_updated_incrementally(
    spark, database, table, monkeypatch
):
    database.register("things", table)
    updates_df = make_df(spark, ("b", None), ("d", "2")).withColumns(
        {"new": F.lit(1), "_own": F.lit(1)}
    )
    upsert(table, updates_df, ["key"], evolve=True)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    database.register("things", table)
    assert not any("DROP TABLE" in query or "= '1')" in query for query in statements)
    expected = [("a", None, "1"), ("b", 1, None), ("c", None, None), ("d", 1, "2")]
    assert_rows(database.table("things"), expected)


def test_reregistering_recovers_from_interrupted_registration(spark, database, table):
    database.register("things", table)
    table.overwrite(make_df(spark, ("x", "1"), ("y", "7")), "part")
    with stopped_at(spark, "sql", 4, after=True):
        database.register("things", table)
    table.overwrite(make_df(spark, ("z", "8")), "part")
    database.register("things", table)
    assert_rows(database.table("things"), [("z", "8")])


def test_registration_writes_no_table_files_regardless_of_layout(
    spark, database, table, tmp_path
):
    table.append(make_df(spark, ("d", "1"), ("z", NULL_PARTITION_NAME)))
    files_before = set((tmp_path / "a table").rglob("*"))
    database.register("things", table)
    assert set((tmp_path / "a table").rglob("*")) == files_before
    assert_rows(
        database.sql("SELECT key FROM things WHERE part = '1'"), [("a",), ("d",)]
    )
    table.overwrite(make_df(spark, ("y", "2")).withColumn("new", F.lit(1)), "part")
    database.register("things", table)
    assert_rows(database.sql("SELECT * FROM things"), [("y", "2", 1)])


def test_registers_unpartitioned_table(spark, database, table):
    table.overwrite(make_df(spark, ("a", "")))
    table.append(make_df(spark, ("b", None)))
    database.register("things", table)
    assert_rows(database.table("things"), [("a", ""), ("b", None)])


def test_managed_table_is_never_dropped(spark, database, table):
    spark.range(3).write.saveAsTable(f"{database.name}.things")
    with pytest.raises(ValueError, match="not an external table"):
        database.register("things", table)
    assert database.table("things").count() == 3


def test_literal_null_partition_name_is_distinct_from_null(spark, database, table):
    table.append(make_df(spark, ("z", NULL_PARTITION_NAME)))
    database.register("things", table)
    assert_rows(database.table("things"), table.read().collect())


def test_sql_is_isolated_from_caller_temp_views_and_current_database(
    spark, database, table
):
    database.register("shadowed", table)
    spark.range(100).createOrReplaceTempView("shadowed")
    count_df = database.sql(
        "SELECT count(*) FROM shadowed WHERE part = :part", {"part": "01"}
    )
    assert_rows(count_df, [(1,)])
    assert (
        spark.table("shadowed").count() == 100
        and spark.catalog.currentDatabase() == "default"
    )


def test_run_query_preserves_previous_results(database, table, tmp_path):
    database.register("things", table)
    first = run_query(
        database, "SELECT count(*), 1.5, true FROM things", f"{tmp_path}/out"
    )
    second = run_query(database, "SELECT part FROM things", f"{tmp_path}/out")
    assert_rows(second, [("1",), ("01",), (None,)])
    assert_rows(first, [(3, 1.5, True)])


def test_preview_returns_five_distinct_rows_per_table(spark, small_data):
    sandbox = Sandbox(spark, small_data)
    previews = catalog_preview(spark, small_data).collect()
    for spec in SHOP_TABLES:
        table_preview = [row for row in previews if row.table_name == spec.name]
        keys = {row[spec.key] for row in sandbox.curated(spec).collect()}
        assert sorted(row.row_no for row in table_preview) == [1, 2, 3, 4, 5]
        assert len({row.row_key for row in table_preview} & keys) == 5


def test_saved_preview_contains_complete_rows(spark, small_data):
    sandbox = Sandbox(spark, small_data)
    previews = preview_tables(sandbox.catalog(), sandbox.zones.results)
    assert set(previews["orders"].collect()) < set(sandbox.curated(ORDERS).collect())


def test_preview_preserves_blank_keys(spark, tmp_path):
    products = [("", None, None, None), (" ", "1", "", "")]
    data = write_dataset(tmp_path, {"curated_products": products})
    assert_rows(
        catalog_preview(spark, data), [("products", 1, ""), ("products", 2, " ")]
    )


def test_validation_counts_all_rows_with_null_or_duplicate_keys(spark):
    keys = ["1", "1", "2", None]
    products = spark.createDataFrame(
        [(key, "", None, None) for key in keys], PRODUCTS.schema
    )
    assert_rows(
        build_validation_report(
            [PRODUCTS], {"products": products}, minimum_rows={"products": 5}
        ),
        [
            ("products", "primary_key", 3, False),
            ("products", "record_count", 1, False),
            ("products", "not_null:department_id", 0, True),
            ("products", "not_null:product_name", 4, False),
        ],
    )
