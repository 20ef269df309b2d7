from datetime import date
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartload.errors import (
    DuplicateKeyError,
    SchemaMismatchError,
    TableNotFoundError,
    WriteConflictError,
)
from cartload.jobs.upsert import upsert
from cartload.operators.ordering import with_stored_position
from cartload.plans.tables import table_scan
from cartload.runtime.frames import literal_frame
from cartload.sources import table as table_module
from cartload.sources.table import Table
from tests.comparison import assert_rows
from tests.helpers import get_query_plan

STORED_ROWS = [("a", "1", 1), ("b", "1", 2), ("c", "01", 3), ("d", None, 4)]


def make_df(spark, rows):
    return literal_frame(spark, rows, "key string, part string, value int")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    target = Table(spark, str(tmp_path / "a table"))
    target.overwrite(make_df(spark, STORED_ROWS), "part")
    return target


def test_arbitrary_string_partition_values_round_trip(spark, table):
    values = [
        "01",
        "1.0",
        " ",
        "a/b=c",
        "%41",
        "{a,b}",
        "}",
        "..",
        "é",
        "a\nb",
        "x" * 999,
    ]
    values += ["__HIVE_DEFAULT_PARTITION__", "__hashed_", "null", None]
    rows = [(str(i), value, i) for i, value in enumerate(values)]
    version = table.overwrite(make_df(spark, [*rows, ("empty", "", 0)]), "part")
    assert_rows(table.read(), [*rows, ("empty", None, 0)])
    assert set(version.folders.values()) == set(values)


def test_overwrite_replaces_all_rows_and_keeps_old_version_readable(spark, table):
    table.overwrite(make_df(spark, [("z", "9", 0)]), "part")
    assert_rows(table.read(), [("z", "9", 0)])
    table.overwrite(make_df(spark, []), "part")
    assert table.read().dtypes == make_df(spark, []).dtypes and table.read().isEmpty()
    assert_rows(table.read(table.version(1)), STORED_ROWS)
    assert [len(table.unused_folders(keep)) for keep in (1, 2, 3)] == [4, 3, 0]


@pytest.mark.parametrize(
    "write", [Table.overwrite, Table.append, partial(upsert, keys=["key"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = table.read().withColumn("value", F.raise_error("broken").cast("int"))
    with pytest.raises(Exception, match="broken"):
        write(table, failing_df)
    assert_rows(table.read(), STORED_ROWS)


def test_write_from_stale_version_raises_conflict(spark, table):
    stale_version = table.version()
    table.append(make_df(spark, [("e", "1", 5)]))
    with pytest.raises(WriteConflictError):
        table.replace_partitions(stale_version, {"1"}, make_df(spark, []))
    assert table.read().count() == 5


def test_upsert_into_missing_table_raises(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        upsert(Table(spark, str(tmp_path)), make_df(spark, STORED_ROWS), ["key"])


def test_append_compacts_partition_at_folder_limit(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "_MAX_FOLDERS_PER_PARTITION", 2)
    new_rows = [(f"new{i}", "1", i) for i in range(3)]
    for row in new_rows:
        version = table.append(make_df(spark, [row]))
        assert list(version.folders.values()).count("1") <= 2
    assert_rows(table.read(), STORED_ROWS + new_rows)


def test_date_filter_prunes_partitions(spark, small_data):
    df = table_scan(spark, small_data, date(2025, 3, 10), date(2025, 3, 16))
    (filters,) = [
        line for line in get_query_plan(df).splitlines() if "PartitionFilters" in line
    ]
    assert ">= 2025-03-10" in filters and "<= 2025-03-16" in filters
    assert {file.split("/")[-2] for file in df.inputFiles()} == {
        f"date=2025-03-{day}" for day in range(10, 17)
    }


def test_special_character_partition_value_does_not_disable_pruning(spark, table):
    table.append(make_df(spark, [("e", "é", 5)]))
    plan = get_query_plan(table.read().where("part = '01'"))
    assert any(
        "PartitionFilters" in line and "= 01" in line for line in plan.splitlines()
    )
    assert_rows(table.read().where("part = 'é'"), [("e", "é", 5)])


def test_sorted_write_splits_large_partition_into_ordered_files(
    spark, table, as_if_large
):
    rows = [
        (str(n), "hot" if n % 10 else ["", None][n % 20 // 10], n) for n in range(600)
    ]
    table.overwrite(make_df(spark, rows), "part", sort_by="key")
    assert len(table.read(partitions={"hot"}).inputFiles()) > 3
    hot_rows = sorted(row for row in rows if row[1])
    null_rows = sorted((key, None, value) for key, part, value in rows if not part)
    expected = [
        (*row, pos) for part in (hot_rows, null_rows) for pos, row in enumerate(part, 1)
    ]
    assert_rows(
        with_stored_position(table.read_located(table.version()), "part", "key"),
        expected,
    )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(partitions={"1", None}).inputFiles()
    version = upsert(table, make_df(spark, [("c", "2", None), ("e", "3", 5)]), ["key"])
    assert set(version.folders.values()) == {"1", None, "2", "3"}
    assert sorted(table.read(partitions={"1", None}).inputFiles()) == sorted(
        unaffected_files
    )
    assert_rows(
        table.read(),
        [*STORED_ROWS[:2], ("c", "2", None), STORED_ROWS[3], ("e", "3", 5)],
    )


def test_upsert_rejects_batch_with_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        upsert(table, make_df(spark, [("a", "1", 7), ("a", "1", 8)]), ["key"])


def test_upsert_adds_columns_only_with_schema_evolution(spark, table):
    batch_df = make_df(spark, [("a", "1", 7)]).withColumn("brand", F.lit("new"))
    with pytest.raises(SchemaMismatchError):
        upsert(table, batch_df, ["key"])
    upsert(table, batch_df, ["key"], evolve=True)
    assert_rows(
        table.read(), [("a", "1", 7, "new"), *((*row, None) for row in STORED_ROWS[1:])]
    )


def test_upsert_ignores_stale_rows(spark, table):
    batch_df = make_df(spark, [("a", "2", 5), ("b", "2", 2), ("c", "2", 0)])
    version = upsert(table, batch_df, ["key"], newer_by=["value"])
    assert_rows(table.read(), [("a", "2", 5), *STORED_ROWS[1:]])
    assert upsert(table, batch_df, ["key"], newer_by=["value"]) == version


BATCHES = st.dictionaries(
    st.sampled_from(["a", "b", "c", "d", "e", "A", " a"]),
    st.tuples(st.sampled_from(["1", "01", "é", None]), st.none() | st.integers(0, 9)),
)


@given(st.lists(BATCHES, min_size=2, max_size=3))
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_upsert_matches_dict_update_semantics(spark, tmp_path_factory, batches):
    target, expected = Table(spark, str(tmp_path_factory.mktemp("table"))), {}
    target.overwrite(make_df(spark, []), "part")
    for batch in batches:
        upsert(
            target,
            make_df(spark, [(key, *values) for key, values in batch.items()]),
            ["key"],
        )
        expected |= batch
    assert_rows(target.read(), [(key, *values) for key, values in expected.items()])
