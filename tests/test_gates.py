from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from cartload.errors import (
    MissingColumnsError,
    NullsFoundError,
    DuplicateKeyError,
    SchemaMismatchError,
)
from cartload.operators.cleaning import cast_to_schema, clean_strings
from cartload.operators.dedup import deduplicate
from cartload.operators.gates import (
    enforce_schema,
    require_columns,
    require_not_null,
    require_unique,
)
from cartload.operators.profiling import lookup_numeric_id
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def rows(spark):
    values = [("1", None, "", " "), ("2", "x", "y", "NULL"), ("2", "x", "y", "NULL")]
    return spark.createDataFrame(
        values, "key string, nulls string, empties string, odd string"
    )


def test_checks_return_valid_input_unchanged(rows):
    validated_df = rows.transform(require_columns, ["odd", "key"]).transform(
        require_not_null, ["odd"]
    )
    assert validated_df is rows


def test_require_columns_reports_all_missing_columns_in_order(rows):
    with pytest.raises(MissingColumnsError) as exc_info:
        require_columns(rows, ["z", "key", "Odd"])
    assert str(exc_info.value) == "Missing columns: ['z', 'Odd']"


@pytest.mark.parametrize(
    "checked", [["key", "nulls", "empties"], ["key", "empties", "nulls"]]
)
def test_require_not_null_reports_first_column_with_missing_values(rows, checked):
    with pytest.raises(NullsFoundError, match=f"^Nulls found in column {checked[1]}$"):
        require_not_null(rows, checked)


def test_require_unique_rejects_duplicate_keys_but_allows_nulls(spark, rows):
    with pytest.raises(DuplicateKeyError, match="'key': '2'"):
        require_unique(rows, ["key"])
    require_unique(spark.createDataFrame([(None,), (None,)], "key string"), ["key"])


def test_enforce_schema_reorders_columns_and_rejects_mismatches(spark):
    schema = StructType.fromDDL("a int, b string, c date")
    batch = spark.createDataFrame([("x", "new", 1)], "b string, z string, a int")
    assert_rows(enforce_schema(batch, schema, evolve=True), [(1, "x", None, "new")])
    with pytest.raises(SchemaMismatchError, match=r"Unknown columns: \['z'\]"):
        enforce_schema(batch, schema)
    with pytest.raises(SchemaMismatchError, match=r"conflicting type: \['c'\]"):
        enforce_schema(batch.withColumnRenamed("z", "c"), schema, evolve=True)


@pytest.mark.parametrize(
    ("kind", "values", "misfits"),
    [
        (
            "int",
            {" 5.0 ": 5, "-007": -7},
            ["5.5", "5.", "+5", "1234567890", "5\n", "٥"],
        ),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0},
            ["$9.5", "9,50", "NaN", "1e3", ".5", "1d"],
        ),
        ("boolean", {"YeS": True, "1": True, "F": False}, ["maybe", "1.0", "\ttrue"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-4-1", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00Z",
                "2025-03-09 02:30:00.5",
            ],
        ),
    ],
)
def test_cast_is_strict_and_reports_failed_columns(spark, kind, values, misfits):
    expected = [
        (text, value, "") for text, value in {**values, None: None, " ": None}.items()
    ]
    expected += [(text, None, "value") for text in misfits]
    raw_df = spark.createDataFrame(
        [(row[0],) * 2 for row in expected], "sent string, value string"
    )
    assert_rows(
        cast_to_schema(raw_df, StructType.fromDDL(f"value {kind}"), "failed"), expected
    )


def test_clean_strings_trims_only_ascii_spaces(spark):
    raw_df = spark.createDataFrame(
        [(" a  b ", "\t\xa0"), ("", "  "), (None, "x")], ["a", "b"]
    )
    cleaned_df = clean_strings(raw_df, ["a", "b"], "changes")
    assert_rows(cleaned_df, [("a  b", "\t\xa0", 1), (None, None, 2), (None, "x", 0)])


def test_deduplicate_keeps_one_intact_row_and_sorts_nulls_last(spark):
    values = [("k", None, "a"), ("k", "b", None), ("k", "b", "z")]
    values += [(None, "y", "y"), (None, "x", "z")]
    df = spark.createDataFrame(values, ["key", "one", "two"])
    expected = [("k", "b", "z", 3), (None, "x", "z", 2)]
    assert_rows(deduplicate(df, ["key"], "copies"), expected)
    assert_rows(deduplicate(df.select("key"), ["key"]), [("k",), (None,)])


def test_lookup_numeric_id_matches_equivalent_formats(spark):
    ids = ["3", "03", " +3.00 ", "3.", "P3", "3.5", "30", "-3", "3\n", None]
    matches = lookup_numeric_id(
        spark.createDataFrame([(text,) for text in ids], ["id"]), "id", 3
    )
    assert_rows(
        matches, [("3", True), ("03", False), (" +3.00 ", False), ("3.", False)]
    )
