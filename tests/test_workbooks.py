"""Round-trip tests: workbooks built from known rows must be read back exactly."""

import zipfile
from datetime import date, datetime
from io import BytesIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from cartload.jobs.workbooks import load_workbooks
from cartload.plans import workbooks as queries
from cartload.plans.sandbox import Sandbox
from cartload.sources.object_store import ObjectStore
from cartload.sources.workbooks import Workbooks
from cartload.specs import ORDER_ITEMS, ORDERS
from tests.comparison import assert_rows
from tests.datasets import write_dataset
from tests.helpers import write_files
from tests.workbook_builder import ERROR_CELL, RawXml, build_workbook

NOON = datetime(2025, 4, 5, 12, 0, 1)
DAY = date(2025, 4, 5)
EARLY = datetime(2025, 5, 1)
LATE = datetime(2025, 5, 1, 0, 0, 0, 1)
EDGE_CASE_TEXT = ' a,"b"\n<&> '

ORDER_SHEETS = {
    "first & <best>": [
        ORDERS.columns,
        [7, "ORD1", EDGE_CASE_TEXT, NOON, 9.5, DAY],
        [],
        [None, "", None],
        [7, "ORD1", EDGE_CASE_TEXT, NOON, 9.5, DAY],
    ],
    "empty": [],
    "header only": [["order_id", 5, None, "", "date"]],
    "reordered": [
        ["note", "total_amount", "order_id", "order_id", "User_Id"],
        ["only an unknown column"],
        [None, "9.50", 12, "second of its name", "U1"],
        [None, ERROR_CELL],
        [None, -1e-7, 1.5],
    ],
}


def make_item_sheet(*ids_and_users) -> list[list]:
    return [["id", "user_id"], *map(list, ids_and_users)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    full_item = [9, "ORD1", "U1", 3.0, "03", 1, True, NOON, DAY]
    # The truncated and malformed files are synthetic test cases.
    files = [
        ("a.xlsx", "orders", EARLY, build_workbook(ORDER_SHEETS)),
        ("cut.xlsx", "orders", EARLY, build_workbook(ORDER_SHEETS)[:300]),
        (
            "bad sheet.xlsx",
            "orders",
            EARLY,
            build_workbook({**ORDER_SHEETS, "x": RawXml("<worksheet><")}),
        ),
        (
            "b.xlsx",
            "order_items",
            LATE,
            build_workbook({"s": make_item_sheet((1, "late"))}),
        ),
        (
            "c.xlsx",
            "order_items",
            EARLY,
            build_workbook({"s": make_item_sheet((1, "c"), (2, "c"))}),
        ),
        (
            "d.xlsx",
            "order_items",
            EARLY,
            build_workbook(
                {
                    "s": make_item_sheet(
                        (2, "d"), ("02", "d"), (4, "x"), (3, "first tab")
                    ),
                    "t": make_item_sheet((3, "first row"), (3, "last row")),
                    "u": [ORDER_ITEMS.columns, full_item],
                },
                shared_text=False,
            ),
        ),
        (
            "keyless.xlsx",
            "order_items",
            LATE,
            build_workbook({"s": make_item_sheet((2, "no"), (None, "no"))}),
        ),
        ("nothing.xlsx", "order_items", LATE, b""),
    ]
    return write_dataset(tmp_path_factory.mktemp("workbooks"), {"workbooks": files})


def open_workbooks(spark, folder, content: bytes, **options) -> Workbooks:
    return Workbooks(
        ObjectStore(spark, write_files(folder, {"w.xlsx": content})).list(), **options
    )


def test_order_sheets_are_unioned_by_name_and_round_trip_through_csv(spark, data):
    assert_rows(
        queries.workbook_orders_to_csv(spark, data),
        [
            ("a.xlsx", 1, 2, "7", "ORD1", EDGE_CASE_TEXT, NOON, 9.5, DAY),
            ("a.xlsx", 1, 5, "7", "ORD1", EDGE_CASE_TEXT, NOON, 9.5, DAY),
            ("a.xlsx", 4, 2, None, None, None, None, None, None),
            ("a.xlsx", 4, 3, None, "12", None, None, None, None),
            ("a.xlsx", 4, 4, None, None, None, None, None, None),
            ("a.xlsx", 4, 5, None, None, None, None, -1e-7, None),
        ],
    )


def test_inventory_lists_empty_sheets_and_unreadable_files(spark, data):
    inventory_df = queries.workbook_sheet_inventory(spark, data)
    assert_rows(
        inventory_df.where("file_name = 'a.xlsx' OR NOT readable"),
        [
            ("a.xlsx", 1, True, "first & <best>", ",".join(ORDERS.columns), 2),
            ("a.xlsx", 2, True, "empty", "", 0),
            ("a.xlsx", 3, True, "header only", "order_id,date", 0),
            (
                "a.xlsx",
                4,
                True,
                "reordered",
                "note,total_amount,order_id,order_id,User_Id",
                4,
            ),
            ("cut.xlsx", 0, False, None, None, None),
            ("bad sheet.xlsx", 0, False, None, None, None),
            ("nothing.xlsx", 0, False, None, None, None),
        ],
    )


def test_tail_spans_sheets(spark, data):
    assert_rows(
        queries.tail_rows(spark, data),
        [
            ("a.xlsx", 1, "first & <best>", "ORD1", EDGE_CASE_TEXT),
            ("a.xlsx", 2, "reordered", None, None),
            ("a.xlsx", 3, "reordered", "12", None),
            ("a.xlsx", 4, "reordered", None, None),
            ("a.xlsx", 5, "reordered", None, None),
        ],
    )


def test_scan_keeps_duplicates_and_null_keys(spark, data):
    df = queries.workbook_scan(spark, data)
    assert df.count() == 12
    assert_rows(
        df.where("id = '9' OR id IS NULL"),
        [
            ("d.xlsx", 3, "u", 2, "9", "ORD1", "U1", 3, "03", 1, True, NOON, DAY),
            ("keyless.xlsx", 1, "s", 3, None, None, "no", *[None] * 6),
        ],
    )


def test_load_keeps_last_row_per_key_from_latest_valid_workbook(spark, data):
    sparse_rows = [
        ("1", "late"),
        ("2", "d"),
        ("02", "d"),
        ("3", "last row"),
        ("4", "x"),
    ]
    assert_rows(
        queries.workbook_load_order_items(spark, data),
        [
            *((key, None, user, *[None] * 6) for key, user in sparse_rows),
            ("9", "ORD1", "U1", 3, "03", 1, True, NOON, DAY),
        ],
    )


def test_load_reports_rejected_and_unreadable_workbooks(spark, data, tmp_path):
    reader = Sandbox(spark, data).workbooks(ORDER_ITEMS)
    result = load_workbooks(reader, ORDER_ITEMS, f"{tmp_path}/csv", f"{tmp_path}/table")
    assert_rows(
        result.verdicts.select("file_name", "fault").dropna(),
        [("keyless.xlsx", "null_key"), ("nothing.xlsx", "unreadable")],
    )


def test_cells_are_converted_to_column_type_or_null(spark, tmp_path):
    text_runs = "<r><t>a</t></r><r><t>_x000D_</t></r><rPh><t>x</t></rPh>"
    rich_text = RawXml(f't="inlineStr"><is>{text_runs}</is>')
    cases = {
        "string": {
            12.0: "12",
            -3: "-3",
            2**63 + 1: str(2**63 + 1),
            1e20: str(10**20),
            1.5: None,
        },
        "int": {
            5.0: 5,
            2**31 - 1: 2**31 - 1,
            2**31: None,
            5.5: None,
            "5": None,
            1e300: None,
        },
        "double": {2: 2.0, "2": None, True: None, ERROR_CELL: None},
        "boolean": {
            1: True,
            0: False,
            2: None,
            "true": None,
            RawXml('t="b"><v>0</v>'): False,
        },
        "date": {
            45752.99: DAY,
            -0.5: date(1899, 12, 29),
            "2025-04-05": DAY,
            "2025-04-31": None,
        },
        "timestamp_ntz": {
            45752.999999: datetime(2025, 4, 6),
            datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2, 30),
            "2025-04-05 12:00:01": NOON,
            "2025-04-05T12:00:01": None,
            1e300: None,
        },
    }
    cases["string"] |= {
        True: None,
        rich_text: "a\r",
        RawXml('t="str"><f>A1</f><v>x</v>'): "x",
    }
    cases["date"] |= {1e300: None, " 2025-04-05": None}
    sheets = {
        dtype: [[dtype], *([cell] for cell in cells)] for dtype, cells in cases.items()
    }
    schema = StructType.fromDDL(", ".join(f"`{dtype}` {dtype}" for dtype in cases))
    reader = open_workbooks(spark, tmp_path, build_workbook(sheets))
    rows = reader.rows(schema).orderBy("row_no").collect()
    for dtype, cells in cases.items():
        assert [row[dtype] for row in rows if row.sheet_name == dtype] == list(
            cells.values()
        )


def test_splitting_large_workbook_across_tasks_preserves_rows(spark, tmp_path):
    unsplit_reader = open_workbooks(
        spark, tmp_path / "shared", build_workbook(ORDER_SHEETS)
    )
    inline_workbook = build_workbook(ORDER_SHEETS, shared_text=False)
    split_reader = open_workbooks(
        spark, tmp_path / "inline", inline_workbook, piece_bytes=200
    )
    expected = unsplit_reader.rows(ORDERS.schema).drop("uploaded_at").collect()
    assert_rows(split_reader.rows(ORDERS.schema).drop("uploaded_at"), expected)
    assert_rows(split_reader.inventory(), unsplit_reader.inventory().collect())


def test_inventory_of_recorded_workbooks_matches_raw_xml_counts(spark, medium_data):
    expected = []
    for file in pq.read_table(f"{medium_data}/workbooks.parquet").to_pylist():
        if zipfile.is_zipfile(BytesIO(file["content"])):
            archive = zipfile.ZipFile(BytesIO(file["content"]))
            sheets = [
                archive.read(part)
                for part in archive.namelist()
                if "worksheets/" in part
            ]
            rows = [row for sheet in sheets for row in sheet.split(b"<row ")[1:]]
            data_rows = [row for row in rows if not row.startswith(b'r="1"')]
            non_empty_rows = [
                row for row in data_rows if b"<v>" in row or b"<is>" in row
            ]
            expected.append((file["file_name"], len(sheets), len(non_empty_rows)))
    inventory_df = queries.workbook_sheet_inventory(spark, medium_data).where(
        "readable"
    )
    totals_df = inventory_df.groupBy("file_name").agg(
        {"sheet_no": "max", "data_rows": "sum"}
    )
    assert_rows(
        totals_df.select("file_name", "max(sheet_no)", "sum(data_rows)"), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.workbook_load_order_items,
        queries.workbook_sheet_inventory,
        queries.tail_rows,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
