"""A small dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately malformed text.
"""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartload.sources.dataset import SCHEMAS
from cartload.specs import SHOP_TABLES, TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# The last two IDs sort differently by code point than by UTF-16 code unit.
_IDS = [
    "3",
    "03",
    " 3",
    "3.0",
    "+3.",
    "10",
    "9",
    "P3",
    "p3",
    "NULL",
    "a,b",
    "～",
    "\U0001f33f",
]
_KEYS = {
    "product_id": _IDS,
    "order_id": _IDS + [f"ORD{number}" for number in range(12)],
    "id": _IDS + [str(number) for number in range(100, 260)],
}
_TEXT_VALUES = {
    **_KEYS,
    "department_id": [
        "1",
        "01",
        " 2",
        "a/b=c%20",
        "é*",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ],
    "department": ["Garden", "GARDEN", " Audio ", "it's ${x}"],
    "product_name": [
        '12" "wide"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "\tx ",
        '"',
        "#青",
    ],
    "order_num": ["1", "2"],
    "user_id": ["U0", "U0", "U0", "u0", " U1", "U1", "U2", "U3", "NULL"],
    "order_timestamp": [
        "2025-04-05 10:00:00",
        "2025-04-19T12:00:00",
        " 2025-04-30 23:59:59 ",
        "2025-03-09 02:30:00",
        "1500-01-01 00:00:00",
        "2025-04-31 00:00:00",
        "2025-04-01 24:00:00",
        "2025-04-01 10:00:60",
        "2025-04-01 10:00:00Z",
        "2025-04-01 10:00:00\n",
        "2025-04-01",
    ],
    "total_amount": [
        "9.5",
        "-0",
        "-12.25",
        "007",
        " 3 ",
        "$9.5",
        "9,50",
        "NaN",
        "1e3",
        ".5",
        "5.",
    ],
    "date": [
        "2025-04-01",
        " 2025-04-02",
        "2025-03-10",
        "1582-10-10",
        "2025-02-29",
        "0000-01-01",
        "n/a",
    ],
    "days_since_prior_order": [
        "5",
        "5.00",
        "-1",
        "5.5",
        "30+",
        "99999999999",
        "+5",
        "٥",
    ],
    "add_to_cart_order": ["1", "2", "3.0"],
    "reordered": ["true", "TRUE", "Y", "0", "nO", "f", "maybe", "1.0"],
}
_STORED_VALUES = {
    # Omit Hive's null partition name, which makes the catalog drop the layout; see test_catalog.
    "department_id": [
        "1",
        "01",
        " 2",
        "",
        "a/b=c%20",
        "é*",
        "x" * 300,
        "__x",
        "it's \\${x}",
    ],
    "order_timestamp": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 10),
        datetime(2025, 3, 16, 23, 59, 59, 999999),
        datetime(2025, 3, 25, 8),
        datetime(1969, 12, 31, 23, 30, 0, 500000),
    ],
    "total_amount": [9.5, -12.25, 0.0, 1e15, float("nan"), float("inf"), float("-inf")],
    "date": [date(2025, 3, day) for day in (9, 10, 16, 17, 25)] + [date(1970, 1, 1)],
    "days_since_prior_order": [0, 1, 6, -(2**31)],
    "add_to_cart_order": [1, 2, 3, 0],
    "reordered": [True, False],
}
_DELIVERY_IDS = [-1, 2, 3, 10, 11]
# The blank or null key to inject for each (table, delivery ID), and the delivery with no products.
_MISSING_KEYS = {("products", 2): " ", ("orders", 3): "", ("order_items", 3): None}
_DELIVERY_WITHOUT_PRODUCTS = 10


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        f"raw_{spec.name}": _generate_delivered_rows(spec, rng) for spec in SHOP_TABLES
    }
    tables |= {
        f"curated_{spec.name}": _generate_stored_rows(spec, rng) for spec in SHOP_TABLES
    }
    # One delivery arrives out of order, one exactly at a queried timestamp, and one never arrives.
    tables["deliveries"] = [
        (-1, datetime(2025, 4, 4)),
        (2, datetime(2025, 4, 20)),
        (3, datetime(2025, 4, 19, 12)),
        (11, datetime(2025, 5, 2)),
    ]
    tables["export_log"] = [
        (1, 2, "order_items", 50),
        (2, 2, "order_items", 10),
        (3, 3, "order_items", None),
        (4, 3, "orders", 61),
        (5, 11, "orders", 59),
        (6, 10, "products", 0),
        (7, 2, "Orders", 1),
    ]
    tables["landing_objects"] = _generate_landed_files(rng)
    tables["upload_events"] = _generate_notifications(
        [key for key, _, _ in tables["landing_objects"]], rng
    )
    tables["workbooks"] = []
    return tables


def _generate_text(column: str, rng: random.Random) -> str | None:
    return rng.choice(_TEXT_VALUES[column] if rng.random() < 0.85 else [None, "", "  "])


def _generate_delivered_rows(spec: TableSpec, rng: random.Random) -> list[tuple]:
    records, rows = [], []
    for delivery_id in _DELIVERY_IDS:
        if (spec.name, delivery_id) == ("products", _DELIVERY_WITHOUT_PRODUCTS):
            continue
        for line_no in range(0, 120, 2):
            record = {column: _generate_text(column, rng) for column in spec.columns}
            record[spec.key] = rng.choice(_KEYS[spec.key])
            records.append(
                rng.choice(records) if records and rng.random() < 0.3 else record
            )
            record = dict(records[-1])
            if line_no < 4 and (spec.name, delivery_id) in _MISSING_KEYS:
                record[spec.key] = _MISSING_KEYS[spec.name, delivery_id]
            rows.append((*record.values(), delivery_id, line_no))
    return rng.sample(rows, len(rows))


def _generate_stored_rows(spec: TableSpec, rng: random.Random) -> list[tuple]:
    def generate_value(column: str):
        if column in _STORED_VALUES:
            return rng.choice([*_STORED_VALUES[column], None])
        return _generate_text(column, rng)

    keys = ["", *(key for key in _KEYS[spec.key] if rng.random() < 0.8)]
    return [
        tuple(
            key if column == spec.key else generate_value(column)
            for column in spec.columns
        )
        for key in keys
    ]


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    prefixes = [f"raw-data/shop{number}/" for number in range(8)] + [
        "raw-data/",
        "raw-data//",
        "raw-data/../",
        "raw-data/_new/é 100%20 [a]*/",
        "raw-data/shop1/10:30/raw-data/",
        "raw-data-old/shop1/",
        *(f"archive/2025-04-0{day}_00-00-00/shop1/" for day in range(1, 6)),
    ]
    contents = {
        prefix + spec.file_name: _generate_csv(spec, rng)
        for prefix in prefixes
        for spec in SHOP_TABLES
    }
    contents |= {
        "raw-data/shop1/": "",
        "raw-data/shop1/_DONE": "",
        "raw-data/only/": "",
        "raw-data/only/markers/": "",
        "raw-data/late/Orders.csv": contents["raw-data/shop2/orders.csv"],
        "raw-data/late/my_orders.csv": contents["raw-data/shop2/orders.csv"],
        "raw-data/late/.hidden.csv": "a,b\n1\n,,\n",
        "raw-data/late/products.csv": "product_id,brand,brand\n3,first,second",
        "raw-data/shop6/orders.csv": "",
        "raw-data/shop7/products.csv": "\ufeff\n\nproduct_id,department_id,department,product_name",
    }
    return [
        (key, datetime(2025, 4, 1, microsecond=rng.randrange(4)), content)
        for key, content in contents.items()
    ]


def _generate_csv(spec: TableSpec, rng: random.Random) -> str:
    header = [spec.key, *rng.sample(spec.value_columns, len(spec.value_columns))]
    header = header[:-1] if rng.random() < 0.15 else header
    header += rng.choice([[], [], ["brand"], ["channel", ""], [header[-1]]])
    records = [header]
    for _ in range(rng.randrange(1, 5)):
        key = rng.choice(_IDS) if rng.random() < 0.95 else ""
        record = [
            key,
            *(
                _generate_text(column if column in _TEXT_VALUES else "department", rng)
                for column in header[1:]
            ),
        ]
        records.append(rng.choice([record] * 6 + [record[:2], [*record, "x"], []]))
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _generate_notifications(keys: list[str], rng: random.Random) -> list[tuple]:
    event_names = ["created"] * 6 + ["removed", "Created"]
    event_times = [datetime(2025, 4, 1), datetime(2025, 4, 2)]
    events = [
        (event_id, *map(rng.choice, (event_times, event_names, keys)))
        for event_id in range(200)
    ]
    events += rng.choices(events, k=60)
    return rng.sample(events, len(events))
