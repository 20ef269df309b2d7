"""Tests the CSV readers against Python's csv module on synthetic edge-case files."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartload.sources import csv_blocks, numbered_csv
from cartload.sources.csv_blocks import BLOCK_BYTES, read_blocks
from cartload.sources.csv_export import CsvExports
from cartload.sources.csv_files import find_ragged_records, read_headers, read_rows
from cartload.sources.deliveries import (
    list_deliveries,
    read_deliveries,
    write_deliveries,
)
from cartload.sources.object_store import ObjectStore
from tests.comparison import assert_rows
from tests.helpers import get_query_plan, write_files

COLUMNS = ["a", "b", "c"]
VALUE_FRAGMENTS = [*'x ,"\n\\é\t#\U0001f33f', '""', "\r\n", "\n\n", "NULL"]


def random_value(rng: random.Random) -> str:
    return "".join(rng.choices(VALUE_FRAGMENTS, k=rng.randrange(4)))


def random_file(rng: random.Random) -> str:
    header = rng.choices([*COLUMNS, "A", "", 'x\n"y"'], k=rng.randrange(1, 5))
    records = [
        [random_value(rng) for _ in range(rng.randrange(6))]
        for _ in range(rng.randrange(12))
    ]
    buffer = io.StringIO(newline="")
    for record in [*rng.choice([[], [[]]]), header, *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerow(record)
    body = buffer.getvalue() if rng.random() < 0.5 else buffer.getvalue().rstrip("\r\n")
    return rng.choice(["", "\ufeff"]) + body


def parse(text: str) -> tuple[list[str], list[list[str]]]:
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    rng = random.Random(7)
    edge_cases = [
        "",
        "\ufeff",
        "\n\r\n",
        "a",
        "a\n\n\n\n\n\n\n\n",
        " \n \n",
        f'"{"h" * 9000}",a\n1,2',
    ]
    contents = edge_cases + [random_file(rng) for _ in range(150)]
    return {f"{index}.csv": text for index, text in enumerate(contents)}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory, texts):
    return ObjectStore(spark, write_files(tmp_path_factory.mktemp("csv"), texts)).list()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 64, 7, 1])
def test_rows_are_independent_of_block_size(files, texts, block_bytes):
    expected = []
    for key, text in texts.items():
        header, records = parse(text)
        for record_no, record in enumerate(records, 1):
            by_name = dict(reversed(list(zip(header, record + [""] * len(header)))))
            expected.append(
                (key, record_no, *(by_name.get(name) or None for name in COLUMNS))
            )
    df = read_rows(files, COLUMNS, block_bytes)
    assert_rows(df.select("object_key", "record_no", *COLUMNS), expected)


def test_headers(files, texts):
    expected = [(key, parse(text)[0]) for key, text in texts.items()]
    assert_rows(read_headers(files).select("object_key", "header"), expected)


def test_ragged_records(files, texts):
    expected = [
        (key, record_no, len(header), len(record))
        for key, (header, records) in zip(texts, map(parse, texts.values()))
        for record_no, record in enumerate(records, 1)
        if len(record) != len(header)
    ]
    assert_rows(find_ragged_records(files, block_bytes=50), expected)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    store = ObjectStore(
        spark, write_files(tmp_path, {"big.csv": "a,b\n" + '1,"x\ny"\n' * 20_000})
    )
    blocks = read_blocks(store.list(), block_bytes=1000)
    partition_sizes = blocks.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text")).alias("bytes")
    )
    sizes = [row.bytes for row in partition_sizes.collect()]
    assert sum(sizes) == 8 * 20_000
    assert max(sizes) < 2 * sum(sizes) / spark.sparkContext.defaultParallelism


def test_very_long_fields_and_stray_quotes(spark, tmp_path):
    long_field = 'a"b,' * 250_000
    text = 'a,b\n12" wide,1\n"' + long_field.replace('"', '""') + '",2\n'
    listing = ObjectStore(spark, write_files(tmp_path, {"f.csv": text})).list()
    assert_rows(
        read_rows(listing, ["a", "b"]).select("a", "b"),
        [('12" wide', "1"), (long_field, "2")],
    )


def test_malformed_quoting_parses_identically_across_block_sizes(spark, tmp_path):
    rng = random.Random(11)
    fragments = [*'x,"\n', '"', ',"', '"\n', '12" pizza', "\r\n", '"' * 9]
    texts = {
        f"{n}.csv": "a,b,c\n" + "".join(rng.choices(fragments, k=n % 40))
        for n in range(200)
    }
    listing = ObjectStore(spark, write_files(tmp_path, texts)).list()
    unsplit_rows = read_rows(listing, COLUMNS).collect()
    for block_bytes in (1, 5, 32):
        assert_rows(read_rows(listing, COLUMNS, block_bytes), unsplit_rows)


@pytest.mark.parametrize("stray", ['12" pizza', '"never closed'])
def test_stray_quote_does_not_prevent_block_splitting(spark, tmp_path, stray):
    text = f"a,b\n1,{stray}\n" + "2,x\n" * 5000
    listing = ObjectStore(spark, write_files(tmp_path, {"big.csv": text})).list()
    sizes = [
        len(block.text) for block in read_blocks(listing, block_bytes=1000).collect()
    ]
    assert sum(sizes) == len(text) - len("a,b\n") and max(sizes) <= 1004


def test_numbered_files_use_native_reader_and_match_split_read(
    spark, tmp_path, monkeypatch
):
    rng, texts, expected = random.Random(5), {}, []
    for index in range(12):
        records = [
            [*(random_value(rng) for _ in COLUMNS), line_no] for line_no in range(40)
        ]
        buffer = io.StringIO(newline="")
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = [
            *[[]] * (index % 2),
            [*COLUMNS, "line_no"],
            *records[:9],
            [],
            *records[9:],
        ]
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(lines)
        texts[f"{index}.csv"] = "\ufeff" * (index % 3 == 0) + buffer.getvalue()
        expected += [
            (*(v or None for v in values), line_no) for *values, line_no in records
        ]
    texts["stray.csv"] = (
        'a,b,c,line_no\n12" pizza,"two\nlines",x"",50\n"a"b,"c" ,"d"e",51\nshort\n'
    )

    def read():
        files = list_deliveries(spark, write_files(tmp_path, texts), "orders")
        return read_deliveries(spark, files, COLUMNS).select(*COLUMNS, "line_no")

    unsplit_df = read()
    assert "MapInArrow" not in get_query_plan(
        unsplit_df
    ) and "Scan csv" in get_query_plan(unsplit_df)
    assert_rows(
        unsplit_df.where("line_no <= 50"),
        [*expected, ('12" pizza', "two\nlines", 'x""', 50)],
    )
    unsplit_rows = unsplit_df.collect()
    monkeypatch.setattr(numbered_csv, "ONE_TASK_FILE_BYTES", 0)
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 16)
    assert_rows(read(), unsplit_rows)


def test_unquoted_records_match_between_split_and_unsplit_reads(
    spark, tmp_path, monkeypatch
):
    # Synthetic malformed records: too few or too many fields, padding and control characters.
    rng, fragments = random.Random(6), [*"x7,,, \t\r\0#\\'é\uffff\ufeff", "NULL"]
    lines = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    # A trailing CR would be part of the line terminator, not the record.
    records = "".join(line.rstrip("\r") + "\n" for line in lines)
    source_dir = write_files(tmp_path, {"a.csv": f"a,b,c,line_no\n{records}"})
    files = list_deliveries(spark, source_dir, "orders")
    unsplit_rows = read_deliveries(spark, files, COLUMNS).collect()
    monkeypatch.setattr(numbered_csv, "ONE_TASK_FILE_BYTES", 0)
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 1000)
    assert Counter(read_deliveries(spark, files, COLUMNS).collect()) == Counter(
        unsplit_rows
    )


def test_file_is_split_when_most_cores_would_be_idle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 500)
    text = "a,line_no\n" + "".join(
        f'"two\nlines",{line_no}\n' for line_no in range(500)
    )

    def read(num_files: int):
        source_dir = write_files(
            tmp_path / str(num_files), {f"{n}.csv": text for n in range(num_files)}
        )
        return read_deliveries(
            spark, list_deliveries(spark, source_dir, "orders"), ["a"]
        )

    rows = read(1).select("a", "line_no", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        ("two\nlines", line_no) for line_no in range(500)
    ]
    assert len({partition_id for *_, partition_id in rows}) >= 4
    assert "MapInArrow" not in get_query_plan(read(8))


def test_rows_include_source_file_and_delivery_id_for_any_directory_layout(
    spark, tmp_path
):
    delivery_ids = {
        "a.csv": 0,
        "x/y/a.csv": 0,
        "delivery_id=007/a.csv": 7,
        "delivery_id=-2/a.csv": -2,
        "delivery_id=3/orders/a.csv": 3,
        "delivery_id=4/orders/a.csv": 4,
        "orders/delivery_id=5/a.csv": 5,
        "year=2025/delivery_id=6/a.csv": 6,
        "delivery_id=8/a b.csv": 8,
    }
    files = {key: f"a,line_no\n{key},1\n" for key in delivery_ids}
    listing = list_deliveries(
        spark, write_files(tmp_path / "the [raw] zone", files), "orders"
    )
    expected = [(key, 1, key, delivery_id) for key, delivery_id in delivery_ids.items()]
    assert_rows(read_deliveries(spark, listing, ["a"]), expected)


def test_read_fails_if_file_changed_after_listing(spark, tmp_path):
    listing = ObjectStore(spark, write_files(tmp_path, {"f.csv": "a\n1\n"})).list()
    write_files(tmp_path, {"f.csv": "a\n1\n2\n"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        read_rows(listing, ["a"]).collect()


def test_exported_strings_round_trip_through_both_readers(spark, tmp_path):
    rng = random.Random(3)
    rows = [(str(n), random_value(rng), random_value(rng)) for n in range(300)]
    rows += [(None, None, None), ("lone\rreturn", "", " ")]
    exports = CsvExports(spark, str(tmp_path))
    export_dir = exports.write(
        spark.createDataFrame(rows, "a string, b string, c string")
    )
    expected = [[value or None for value in row] for row in rows]
    assert_rows(exports.read(), expected)
    part_files = ObjectStore(spark, export_dir).list("part-")
    assert_rows(read_rows(part_files, COLUMNS).select(COLUMNS), expected)


@pytest.mark.parametrize("one_task_bytes", [2**20, 0], ids=["whole", "cut"])
def test_delivery_round_trip_preserves_control_characters(
    spark, tmp_path, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(numbered_csv, "ONE_TASK_FILE_BYTES", one_task_bytes)
    rng = random.Random(9)
    fragments = [*VALUE_FRAGMENTS, *"\r\x00\x1a\x85\u2028\ufeff\uffff", "line_no"]
    rows = [
        (
            *("".join(rng.choices(fragments, k=rng.randint(1, 3))) for _ in COLUMNS),
            line_no,
            7,
        )
        for line_no in range(1500)
    ]
    columns = [*COLUMNS, "line_no", "delivery_id"]
    write_deliveries(spark.createDataFrame(rows, columns), f"{tmp_path}/orders")
    actual_df = read_deliveries(spark, list_deliveries(spark, str(tmp_path)), COLUMNS)
    assert_rows(actual_df.select(columns), rows)


def test_typed_values_are_exported_in_source_formats(spark, tmp_path):
    row = (True, -5, datetime(2025, 3, 9, 2, 30, 1, 999999), date(2025, 3, 9), None)
    typed_df = spark.createDataFrame(
        [row], "a boolean, b int, c timestamp_ntz, d date, e boolean"
    )
    CsvExports(spark, str(tmp_path)).write(typed_df.coalesce(1))
    (file,) = Path(tmp_path).rglob("part-*.csv")
    assert file.read_text() == "a,b,c,d,e\nTrue,-5,2025-03-09 02:30:01,2025-03-09,\n"


def test_only_complete_export_replaces_previous_export(spark, tmp_path):
    exports = CsvExports(spark, str(tmp_path))
    exports.write(spark.range(3))
    exports.write(spark.range(5, 6))
    with pytest.raises(Exception, match="broken"):
        exports.write(
            spark.range(1).select(F.raise_error("broken").cast("string").alias("id"))
        )
    assert_rows(exports.read(), [("5",)])
    exports.write(spark.range(0))
    assert exports.read().columns == ["id"] and exports.read().isEmpty()
