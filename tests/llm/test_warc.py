"""All pages and deliberately corrupted archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from cartload.llm.warc import (
    WarcWriter,
    list_archive_files,
    build_page_index,
    read_warc,
)
from cartload.llm.warc_format import decode_records, encode_record
from cartload.runtime.frames import literal_frame
from cartload.sources.object_store import ObjectStore
from tests.comparison import assert_rows
from tests.helpers import write_files
from tests.llm.corpus import with_conflicting_columns

NESTED_WARC_PAYLOAD = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\né\x00"
LARGE_PAYLOAD = random.Random(0).randbytes(2**20).hex()
PAGES = [
    (1, "http://a/é b\r\nWARC-Type: x", NESTED_WARC_PAYLOAD),
    (9, None, NESTED_WARC_PAYLOAD),
    (9, None, NESTED_WARC_PAYLOAD),
    (None, "", NESTED_WARC_PAYLOAD),
    (2, "http://b", None),
    (3, "http://c", ""),
    (-4, "http://d", LARGE_PAYLOAD),
]


def make_pages(spark, rows):
    return literal_frame(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def compute_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_gzip_member(
    block: bytes, length: int | None = None, headers: str = ""
) -> bytes:
    header_text = f"WARC/1.0\r\nWARC-Type: resource\r\n{headers}content-length: {length or len(block)}"
    return gzip.compress(header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def outcomes(content: bytes) -> list:
    records = list(decode_records(io.BytesIO(content), 100))
    assert sum(record.length for record in records) == len(content)
    return [record.error or record.payload for record in records]


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, as_if_large):
    files = WarcWriter().write(
        with_conflicting_columns(make_pages(spark, PAGES)), str(tmp_path)
    )
    record_types = [
        ("revisit", "9"),
        ("response", None),
        ("response", None),
        ("revisit", "9"),
    ]
    record_types += [("revisit", "3"), ("response", None), ("response", None)]
    expected = [
        (page_id and str(page_id), *compute_length_and_digest(html), *record_type, None)
        for (page_id, _, html), record_type in zip(PAGES, record_types)
    ]
    assert_rows(build_page_index(read_warc(files)).drop("url"), expected)


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    WarcWriter(min_revisit_bytes=100, file_bytes=900).write(
        make_pages(spark, PAGES), str(tmp_path)
    )
    write_files(
        tmp_path, {"pages-of-a-lost-attempt.warc.gz": make_gzip_member(b"never read")}
    )
    records = read_warc(list_archive_files(spark, str(tmp_path))).collect()
    assert sorted(r.payload.decode() for r in records) == sorted(
        html or "" for *_, html in PAGES
    )
    assert len({record.object_key for record in records}) > 2
    for record in records:
        member = (tmp_path / record.object_key).read_bytes()[record.offset :][
            : record.length
        ]
        assert gzip.decompress(member).endswith(
            b"\r\n\r\n" + record.payload + b"\r\n\r\n"
        )
    assert "http://a/é%20b%0D%0AWARC-Type:%20x" in [
        r.headers["warc-target-uri"] for r in records
    ]
    with pytest.raises(Exception, match="already exists"):
        WarcWriter().write(make_pages(spark, PAGES), str(tmp_path))


def test_large_payload_is_split_losslessly_into_numbered_chunks(spark, tmp_path):
    html_by_id = {
        "1": LARGE_PAYLOAD,
        "2": NESTED_WARC_PAYLOAD,
        "3": LARGE_PAYLOAD[:600_000],
    }
    pages_df = make_pages(
        spark,
        [(int(page_id), "http://a", html) for page_id, html in html_by_id.items()],
    )
    files = WarcWriter().write(pages_df.coalesce(1), str(tmp_path))
    records = read_warc(files, max_payload_bytes=300_000)
    chunks = sorted(records.collect(), key=lambda row: row.piece)
    for (page_id, html), count in zip(html_by_id.items(), (7, 1, 2)):
        page_chunks = [row for row in chunks if row.headers["page-id"] == page_id]
        assert b"".join(row.payload for row in page_chunks) == html.encode()
        assert [(row.piece, row.pieces) for row in page_chunks] == [
            (n, count) for n in range(count)
        ]
    index = build_page_index(records).select(
        "page_id", "payload_bytes", "payload_digest", "error"
    )
    assert_rows(
        index,
        [
            (page_id, *compute_length_and_digest(html), None)
            for page_id, html in html_by_id.items()
        ],
    )
    assert_rows(read_warc(files, 0).select("payload", "pieces"), [(None, 0)] * 3)


def test_reports_orphaned_revisit_and_corrupt_member(spark, tmp_path):
    revisit = encode_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}, b"", 1
    )
    store = ObjectStore(
        spark, write_files(tmp_path, {"a.gz": revisit + b"junk", "empty.gz": b""})
    )
    errors = build_page_index(read_warc(store.list())).select("error")
    assert_rows(errors, [("no matching response",), ("corrupt gzip member",)])


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_gzip_member(b"abc", length=2), "wrong content length"),
        (make_gzip_member(b"abc", length=99), "wrong content length"),
        (make_gzip_member(b"abc", length=-1), "no content length"),
        (
            make_gzip_member(b"abc", headers="WARC-Block-Digest: sha1:AAAA\r\n"),
            "wrong block digest",
        ),
        (
            make_gzip_member(b"abc", headers="WARC-Payload-Digest: md5:00\r\n"),
            "wrong payload digest",
        ),
        (
            make_gzip_member(b"a", headers="WARC-Block-Digest: x:y\r\n"),
            "unknown block digest algorithm",
        ),
        (make_gzip_member(b"abc")[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (b"x" * 40_000 + b"\x1f\x8b\x08 false start", "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_once_and_continues_reading(damaged, error):
    assert outcomes(
        make_gzip_member(b"before") + damaged + make_gzip_member(b"after")
    ) == [b"before", error, b"after"]


def test_truncated_file_still_yields_complete_records():
    first = make_gzip_member(b"first")
    second = make_gzip_member(b"second")
    for cutoff in range(1, len(second)):
        assert outcomes(first + second[:cutoff]) == [b"first", "truncated gzip member"]


def test_parses_hex_digests_and_folded_headers():
    headers = f"Note: a\r\n b\r\nWARC-Block-Digest: SHA-256:{hashlib.sha256(b'x').hexdigest()}\r\n"
    (record,) = decode_records(io.BytesIO(make_gzip_member(b"x", headers=headers)), 100)
    assert (record.error, record.headers["note"]) == (None, "a b")


def test_verifies_oversized_payload_with_bounded_memory():
    archive = io.BytesIO(encode_record({}, bytes(2**26), 1))
    tracemalloc.start()
    (record,) = decode_records(archive, 100)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (record.error, record.payload, record.payload_bytes) == (None, None, 2**26)
    assert peak_bytes < 2**23
