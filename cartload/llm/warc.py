"""Write web pages to WARC archives and read records from any WARC archive into a DataFrame.

Each task writes its own files, and each file is read sequentially by a single task. Identical
payloads are deduplicated: one page stores the payload and the others reference it through revisit
records.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.text import encode_utf8, sanitize_utf8
from cartload.llm.warc_format import (
    decode_records,
    encode_record,
    iter_payload_chunks,
    sha1_base32,
)
from cartload.operators.joins import lookup, lookup_narrow
from cartload.runtime.scratch import materialize
from cartload.runtime.tasks import expand_rows
from cartload.sources.object_store import Listing, ObjectStore
from cartload.sources.store_client import StoreClient

MAX_PAYLOAD_BYTES = 2**26
PAGE_ID_HEADER = "Page-ID"

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile("[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "offset bigint, length bigint, error string, headers map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string, piece bigint, pieces bigint"
)


@dataclass(frozen=True)
class WarcWriter:
    """Writes one WARC record per row of ``page_id``, ``url`` and ``html``, including duplicates.

    Null HTML is written as an empty payload and a null URL as 'about:blank'. Spaces and control
    characters in URLs are percent-encoded. Among pages with an identical payload of at least
    ``min_revisit_bytes``, the one with the largest ``page_id`` gets the response record and the
    others get revisit records. If all their IDs are null, they are all written as responses.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    compression_level: int = 6
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def write(self, pages: DataFrame, location: str) -> Listing:
        """Write a new archive and return its file listing. Fails if the archive already exists.

        The manifest is written last and lists only files from successful task attempts, so orphaned
        files from a lost executor are never read.
        """
        store = ObjectStore(pages.sparkSession, location)
        manifest_df = self._with_responses(pages).mapInArrow(
            partial(self._write_files, store.client),
            "object_key string, size_bytes bigint",
        )
        manifest_df.write.parquet(f"{store.uri}/{_MANIFEST}")
        return list_archive_files(pages.sparkSession, location)

    def _with_responses(self, pages: DataFrame) -> DataFrame:
        """Add ``response_id`` to pages with duplicate payloads, grouping only their digests."""
        url = sanitize_utf8("url").alias("url")
        html = encode_utf8("html").alias("html")
        payloads = pages.select("page_id", url, html)
        # Use SHA-256 because the records' SHA-1 digests are vulnerable to collision attacks.
        hashed_df = payloads.withColumn("sha256", F.unhex(F.sha2("html", 256)))
        by_digest = hashed_df.where(F.length("html") >= self.min_revisit_bytes).groupBy(
            "sha256"
        )
        duplicates = by_digest.agg(
            F.max("page_id").alias("response_id"), F.count("*").alias("pages")
        )
        duplicates = materialize(duplicates.where("pages > 1").drop("pages"))
        return lookup_narrow(hashed_df, duplicates, "sha256").drop("sha256")

    def _write_files(
        self, client: StoreClient, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (self._record(*(value.as_py() for value in row)) for row in rows)
        for first_member in members:
            object_key = f"pages-{uuid.uuid4().hex}.warc.gz"
            with pa.BufferedOutputStream(client.create(object_key), 2**20) as file:
                size = file.write(first_member)
                while size < self.file_bytes and (member := next(members, None)):
                    size += file.write(member)
            yield pa.record_batch({"object_key": [object_key], "size_bytes": [size]})

    def _record(self, page_id, url: str | None, html: bytes, response_id) -> bytes:
        digest = sha1_base32(html)
        is_revisit = response_id not in (None, page_id)
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _escape_header_value(url or "about:blank"),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is not None:
            headers[PAGE_ID_HEADER] = _escape_header_value(str(page_id))
        if is_revisit:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = _record_id(response_id, digest)
        block = _HTTP_HEAD % len(html) + (b"" if is_revisit else html)
        return encode_record(headers, block, self.compression_level)


def list_archive_files(spark: SparkSession, location: str) -> Listing:
    """List the files of a completed ``WarcWriter`` archive. Use ``ObjectStore`` for any other."""
    store = ObjectStore(spark, location)
    manifest_reader = spark.read.schema("object_key string, size_bytes bigint")
    return Listing(store, manifest_reader.parquet(f"{store.uri}/{_MANIFEST}"))


def read_warc(files: Listing, max_payload_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Read WARC files into a DataFrame with one row per record.

    Each row has ``object_key``, ``record_type`` and the fields of ``warc_format.Record``.

    A payload larger than ``max_payload_bytes`` is split across ``pieces`` rows, which differ only
    in ``payload`` and the zero-based chunk index ``piece``. Set the limit to zero to return only
    payload sizes and digests. ``pieces`` is zero whenever ``payload`` is null.

    Corrupt data never fails the read or gets silently skipped: it produces a row with an ``error``.
    """
    client = files.store.client

    def read_records(object_key: str, size: int) -> Iterator[tuple]:
        with client.open(object_key, size) as raw:
            file = io.BufferedReader(raw, 2**22)
            for record in decode_records(file, max_payload_bytes):
                if 0 < max_payload_bytes < (record.payload_bytes or 0):
                    num_chunks = len(range(0, record.payload_bytes, max_payload_bytes))
                    for chunk_index, chunk in enumerate(
                        iter_payload_chunks(file, record, max_payload_bytes)
                    ):
                        yield *record._replace(payload=chunk), chunk_index, num_chunks
                else:
                    yield *record, 0, int(record.payload is not None)

    objects = files.objects.select("object_key", "size_bytes")
    partitioned_df = objects.repartition(max(objects.count(), 1))
    records = expand_rows(
        partitioned_df, read_records, partitioned_df.columns, _RECORD_SCHEMA
    ).drop("size_bytes")
    return records.withColumn("record_type", F.col("headers")["warc-type"])


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per page, resolving revisit records to their responses.

    The columns are ``page_id`` (string), the full payload's ``payload_bytes`` and
    ``payload_digest``, ``record_type``, ``refers_to`` (for a revisit, the response's page ID),
    ``url`` and ``error``. Corrupt byte ranges also get a row, and a revisit with no matching
    response has ``error`` set.
    """
    get_header = F.col("headers").getItem
    is_revisit = F.col("record_type") == "revisit"
    first_chunks = records.where("piece = 0")
    pages = materialize(
        first_chunks.where(
            "record_type IN ('response', 'revisit') OR error IS NOT NULL"
        ).select(
            get_header(PAGE_ID_HEADER.lower()).alias("page_id"),
            get_header("warc-record-id").alias("record_id"),
            F.when(is_revisit, get_header("warc-refers-to")).alias("target"),
            get_header("warc-payload-digest").alias("declared"),
            get_header("warc-target-uri").alias("url"),
            *("record_type", "payload_bytes", "payload_digest", "error"),
        )
    )
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest", "declared")
    responses = pages.where(~is_revisit).groupBy(F.col("record_id").alias("target"))
    joined_df = lookup(
        pages,
        materialize(responses.agg(F.max(payload_info).alias("response"))),
        "target",
    )
    is_unmatched = F.isnull("response") | (
        F.col("response.declared") != F.col("declared")
    )
    resolved_info = F.when(is_revisit, F.col("response")).otherwise(payload_info)
    return joined_df.select(
        "page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
        F.coalesce(
            "error", F.when(is_revisit & is_unmatched, "no matching response")
        ).alias("error"),
    )


def _record_id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _escape_header_value(value: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)
