"""Split CSV files into record-aligned blocks so that a large file can be read in parallel.

A line break terminates a record only outside quotes, and a task that starts mid-file does not know
its quote state. Each task therefore first scans its chunk for both possible initial states and
records the chunk's state transition. Composing the transitions gives the actual state, the start
offset of each block and the number of preceding records (Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics", 2019, the two-pass approach). Single-chunk files skip this.

The quote state matches ``functions.csv_text``, so the records do not depend on the split points.
It only changes at an odd-length run of quotes. Inside a quoted field, such a run closes the field.
Outside, it opens one if it is at the start of a field and another such run follows. Otherwise it
is literal text, as in ``12" pizza``.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.runtime.tasks import expand_rows
from cartload.sources.object_store import Listing
from cartload.sources.store_client import StoreClient

BLOCK_BYTES = 16 * 2**20

_MAX_BLOCK_BYTES = 2**30
_HEAD_BYTES = 4096
_MAX_HEAD_BYTES = 2**24
_HEADER = re.compile(
    rb'(?:\r?\n)*+((?:[^"\r\n]++|(?<![^,\n])"(?:[^"]++|"")*+"?|"|\r(?!\n))*+)(\r?\n)?'
)
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def read_headers(listing: Listing) -> DataFrame:
    """Return one row per file with its first record as ``header``, reading only the file's start."""
    client = listing.store.client

    def read_header(key: str, size: int) -> Iterator[tuple]:
        with client.open(key, size) as file:
            yield (_find_header(file)[0],)

    repartitioned_df = listing.store.spread(listing.objects)
    return expand_rows(
        repartitioned_df, read_header, ["object_key", "size_bytes"], "header binary"
    )


def read_blocks(listing: Listing, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per block with its file's ``header``, its ``text`` and ``records_before``."""
    client = listing.store.client
    chunks_df, num_tasks, has_split_files = listing.pieces(block_bytes)
    blocks_df = chunks_df.where(F.col("pieces") == 1).withColumns(
        {
            "start": F.lit(0),
            "end": F.col("size_bytes"),
            "records_before": F.lit(0).cast("bigint"),
        }
    )
    if has_split_files:
        multi_chunk_df = chunks_df.where(F.col("pieces") > 1)
        blocks_df = blocks_df.unionByName(
            _align_to_records(multi_chunk_df, client, block_bytes)
        )
        blocks_df = blocks_df.repartition(num_tasks)
    content_df = expand_rows(
        blocks_df,
        partial(_read_block, client),
        ["object_key", "size_bytes", "start", "end"],
        "header binary, text binary",
    )
    return content_df.drop("piece", "pieces", "start", "end")


def _align_to_records(
    chunks_df: DataFrame, client: StoreClient, piece_bytes: int
) -> DataFrame:
    scanned_df = expand_rows(
        chunks_df,
        partial(_scan_chunk, client, piece_bytes),
        ["object_key", "size_bytes", "piece"],
        "odd_runs bigint, resets boolean, flips int, "
        "first_starts array<bigint>, record_counts array<bigint>",
    )
    file_window = Window.partitionBy("object_key").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_run_chunk = F.max(F.when(F.col("odd_runs") > 0, F.col("piece")))
    cumulative_df = scanned_df.withColumns(
        {
            "flipped": F.coalesce(F.sum("flips").over(preceding_window), F.lit(0)),
            "last_run": last_run_chunk.over(Window.partitionBy("object_key")),
        }
    )
    # Ignore flips before the most recent chunk that resets the quote state.
    flips_before_reset = F.max(F.when(F.col("resets"), F.col("flipped"))).over(
        preceding_window
    )
    starts_in_quotes = (F.col("flipped") - F.coalesce(flips_before_reset, F.lit(0))) % 2
    case_index = starts_in_quotes + F.when(
        F.col("last_run") > F.col("piece"), 0
    ).otherwise(2)
    resolved_df = cumulative_df.withColumn("case", case_index.cast("int")).select(
        *chunks_df.columns,
        F.get("first_starts", "case").alias("start"),
        F.get("record_counts", "case").alias("records"),
    )
    return resolved_df.where(F.col("records") > 0).select(
        *chunks_df.columns,
        "start",
        F.coalesce(F.lead("start").over(file_window), "size_bytes").alias("end"),
        F.coalesce(F.sum("records").over(preceding_window), F.lit(0)).alias(
            "records_before"
        ),
    )


def _find_header(file: pa.NativeFile) -> tuple[bytes, int]:
    """Return the first record and the byte offset just after its line break."""
    length = _HEAD_BYTES
    while True:
        head = file.read_at(min(length, file.size()), 0)
        bom_length = len(codecs.BOM_UTF8) if head.startswith(codecs.BOM_UTF8) else 0
        match = _HEADER.match(head[bom_length:])
        if match[2] or length >= min(file.size(), _MAX_HEAD_BYTES):
            return match[1], bom_length + match.end()
        length *= 4


def _scan_chunk(
    client: StoreClient, piece_bytes: int, key: str, size: int, piece: int
) -> Iterator[tuple]:
    """Compute a chunk's quote state transition and count records starting after its line breaks.

    Each list has four entries: the results for a chunk that starts outside quotes and for one that
    starts inside, then the same two for the case where no later chunk can close a quote.
    """
    with client.open(key, size) as file:
        start = max(piece * piece_bytes, _find_header(file)[1] - 1)
        length = max(min((piece + 1) * piece_bytes, size) - start, 0)
        data = np.frombuffer(_read_with_overlap(file, start, start + length), np.uint8)
    edges = np.flatnonzero(np.diff(data == _QUOTE, prepend=False))
    odd_runs = edges[::2][(edges[1::2] - edges[::2]) % 2 == 1]
    # A quote run belongs to the chunk in which it starts.
    odd_runs = odd_runs[(odd_runs > 0) & (odd_runs <= length)]
    # A run at the start of a field flips the state. Any other run resets it to unquoted.
    at_field_start = np.isin(data[odd_runs - 1], [_COMMA, _LF])
    resets = np.where(at_field_start, 0, np.arange(len(odd_runs)) + 1)
    last_reset = np.maximum.accumulate(np.r_[0, resets])
    flipped = (np.arange(len(odd_runs) + 1) - last_reset) % 2 == 1

    offsets = np.flatnonzero(data[1 : length + 1] == _LF) + 2
    crlf_follows = (
        (data[offsets] == _CR) & (data[offsets + 1] == _LF) & (start + offsets < size)
    )
    offsets = offsets[(data[offsets] != _LF) & ~crlf_follows]
    runs_before = np.searchsorted(odd_runs, offsets)
    quote_masks = [flipped[runs_before], (flipped ^ (last_reset == 0))[runs_before]]
    quote_masks += [
        in_quotes & (runs_before < len(odd_runs)) for in_quotes in quote_masks
    ]
    cases = [offsets[~in_quotes] for in_quotes in quote_masks]
    first_starts = [start - 1 + int(case[0]) if len(case) else None for case in cases]
    yield len(odd_runs), bool(last_reset[-1]), int(flipped[-1]), first_starts, list(
        map(len, cases)
    )


def _read_with_overlap(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read a chunk, the preceding byte and enough lookahead to resolve its last line or quotes."""
    offset, lookahead = max(start - 1, 0), 2
    while True:
        data = file.read_at(min(end + lookahead, file.size()) - offset, offset)
        if end + lookahead >= file.size() or data[end - offset :].strip(b'"'):
            return (b"" if start else b"\n") + data + b"\n\n"
        lookahead *= 16


def _read_block(
    client: StoreClient, key: str, size: int, start: int, end: int
) -> Iterator[tuple]:
    if end - start > _MAX_BLOCK_BYTES:
        raise ValueError(
            f"{key} has a record of about a gigabyte, soon after byte {start}"
        )
    with client.open(key, size) as file:
        header, body_start = _find_header(file)
        start = max(start, body_start)
        yield header, file.read_at(end - start, start) if end > start else b""
