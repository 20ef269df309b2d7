"""Decompress CSV files once up front so that they can be read as plain CSV.

Spark could decompress on read, but a load reads each file twice, a large file would be parsed by a
single task, and a corrupt file would fail the whole job instead of being rejected.
"""

from collections.abc import Iterator

import pyarrow as pa

from cartload.runtime.scratch import materialize, scratch_location
from cartload.runtime.tasks import expand_rows
from cartload.sources.object_store import Listing, ObjectStore

# Maps each file extension to its Arrow codec name.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_CHUNK_BYTES = 2**22


def detect_codec(key: str) -> str | None:
    return CODECS.get(key.rpartition(".")[2].lower())


def decompress_files(files: Listing) -> Listing:
    """Decompress files to scratch storage under the same keys, setting ``problem`` if corrupt."""
    scratch_store = ObjectStore(files.store.spark, scratch_location(files.store.spark))
    source = files.store.client
    target = scratch_store.client

    def decompress_file(key: str, size: int) -> Iterator[tuple]:
        error = None
        with source.open(key, size) as compressed_file, target.create(
            key
        ) as output_file:
            stream = pa.CompressedInputStream(compressed_file, detect_codec(key))
            while True:
                try:
                    chunk = stream.read(_CHUNK_BYTES)
                except OSError as exc:
                    chunk, error = b"", str(exc)
                if not output_file.write(chunk):
                    break
            bytes_written = output_file.tell()
        yield bytes_written, error

    files_df = files.store.spread(files.objects)
    output_ddl = "written bigint, problem string"
    results_df = expand_rows(
        files_df, decompress_file, ["object_key", "size_bytes"], output_ddl
    ).drop("size_bytes")
    return Listing(
        scratch_store,
        materialize(results_df.withColumnRenamed("written", "size_bytes")),
    )
