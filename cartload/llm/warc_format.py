"""Encode and decode ``.warc.gz`` files (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_END_OF_RECORD = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase.

    ``error`` is None if the record is complete and its digests match. If the record could not be
    parsed, only ``offset``, ``length`` and ``error`` are set.
    """

    offset: int
    length: int
    error: str | None
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding headers for the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **block_headers}.items()),
    ]
    record = "\r\n".join([*lines, "", ""]).encode() + block + _END_OF_RECORD
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def decode_records(file: BinaryIO, max_payload_bytes: int) -> Iterator[Record]:
    """Decode records sequentially, holding at most one payload in memory.

    Payloads larger than ``max_payload_bytes`` are measured and verified but not retained; read them
    with ``iter_payload_chunks``. Each corrupt byte range is reported once, and decoding resumes at
    the next parseable record.
    """
    offset, pending, corrupt_record = 0, b"", None
    while pending := pending or file.read(_READ_BYTES):
        member = _GzipMemberReader(file, pending)
        try:
            fields = _parse_record(io.BufferedReader(member), max_payload_bytes)
        except (zlib.error, _CorruptRecordError) as error:
            reason = (
                str(error)
                if isinstance(error, _CorruptRecordError)
                else "corrupt gzip member"
            )
            corrupt_record = corrupt_record or Record(offset, 0, reason)
            offset, pending = _seek_member(file, offset + 1), b""
            continue
        if corrupt_record:
            yield corrupt_record._replace(length=offset - corrupt_record.offset)
        pending, corrupt_record = member.unused, None
        end = file.tell() - len(pending)
        yield Record(offset, end - offset, *fields)
        offset = end
    if corrupt_record:
        yield corrupt_record._replace(length=offset - corrupt_record.offset)


def iter_payload_chunks(
    file: BinaryIO, record: Record, chunk_bytes: int
) -> Iterator[bytes]:
    """Re-read a decoded record's payload in chunks, then restore the file position."""
    original_position = file.tell()
    file.seek(record.offset)
    stream = io.BufferedReader(_GzipMemberReader(file, b""))
    *_, payload_bytes = _parse_record_head(stream)
    for start in range(0, payload_bytes, chunk_bytes):
        yield stream.read(min(chunk_bytes, payload_bytes - start))
    file.seek(original_position)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self._file, self._pending = file, pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def unused(self) -> bytes:
        """The bytes read from the file past the end of this member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._file.read(_READ_BYTES)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._inflater.eof:
                raise _CorruptRecordError("truncated gzip member")
        return 0


class _DigestVerifier:
    """Verifies data against an optional digest header such as ``sha1:<base32 or hex>``."""

    def __init__(self, declared_digest: str | None):
        algorithm, _, self._value = (declared_digest or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self._declared = declared_digest is not None
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._hasher = hashlib.new(algorithm) if is_supported else None

    def update(self, data: bytes) -> None:
        if self._hasher:
            self._hasher.update(data)

    def fault(self, digest_kind: str) -> str | None:
        if not self._hasher:
            return f"unknown {digest_kind} digest algorithm" if self._declared else None
        digest = self._hasher.digest()
        encodings = base64.b32encode(digest).decode().rstrip("="), digest.hex().upper()
        return (
            None
            if self._value.upper().rstrip("=") in encodings
            else f"wrong {digest_kind} digest"
        )


def _parse_record_head(stream: BinaryIO) -> tuple[dict[str, str], bytes, int]:
    """Read up to the payload and return the WARC headers, any HTTP headers and the payload size."""
    headers = _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES))
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise _CorruptRecordError("no content length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header_block(stream, min(int(length), _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    return headers, http_head, int(length) - len(http_head)


def _parse_record(stream: BinaryIO, max_payload_bytes: int) -> tuple:
    """Parse and verify one record, returning the ``Record`` fields from ``error`` onwards."""
    headers, http_head, payload_bytes = _parse_record_head(stream)
    remaining = payload_bytes

    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    block_verifier.update(http_head)
    # Skip the payload check for revisits: their digest refers to a payload stored elsewhere.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_verifier = _DigestVerifier(
        None if is_revisit else headers.get("warc-payload-digest")
    )
    sha1, chunks = hashlib.sha1(), []
    while remaining and (chunk := stream.read(min(remaining, 2**20))):
        remaining -= len(chunk)
        for hasher in (block_verifier, payload_verifier, sha1):
            hasher.update(chunk)
        if payload_bytes <= max_payload_bytes:
            chunks.append(chunk)
    if remaining or stream.read(len(_END_OF_RECORD) + 1) != _END_OF_RECORD:
        raise _CorruptRecordError("wrong content length")

    error = block_verifier.fault("block") or payload_verifier.fault("payload")
    payload = b"".join(chunks) if payload_bytes <= max_payload_bytes else None
    return (
        error,
        headers,
        payload,
        payload_bytes,
        base64.b32encode(sha1.digest()).decode(),
    )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes`` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    if not header_block.startswith(b"WARC/"):
        raise _CorruptRecordError("not a WARC record")
    headers, name = {}, None
    for line in header_block.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            headers[name := name.strip().lower()] = value.strip(" \t\r")
    return headers


def _seek_member(file: BinaryIO, position: int) -> int:
    """Seek to the next possible gzip member at or after ``position``, or to EOF if none exists."""
    while True:
        file.seek(position)
        chunk = file.read(_READ_BYTES)
        magic_offset = chunk.find(_GZIP_MAGIC)
        if magic_offset >= 0 or len(chunk) < _READ_BYTES:
            return file.seek(
                position + (magic_offset if magic_offset >= 0 else len(chunk))
            )
        position += len(chunk) - len(_GZIP_MAGIC) + 1
