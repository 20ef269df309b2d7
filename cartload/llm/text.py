"""Text tokenization and word hashing. Tasks receive texts as UTF-8 bytes to avoid decoding."""

from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with bytes.split.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Use the same seed as Spark's xxhash64 so the hashes match.
_SEED = 42
# Odd multiplier and shift from the SplitMix64 generator, used to mix all bits of a hash.
_STIR = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
_LONG_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def sanitize_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD so Python can decode the column."""
    return F.make_valid_utf8(F.col(text_col).cast("string"))


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split the text into words, preserving their order."""
    return text.lower().split()


def compute_hashes(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(_SEED)), np.uint64)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a 64-bit value into each hash, element-wise."""
    mixed = (hashes ^ values) * _STIR
    mixed ^= mixed >> _SHIFT
    return mixed


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in input order, and the word count of each text.

    Hashing is vectorized across words, eight bytes at a time, to avoid per-word Python objects.
    """
    buffer = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(buffer, np.uint8)
    in_word = (codes != ord(" ")) & (codes - ord("\t") > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    hashes = lengths.astype(np.uint64) * _STIR
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
        chunks = uint64_view[starts[pending] + offset] & masks
        # Mix twice so the next eight bytes cannot cancel out this chunk's contribution.
        hashes[pending] = combine_hashes(combine_hashes(hashes[pending], chunks), masks)
        pending = np.flatnonzero(lengths > offset + 8)
    long_words = zip(starts[pending], lengths[pending])
    hashes[pending] = compute_hashes(
        buffer[start : start + length] for start, length in long_words
    )

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.diff(np.searchsorted(starts, text_offsets))
