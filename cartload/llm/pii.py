"""Replace PII in text with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the value (see ``feistel`` and ``pii_formats``). The mapping
is deterministic and collision-free across documents, tasks and runs, and needs no lookup table or
shuffle. Anyone with the key can reverse it.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from cartload.llm.columns import apply_batch_udf, with_fields
from cartload.llm.feistel import KeyedPermutation
from cartload.llm.pii_formats import FORMATS
from cartload.llm.text import sanitize_utf8

_PII_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{fmt.pattern})" for kind, fmt in FORMATS.items())
)
# Every PII format contains a digit or "@", while most lines of prose have neither.
_PREFILTER_PATTERN = re.compile("[0-9@]")
_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(
    docs: DataFrame, key: bytes, text: str = "text", spans_column: str = "pii"
) -> DataFrame:
    """Replace PII in the ``text`` column and record each span's ``kind``, ``start`` and ``end``.

    Covers email and IPv4 addresses, IBANs, card, social security and phone numbers, and dates.
    Values that fail checksum or range validation are left unchanged, as is all other text. Spans
    use zero-based character offsets, valid in both input and output. Null text stays null and has
    no spans. Texts are never truncated, and each row is processed separately, including duplicates.

    The key must be at least 16 bytes. It is sent to executors but never appears in a query plan.
    """
    return _permute_pii(docs, KeyedPermutation(key), text, spans_column)


def restore(
    docs: DataFrame, key: bytes, text: str = "text", spans_column: str = "pii"
) -> DataFrame:
    """Reverse ``pseudonymize``.

    PII detection runs again, so a card number that follows another group of four digits is not
    restored if its pseudonym happens to form a valid number with that group.
    """
    return _permute_pii(docs, KeyedPermutation(key).inverse(), text, spans_column)


def permute_values(
    text: str | None, permute: KeyedPermutation
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the text with its PII values permuted, along with their spans."""
    if not text or not _PREFILTER_PATTERN.search(text):
        return text, []
    parts, spans, last_end, offset = [], [], 0, 0
    for line in text.split("\n"):
        for match, pseudonym in (
            _values(line, permute) if _PREFILTER_PATTERN.search(line) else ()
        ):
            start = offset + match.start()
            end = offset + match.end()
            parts += [text[last_end:start], pseudonym]
            spans.append((match.lastgroup, start, end))
            last_end = end
        offset += len(line) + 1
    return "".join([*parts, text[last_end:]]), spans


def _values(line: str, permute: KeyedPermutation) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid match and its pseudonym. A valid match may start inside an invalid one."""
    position = 0
    while match := _PII_PATTERN.search(line, position):
        if pseudonym := FORMATS[match.lastgroup].pseudonym(match[0], permute):
            yield match, pseudonym
        position = match.end() if pseudonym else match.start() + 1


def _permute_pii(
    docs: DataFrame, permute: KeyedPermutation, text: str, spans_column: str
) -> DataFrame:
    permute_batch = partial(map, partial(permute_values, permute=permute))
    return with_fields(
        docs,
        apply_batch_udf(permute_batch, _RESULT_SCHEMA, sanitize_utf8(text)),
        text=text,
        spans=spans_column,
    )
