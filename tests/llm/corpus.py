"""Helpers for building small synthetic test corpora."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.runtime.frames import literal_frame

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two\x0bWords",
    "É é\u00a0青 \U0001f33f\x00",
]
EDGE_CASE_TEXTS.append("again " * 70_000)
# Column names that collide with the operators' helper columns or need quoting.
CONFLICTING_COLUMNS = (
    "_key _result _salt _best _rate _leaks node first count a.`b".split()
)

_SYLLABLES = [onset + vowel for onset in "bdgklmnrst" for vowel in "aeiou"]


def generate_prose(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))

    return "".join(
        generate_word() + rng.choice([" "] * 9 + [", ", ".\n"])
        for _ in range(num_words)
    ).strip()


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Sequence | None = None
) -> DataFrame:
    """Build documents that cycle through three sources and null. IDs default to 0, 1, 2, etc."""
    rows = [
        (
            ids[n] if ids else n,
            text,
            None,
            ["a", "b", "é", None][n % 4],
            text and len(text) or 0,
        )
        for n, text in enumerate(texts)
    ]
    return literal_frame(spark, rows, DOCUMENT_COLUMNS).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, set]:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = defaultdict(set)
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst] | {src, dst}
            components.update(dict.fromkeys(merged, merged))
    return components
