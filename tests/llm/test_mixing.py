import math
from collections import Counter

import pytest

from cartload.llm.mixing import Mixer, weights_by_name, round_robin_weights
from cartload.runtime.frames import literal_frame
from tests.comparison import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def corpus(spark, doc_counts: dict):
    """Build the given number of two-word documents per source, plus a source with no words."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "two\x0cwords\u00a0", source) for doc_id, source in enumerate(sources)
    ]
    rows += [(None, None, "silent"), (-1, " \n", "silent"), (-1, " \n", "silent")]
    return literal_frame(spark, rows, "doc_id bigint, text string, source string")


def test_shortfall_from_exhausted_sources_is_redistributed_by_weight(spark):
    # The two non-ASCII names sort differently by code point than by UTF-16 code unit.
    docs = corpus(spark, {"B": 600, "a": 5, "～": 240, "\U0001f33f": 75, None: 80})
    plan = Mixer(round_robin_weights([1, 2, 3])).plan(docs)
    assert_rows(
        plan.select("source", "source_size", "weight", "target"),
        [
            ("B", 1200, 1.0, 520.0),
            ("a", 10, 2.0, 30.0),
            ("silent", 0, 3.0, 0.0),
            ("～", 480, 1.0, 520.0),
            ("\U0001f33f", 150, 2.0, 450.0),
            (None, 160, 3.0, 480.0),
        ],
    )


def test_copy_counts_use_reproducible_stochastic_rounding(spark, as_if_large):
    docs = with_conflicting_columns(
        corpus(spark, {"hot": 6000, "rare": 1500, None: 900, "off": 50})
    )
    mixer = Mixer(weights_by_name({"hot": 2, "rare": 2, None: 1}))
    quotas = mixer.quotas(docs).collect()
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in quotas
    )
    for source, target in {(row.source, row.target) for row in quotas}:
        sampled_size = sum(
            row.size * row.copies for row in quotas if row.source == source
        )
        assert sampled_size == pytest.approx(target, rel=0.03)

    mixed_rows = mixer.mix(docs.repartition(3)).collect()
    expected = Counter((row.doc_id, n + 1) for row in quotas for n in range(row.copies))
    assert Counter((row.doc_id, row["copy"]) for row in mixed_rows) == expected
    assert_conflicting_columns_preserved(mixed_rows)


def test_plan_caps_rates_for_oversized_budget_and_rejects_negative_weights(spark):
    docs = corpus(spark, {"a": 3, "b": 1})
    plan = Mixer(weights_by_name({}, default=1), total_share=9).plan(docs)
    assert_rows(
        plan.select("source", "rate"), [("a", 3.0), ("b", 3.0), ("silent", 0.0)]
    )
    with pytest.raises(ValueError, match="cannot weigh"):
        Mixer(weights_by_name({"a": -1})).plan(docs)
