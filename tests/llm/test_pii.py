"""All PII values and keys in these tests are synthetic."""

import re
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartload.llm.feistel import KeyedPermutation
from cartload.llm.pii import permute_values, pseudonymize, restore
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

KEY = b"a key that is made up for the tests"
PERMUTATION = KeyedPermutation(KEY)
PII_SAMPLES = [
    ("email", "Señora.ruiz+7@mail4.example.com"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("card", "4111111111111111"),
    ("card", "3782 822463 10005"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
    ("date", "31/12/1999"),
    ("date", "3/1/1984"),
    ("date", "1.3.1984"),
    ("date", "1984/02/29"),
    ("date", "09-Feb-1984"),
    ("date", "29 February 1984"),
    ("date", "May 1, 2001"),
    ("date", "June 30, 2001"),
]
NON_PII_SAMPLES = """
    4111111111111112 DE88370400440532013000 666-45-6789 192.0.2.256 192.0.02.1 1.2.3.4.5
    1985-02-29 1850-01-01 x4111111111111111 3.4111111111111111 +12 a@b 4.0
    31/13/1999 0/1/1984 30-Feb-1984
""".split()


def pseudonym(value: str, permute: KeyedPermutation = PERMUTATION) -> str:
    return permute_values(value, permute)[0]


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("bound", [1, 2, 10, 97, 1000])
def test_permutation_is_bijective_and_round_trips(bound):
    permuted = [PERMUTATION(number, bound, "test") for number in range(bound)]
    assert sorted(permuted) == list(range(bound))
    assert [PERMUTATION.inverse()(value, bound, "test") for value in permuted] == list(
        range(bound)
    )


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonyms_are_valid_and_format_preserving(kind, value):
    text = f"青 ({value}).\n{value}"
    pseudonymized, spans = permute_values(text, PERMUTATION)
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in spans
    ] == [(kind, value)] * 2
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert permute_values(pseudonymized, PERMUTATION.inverse()) == (text, spans)
    assert pseudonym(value) != pseudonym(value, KeyedPermutation(KEY + b"!"))


@pytest.mark.parametrize("value", NON_PII_SAMPLES)
def test_invalid_values_are_unchanged(value):
    assert permute_values(value, PERMUTATION) == (value, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value):
        return re.sub(r"\D", "", pseudonym(value))

    assert get_pseudonym_digits("4111-1111-1111-1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (017) 555-0113") == "1" + get_pseudonym_digits(
        "017.555.0113"
    )
    assert pseudonym("Ana@Example.org").lower() == pseudonym("ana@example.org")
    date = datetime.strptime(pseudonym("02/29/1984"), "%m/%d/%Y")
    assert pseudonym("1984-02-29T10:00") == f"{date:%Y-%m-%d}T10:00"
    assert pseudonym("29 Feb 1984") == f"{date:%d %b %Y}"


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("{} BIC MADEUPBB", "BE68 5390 0754 7034"),
        ("{} 250 EUR", "AT61 1904 3002 3457 3201"),
        ("paid in 2024 {}", "4111 1111 1111 1111"),
    ],
)
def test_adjacent_tokens_do_not_prevent_detection(text, value):
    assert (
        pseudonym(text.format(value))
        == text.format(pseudonym(value))
        != text.format(value)
    )


@pytest.mark.parametrize("layout", ["{0.day} {0:%B %Y}", "{0.day}/{0.month}/{0.year}"])
def test_variable_width_date_pseudonyms_do_not_collide(layout):
    dates = [
        layout.format(datetime(2000, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    pseudonyms = list(map(pseudonym, dates))
    assert list(map(shape, pseudonyms)) == list(map(shape, dates))
    assert [pseudonym(date, PERMUTATION.inverse()) for date in pseudonyms] == dates


@given(
    st.lists(
        st.sampled_from([*(value for _, value in PII_SAMPLES), *NON_PII_SAMPLES])
        | st.emails()
    )
)
@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
def test_any_list_of_values_can_be_restored(values):
    text = ", ".join(values)
    assert pseudonym(pseudonym(text), PERMUTATION.inverse()) == text


def test_document_pseudonymization_is_consistent_and_reversible(spark):
    texts = [
        f"{n} words, then {value}" for n in "12" for _, value in PII_SAMPLES
    ] + EDGE_CASE_TEXTS
    texts.append("1" * 300_000 + "@" + "a." * 100_000)
    result_df = pseudonymize(
        with_conflicting_columns(make_documents(spark, texts)), KEY
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [(row.text, row.pii) for row in rows] == [
        permute_values(t, PERMUTATION) for t in texts
    ]
    assert [
        row.text for row in restore(result_df, KEY).orderBy("doc_id").collect()
    ] == texts
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(
        result_df
    ) and KEY.decode() not in get_query_plan(result_df)


def test_rejects_short_key():
    with pytest.raises(ValueError):
        KeyedPermutation(b"short")
