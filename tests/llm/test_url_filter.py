import random
import re

import pytest

from cartload.llm.url_filter import Rule, RuleIndex, classify_urls
from cartload.runtime.frames import literal_frame
from tests.comparison import assert_rows
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

RULES = list(
    map(
        Rule.parse,
        ["allow org/", "block Example.org/en/1", "block /*.exe", "block a.b"],
    )
)
URL_VERDICT_CASES = [
    (
        "HTTP://WWW.Example.ORG/en/17?x#y",
        "www.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/en/1", "example.org", "", None, "allow"),
    ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
    ("x://É\n.org/a\nb://c", "É\n.org", "/a\nb://c", "org/", "allow"),
    ("://org/set/up.exe.txt", "org", "/set/up.exe.txt", "/*.exe", "block"),
    ("://a.b#", "a.b", "", "a.b", "block"),
    ("://a.b\n", "a.b\n", "", None, "allow"),
    ("example.org/en/1", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages(spark, urls):
    return literal_frame(spark, zip(urls), "url string").coalesce(2)


def find_reference_match(rules, host, path):
    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    matches = [
        (len(rule.pattern), rule.verdict, rule.pattern)
        for rule in rules
        if re.fullmatch(rf"(.*\.)?{wildcard_to_regex(rule.host or '*')}", host)
        and re.match(wildcard_to_regex(rule.path), path)
    ]
    return max(matches, default=None)


@pytest.mark.parametrize("rules_per_pass", [100, 2])
def test_parses_urls_and_applies_longest_matching_rule(spark, rules_per_pass):
    urls = with_conflicting_columns(
        make_pages(spark, [row[0] for row in URL_VERDICT_CASES])
    )
    classified_df = classify_urls(urls, RULES, rules_per_pass=rules_per_pass)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        URL_VERDICT_CASES,
    )
    assert_conflicting_columns_preserved(classified_df.collect())
    assert "Exchange" not in get_query_plan(classified_df)


def test_index_lookup_matches_brute_force():
    rng = random.Random(0)

    def generate_text(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            "a" + generate_text("ab.*"),
            "/" + generate_text("ab/*-["),
        )
        for _ in range(150)
    ]
    index = RuleIndex(rules, {"a": 9, "b": 3})
    for _ in range(1000):
        host = generate_text("aab.")
        path = "/" + generate_text("ab/-[")
        assert index.best_match(host, path) == find_reference_match(rules, host, path)


def test_candidates_include_only_rules_indexed_by_url_tokens():
    rules = [Rule("block", f"site{n}.example.com", "/ads/") for n in range(5000)]
    index = RuleIndex(rules, {"com": 900, "example": 800, "ads": 50, "site7": 2})
    assert list(index.candidates("www.site7.example.com", "/ads/1")) == [rules[7]]
    assert not list(index.candidates("other.example.com", "/ads/1"))


def test_block_takes_precedence_on_tie_and_invalid_verdict_is_rejected():
    index = RuleIndex([Rule("block", "org"), Rule("allow", "org")], {})
    assert index.best_match("org", "") == (3, "block", "org")
    with pytest.raises(ValueError):
        Rule.parse("ignore org/")


def test_handles_empty_rules_and_empty_input(spark):
    classified_df = classify_urls(make_pages(spark, ["a://b/"]), [], default="block")
    assert_rows(classified_df, [("a://b/", "b", "/", None, "block")])
    assert classify_urls(make_pages(spark, []), RULES).isEmpty()
