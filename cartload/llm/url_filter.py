"""URL filtering against large lists of allow and block patterns.

Each rule is indexed by one token that every matching URL must contain, choosing the token that is
least frequent in the input URLs. A URL's tokens are looked up in this inverted index, and regular
expressions are evaluated only for the few candidate rules. The cost per URL is therefore nearly
independent of the number of rules, and pages are never shuffled.
"""

from __future__ import annotations

import fnmatch
import glob
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.columns import apply_batch_udf
from cartload.llm.text import sanitize_utf8
from cartload.runtime.frames import literal_frame, unique_column_name
from cartload.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULES_PER_PASS = 500_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = re.compile("[A-Za-z0-9]+")
# Skip alphanumeric runs next to a wildcard, since they may match only part of a URL token.
_TOKEN_PATTERN = re.compile("(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])")
# Index key for rules with no complete token. These rules are candidates for every URL.
_ANY_URL = ""
# Fields are in precedence order: the greatest struct wins, and 'block' sorts after 'allow'.
_MATCH_SCHEMA = "struct<length: int, verdict: string, rule: string>"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    In both host and path, ``*`` matches any text. The host is lowercase, and an empty host matches
    all hosts.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @classmethod
    def parse(cls, line: str) -> Rule:
        """Parse one line of a rule list, such as ``block example.org/private/``."""
        verdict, pattern = line.split()
        host, slash, rest = pattern.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + rest)

    @property
    def pattern(self) -> str:
        return self.host + self.path

    @property
    def tokens(self) -> set[str]:
        """The tokens that every matching URL must contain."""
        return set(_TOKEN_PATTERN.findall(f"{self.host} {self.path}*"))

    def fits(self, host: str, path: str) -> bool:
        host_pattern, path_pattern = self._expressions
        return bool(host_pattern.match(f".{host}") and path_pattern.match(path))

    @cached_property
    def _expressions(self) -> tuple[re.Pattern, re.Pattern]:
        return _compile_wildcard_pattern(
            f"*.{self.host or '*'}"
        ), _compile_wildcard_pattern(f"{self.path}*")


class RuleIndex:
    """An inverted index of rules, keyed by each rule's least frequent token.

    Tokens are ranked by ``url_counts``, with ties broken by the number of rules containing them.
    """

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        rule_counts = Counter(token for rule in rules for token in rule.tokens)

        def frequency_key(token: str) -> tuple[int, int, str]:
            return url_counts.get(token, 0), rule_counts[token], token

        self._by_token = defaultdict(list)
        for rule in rules:
            self._by_token[
                min(rule.tokens, key=frequency_key, default=_ANY_URL)
            ].append(rule)

    def candidates(self, host: str, path: str) -> Iterator[Rule]:
        for token in {_ANY_URL, *_TOKEN.findall(host + path)}:
            yield from self._by_token.get(token, ())

    def best_match(self, host: str, path: str) -> tuple[int, str, str] | None:
        matching_rules = (
            rule for rule in self.candidates(host, path) if rule.fits(host, path)
        )
        matches = (
            (len(rule.pattern), rule.verdict, rule.pattern) for rule in matching_rules
        )
        return max(matches, default=None)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict`` as columns.

    The host runs from the first '://' to the next '/', '?' or '#', with ASCII letters lowercased.
    The path runs from there to the next '?' or '#'. Both are empty if the URL is null or has no
    '://'. The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rows are classified independently, including
    duplicates.

    Each task holds at most ``rules_per_pass`` rules; longer lists are applied in multiple passes.
    """
    host, path = (
        F.regexp_extract(sanitize_utf8(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    best_match_col = unique_column_name("best", pages)
    classified_df = pages.withColumns(
        {
            "host": F.coalesce(host, F.lit("")),
            "path": F.coalesce(path, F.lit("")),
            best_match_col: F.lit(None).cast(_MATCH_SCHEMA),
        }
    )
    for start in range(0, len(rules), rules_per_pass):
        classified_df = materialize(classified_df) if start else classified_df
        match = _best_match(classified_df, rules[start : start + rules_per_pass])
        classified_df = classified_df.withColumn(
            best_match_col, F.greatest(best_match_col, match)
        )
    verdict = F.coalesce(F.col(best_match_col)["verdict"], F.lit(default))
    return classified_df.withColumns(
        {"rule": F.col(best_match_col)["rule"], "verdict": verdict}
    ).drop(best_match_col)


def _best_match(urls: DataFrame, rules: Sequence[Rule]) -> Column:
    index = RuleIndex(
        rules, _count_urls_by_token(urls, set().union(*(rule.tokens for rule in rules)))
    )
    return apply_batch_udf(
        partial(map, index.best_match), _MATCH_SCHEMA, "host", "path"
    )


def _count_urls_by_token(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """Count the URLs containing each rule token in the current pass."""
    rule_tokens = literal_frame(urls.sparkSession, zip(tokens), "token string")
    url_tokens = F.regexp_extract_all(
        F.concat("host", "path"), F.lit(_TOKEN.pattern), 0
    )
    occurrences = urls.select(F.explode(F.array_distinct(url_tokens)).alias("token"))
    counts = (
        occurrences.join(F.broadcast(rule_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())


def _compile_wildcard_pattern(pattern: str) -> re.Pattern:
    # fnmatch's regexes avoid catastrophic backtracking regardless of the number of wildcards.
    return re.compile(fnmatch.translate("*".join(map(glob.escape, pattern.split("*")))))
