"""Synthetic labeled findings to bootstrap training until a team has triaged enough of its own.

Real credentials cannot be shipped, so every value is randomly generated in the format of a
credential or a common false positive, then embedded in a realistic line of text.
"""

import random
import string
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from cartload.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    HARMLESS_WORDS,
    KNOWN_PREFIXES,
    SETTINGS_PATH_WORDS,
    EXAMPLE_PATH_WORDS,
    iter_findings,
)
from cartload.runtime.frames import literal_frame

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} {}",
]
_SECRET_SHARE = 0.4


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings labeled with ``is_secret``, for ``SecretScanner.train``."""
    rows = islice(_ExampleGenerator(seed).labelled_findings(), count)
    schema = (
        "candidate string, path string, before string, after string, is_secret boolean"
    )
    return literal_frame(spark, rows, schema)


class _ExampleGenerator(random.Random):
    def labelled_findings(self) -> Iterator[tuple]:
        while True:
            is_secret = self.random() < _SECRET_SHARE
            value, line = self._secret() if is_secret else self._false_alarm()
            text = self.choice(" \n").join([self._prose(), line, self._prose()])
            for _, finding in iter_findings(text, self._path(is_secret)):
                if finding.candidate == value:
                    yield *finding, is_secret

    def _secret(self) -> tuple[str, str]:
        kind = self.choices(["token", "password", "prefixed", "in url"], [9, 3, 6, 1])[
            0
        ]
        if kind == "prefixed":
            value = self._prefixed()
            return value, self.choice([value, self._named(CREDENTIAL_WORDS, value)])
        if kind == "in url":
            value = self._draw(_ALPHANUMERIC, 8, 24)
            return value, f"https://{self._word()}:{value}@{self._word()}.example.com/"
        value = (
            self._token()
            if kind == "token"
            else self._draw(_ALPHANUMERIC + "!#$%*", 10, 20)
        )
        return value, self._named(CREDENTIAL_WORDS, value)

    def _false_alarm(self) -> tuple[str, str]:
        if self.random() < 0.45:
            value = self._token()
            return value, self.choice([value, self._named(HARMLESS_WORDS, value)])
        (generate,) = self.choices(
            [self._identifier, self._placeholder, self._setting], [2, 1, 1]
        )
        value = generate()
        keywords = self.choice(
            [CREDENTIAL_WORDS, CREDENTIAL_WORDS, HARMLESS_WORDS, DICTIONARY]
        )
        return value, value if self.random() < 0.2 else self._named(keywords, value)

    def _named(self, keywords: list[str], value: str) -> str:
        name = "_".join(
            [*self.sample(DICTIONARY, self.randint(0, 1)), self.choice(keywords)]
        )
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice([name, name.upper()]), value
        )

    def _token(self) -> str:
        if self.random() < 0.1:
            return str(uuid.UUID(int=self.getrandbits(128), version=4))
        alphabet = self.choice(
            [_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE32, _BASE64]
        )
        return self._draw(alphabet, 20, 64)

    def _prefixed(self) -> str:
        prefix = self.choice(KNOWN_PREFIXES)
        if prefix.endswith("BEGIN"):
            lines = [self._draw(_BASE64, 64, 64) for _ in range(self.randint(1, 8))]
            return "\n".join(
                [f"{prefix} PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        if prefix.isupper():
            return prefix + self._draw(_BASE32, 16, 16)
        return prefix + self._draw(_ALPHANUMERIC, 20, 80)

    def _identifier(self) -> str:
        count = self.randint(2, 6)
        parts = self.choice(
            [self.sample(DICTIONARY, count), [self._word() for _ in range(count)]]
        )
        convert_case = self.choice([str.lower, str.upper, str.title])
        suffix = self.choice(["", str(self.randint(1, 2030))])
        return (
            self.choice(["", "_", "-", ".", "/"]).join(map(convert_case, parts))
            + suffix
        )

    def _placeholder(self) -> str:
        name = f"{self.choice(['your', 'insert', 'example', 'my'])}_{self.choice(CREDENTIAL_WORDS)}"
        filler = (
            self.choice(["x", "X", "*", "0", "1234567890", "abcdef0123456789"]) * 40
        )
        filler = (
            self.choice(["", "", *KNOWN_PREFIXES[:4]]) + filler[: self.randint(8, 40)]
        )
        return self.choice(
            [f"<{name}>", f"${{{name.upper()}}}", f"{name}_here", filler, filler]
        )

    def _setting(self) -> str:
        numbers = (str(self.randint(0, 2030)) for _ in range(self.randint(3, 5)))
        url = (
            f"https://{self._word()}.example.org/{self._word()}/{self.randint(1, 9999)}"
        )
        return self.choice(
            [self.choice(["", ".", "-"]).join(numbers), url, self._word()]
        )

    def _path(self, is_secret: bool) -> str:
        weights = [3, 1, 6] if is_secret else [2, 2, 6]
        words = self.choices(
            [SETTINGS_PATH_WORDS, EXAMPLE_PATH_WORDS, [self._word()]], weights
        )[0]
        return f"{self._word()}/{self.choice(words)}"

    def _prose(self) -> str:
        words = (self.choice([self._word(), self.choice(DICTIONARY)]) for _ in range(4))
        return " ".join(word for word in words if word not in CREDENTIAL_WORDS)

    def _word(self) -> str:
        syllables = range(self.randint(1, 6))
        onsets = "b ch d g h k l m n nd r s st t th".split()
        return "".join(self.choice(onsets) + self.choice("aeiou") for _ in syllables)

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
