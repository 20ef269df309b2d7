"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 48

# Common words in identifiers and placeholders.
DICTIONARY = """
    access account add address admin all and api app auth base buffer build cache call change check
    class client code com config connect content context control core count create current data date
    default delete demo dev dummy enter env error event example factory fake false field file filter
    find for form from get goes group handle header here host html http image index info input
    insert item json key list load local log main manage map message method mode module name new
    node none not null number object option order out page param parse pass path place port private
    process product property provide public put query read redacted remove replace request require
    resource response result sample search secret select server service session set setting size
    source start state status store stream string system table target test text the this time todo
    token true type update url user util valid value version view with word write xxx your
""".split()
# Context words that indicate a credential or a harmless random string, respectively.
CREDENTIAL_WORDS = """
    apikey auth authorization bearer credential credentials key pass passwd password private pwd
    secret token
""".split()
HARMLESS_WORDS = """
    build checksum commit digest etag example fingerprint hash id integrity md order public request
    revision sample sha trace uuid version
""".split()
# Path keywords for config files, and for files that mostly contain example values.
SETTINGS_PATH_WORDS = (
    "conf config credentials deploy env ini properties settings yaml yml".split()
)
EXAMPLE_PATH_WORDS = (
    "doc docs example examples fixtures lock readme sample test tests".split()
)
# Prefixes of common service credentials, private keys and JWTs.
KNOWN_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "-----BEGIN",
    "eyJ",
)

_PRIVATE_KEY = re.compile(
    r"(-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----)"
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]++:([^\s/@]{6,}+)@")
_ASSIGNED_VALUE = re.compile(
    r"""[:=]>?[ \t]*+(?:["']([^\s"']{8,}+)["']|(?!//)([^\s"',;&:=]{8,}+={0,2}))"""
)
_LONG_TOKEN = re.compile(r"(?a)(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{6,}+)*+={0,2})")
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")
_DICTIONARY_WORD = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
# Matches a word in prose or in a snake_case or camelCase identifier.
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEXADECIMAL = re.compile("[0-9a-fA-F]+")
_CONTEXT_WORDS = 3


class Finding(NamedTuple):
    """A candidate secret with its document path and surrounding context."""

    candidate: str
    path: str
    before: str
    after: str


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return spans of private keys, URL passwords, assigned values and long alphanumeric tokens."""
    patterns = (_PRIVATE_KEY, _URL_PASSWORD, _ASSIGNED_VALUE)
    matches = [match for pattern in patterns for match in pattern.finditer(text)]
    if _DIGIT.search(text):
        tokens = _LONG_TOKEN.finditer(text)
        matches += (
            token
            for token in tokens
            if _DIGIT.search(token[0]) and _LETTER.search(token[0])
        )
    return sorted({match.span(match.lastindex) for match in matches})


def iter_findings(text: str | None, path: str | None) -> Iterator[tuple[int, Finding]]:
    """Yield the start offset and ``Finding`` for each candidate in a document."""
    for start, end in find_candidate_spans(text or ""):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Finding(text[start:end], path or "", before, after)


def extract_features(finding: Finding) -> list[float]:
    return [
        *_shape_features(finding.candidate),
        *_transition_features(finding.candidate),
        *_path_features(finding.path),
        *_context_features(finding.before, finding.after),
    ]


def _shape_features(candidate: str) -> list[float]:
    """Return length, dictionary coverage, entropy, character class ratios and format flags."""
    length = max(len(candidate), 1)
    frequencies = [count / length for count in Counter(candidate).values()]
    return [
        length,
        sum(map(len, _DICTIONARY_WORD.findall(candidate.lower()))) / length,
        -sum(freq * math.log2(freq) for freq in frequencies),
        *(
            sum(map(predicate, candidate)) / length
            for predicate in (str.isdigit, str.isupper, str.isalnum)
        ),
        bool(_HEXADECIMAL.fullmatch(candidate)),
        candidate.startswith(KNOWN_PREFIXES),
    ]


def _transition_features(candidate: str) -> list[float]:
    """Return transition rates between adjacent characters.

    The rates cover character class changes, repeated or sequential characters, and vowel/consonant
    alternation.
    """
    char_classes = [
        (char.isdigit(), char.isupper(), char.islower()) for char in candidate
    ]
    bigrams = list(pairwise(candidate.lower()))
    counts = [
        sum(a != b for a, b in pairwise(char_classes)),
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in bigrams),
        sum((a + b).isalpha() and (a in "aeiou") != (b in "aeiou") for a, b in bigrams),
    ]
    return [count / max(len(bigrams), 1) for count in counts]


def _path_features(path: str) -> list[float]:
    parts = set(_split_identifier(path))
    return [
        not parts.isdisjoint(keywords)
        for keywords in (SETTINGS_PATH_WORDS, EXAMPLE_PATH_WORDS)
    ]


def _context_features(before: str, after: str) -> list[float]:
    """Return nearby keyword counts and flags for assignment and URL password delimiters."""
    words_before = _split_identifier(before)
    words_after = _split_identifier(after)
    windows = (
        words_before[-1:],
        words_before[-_CONTEXT_WORDS:],
        words_after[:_CONTEXT_WORDS],
    )
    return [
        *(
            sum(word in keywords for word in window)
            for keywords in (CREDENTIAL_WORDS, HARMLESS_WORDS)
            for window in windows
        ),
        before.rstrip("\"' \t>").endswith((":", "=")),
        before.endswith(":") and after.startswith("@"),
    ]


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(text)]
