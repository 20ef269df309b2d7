"""PII formats: a detection pattern, validation rule and pseudonymizer for each.

Each pseudonymizer returns the pseudonym, or None if the matched value fails validation. Pseudonyms
are format-preserving: they keep the original length and punctuation and pass the same validation.
"""

import math
import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from cartload.llm.feistel import KeyedPermutation

_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_MONTHS = """
    January February March April May June July August September October November December
""".split()
_MONTH_NUMBERS = {
    name: n for n, month in enumerate(_MONTHS, 1) for name in (month, month[:3])
}
_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_DATE_FIELD = re.compile(r"\w+")
# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_MAX_EMAIL_LENGTH = 254


class PiiFormat(NamedTuple):
    pattern: str
    pseudonym: Callable[[str, KeyedPermutation], str | None]


def _pseudonymize_email(value: str, permute: KeyedPermutation) -> str | None:
    """Pseudonymize all but the top-level domain. Equal domains map to the same pseudonym."""
    if len(value) > _MAX_EMAIL_LENGTH:
        return None
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_permute_alphanumerics(local_part, permute, 'mailbox')}@{_permute_alphanumerics(host, permute, 'host')}.{tld}"


def _pseudonymize_iban(value: str, permute: KeyedPermutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_alphanumerics(account, permute, "iban")
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_card(value: str, permute: KeyedPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the issuer category)."""
    if value[-1] != _luhn_check_digit(value[:-1]):
        return None
    number = value[0] + _permute_alphanumerics(value[1:-1], permute, f"card {value[0]}")
    return number + _luhn_check_digit(number)


def _pseudonymize_ssn(value: str, permute: KeyedPermutation) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        area, group, serial = map(int, number.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    return (
        _permute_alphanumerics(value, permute, "ssn", is_valid_ssn)
        if is_valid_ssn(value)
        else None
    )


def _pseudonymize_phone(value: str, permute: KeyedPermutation) -> str | None:
    """Pseudonymize a phone number, preserving +1 or the first two digits of other country codes."""
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    prefix_length = 2 if value.startswith("+1") else 3 if value.startswith("+") else 0
    return value[:prefix_length] + _permute_alphanumerics(
        value[prefix_length:], permute, "phone"
    )


def _pseudonymize_ip_address(value: str, permute: KeyedPermutation) -> str | None:
    def is_valid_ip(text: str) -> bool:
        return all(int(octet) in _OCTETS[len(octet)] for octet in text.split("."))

    return (
        _permute_alphanumerics(value, permute, "ip", is_valid_ip)
        if is_valid_ip(value)
        else None
    )


def _pseudonymize_date(value: str, permute: KeyedPermutation) -> str | None:
    """Map a date from 1900 to 2099 to another date with the same field order and widths.

    Layouts that can represent any date, such as 1984-02-29 and 29 Feb 1984, map to the same date.
    Others, such as 1.3.1984 and 1 March 1984, are permuted within the dates they can represent.
    """
    fields = _parse_date_fields(value)
    try:
        parsed_date = date(
            *(_MONTH_NUMBERS.get(fields[part]) or int(fields[part]) for part in "ymd")
        )
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed_date < _END_DAY:
        return None
    template = _DATE_FIELD.sub("{}", value)

    def format_date(number: int) -> str:
        date_parts = dict(zip("ymd", (_FIRST_DAY + timedelta(number)).timetuple()))
        return template.format(
            *(
                _format_date_field(field, date_parts[part])
                for part, field in fields.items()
            )
        )

    def get_layout(text: str) -> list[tuple[str, int]]:
        return [(part, len(field)) for part, field in _parse_date_fields(text).items()]

    layout = get_layout(value)
    num_days = (_END_DAY - _FIRST_DAY).days
    number = permute(
        (parsed_date - _FIRST_DAY).days,
        num_days,
        "date",
        lambda n: get_layout(format_date(n)) == layout,
    )
    return format_date(number)


def _parse_date_fields(value: str) -> dict[str, str]:
    """Return the y, m and d fields in input order. Ambiguous slash dates are read month first."""
    fields = _DATE_FIELD.findall(value)
    if fields[0].isalpha():
        order = "mdy"
    elif len(fields[0]) == 4:
        order = "ymd"
    else:
        order = "mdy" if "/" in value and int(fields[0]) <= 12 else "dmy"
    return dict(zip(order, fields))


def _format_date_field(field: str, number: int) -> str:
    """Format ``number`` like ``field``: zero-padded, or as an abbreviated or full month name."""
    if field.isdigit():
        return str(number).zfill(len(field))
    return _MONTHS[number - 1][:3] if len(field) == 3 else _MONTHS[number - 1]


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths avoid matching a trailing uppercase word."""
    country_patterns = [
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"


def _with_token_boundaries(pattern: str) -> str:
    """Wrap the pattern so that it does not match inside a longer word or number."""
    return rf"(?a:(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d))"


# Order matters: if several formats match at the same position, the first takes precedence.
FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}", _pseudonymize_email
    ),
    "iban": PiiFormat(_with_token_boundaries(_iban_pattern()), _pseudonymize_iban),
    "card": PiiFormat(
        _with_token_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(_with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "phone": PiiFormat(
        _with_token_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,12}"
        ),
        _pseudonymize_phone,
    ),
    "ip_address": PiiFormat(
        _with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "date": PiiFormat(
        _with_token_boundaries(
            r"\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}|\d{4}/\d\d/\d\d"
            rf"|\d\d?[ -]{_MONTH}[ -]\d{{4}}|{_MONTH} \d\d?, \d{{4}}"
        )
        + r"|(?a:\b\d{4}-\d\d-\d\d(?!\d))",
        _pseudonymize_date,
    ),
}


def _permute_alphanumerics(
    text: str,
    permute: KeyedPermutation,
    domain: str,
    is_valid: Callable[[str], bool] | None = None,
) -> str:
    """Permute all letters and digits together as a single mixed-radix integer."""
    alphabets = [_alphabet(character) for character in text]
    number = 0
    for character, alphabet in zip(text, alphabets):
        number = number * len(alphabet) + alphabet.index(character)

    def decode(encoded: int) -> str:
        characters = []
        for alphabet in reversed(alphabets):
            encoded, index = divmod(encoded, len(alphabet))
            characters.append(alphabet[index])
        return "".join(reversed(characters))

    validator = is_valid and (lambda encoded: is_valid(decode(encoded)))
    return decode(permute(number, math.prod(map(len, alphabets)), domain, validator))


def _alphabet(character: str) -> str:
    """Return the possible replacements for a character.

    Alphanumerics stay within their Unicode category and range of 128 code points. Other characters
    map only to themselves.
    """
    if not character.isalnum():
        return character
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    range_start = ord(character) & ~127
    category = unicodedata.category(character)
    candidates = map(chr, range(range_start, range_start + 128))
    return "".join(
        char for char in candidates if unicodedata.category(char) == category
    )


def _luhn_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return str(
        -(sum(sum(divmod(2 * d, 10)) for d in digits[::2]) + sum(digits[1::2])) % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    digits = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(digits) * 100 % 97:02d}"
