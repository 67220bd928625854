"""Detection patterns, validation and format-preserving permutation for each type of PII.

Each format's function returns the pseudonym for a match, or None if the match fails validation.
It permutes the normalized value, so differences in separators or case don't break linkability.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from itertools import batched
from typing import NamedTuple

from ledgerflow.llm.feistel import Permutation

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

# Month names and date formats for English, German, French and Spanish.
_ENGLISH_MONTHS = "January February March April May June July August September October November December"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = """enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre
    diciembre"""
_WRITTEN_DATE_FORMATS = (
    ("{day} {month} {year}", _ENGLISH_MONTHS.split()),
    ("{month} {day}, {year}", _ENGLISH_MONTHS.split()),
    ("{day}. {month} {year}", _GERMAN_MONTHS.split()),
    ("{day} {month} {year}", _FRENCH_MONTHS.split()),
    ("{day} de {month} de {year}", _SPANISH_MONTHS.split()),
)

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# A credential is preceded by an assignment to a sensitive name or by a known provider prefix.
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
_SECRET_PREFIX = (
    rf"""\w{{0,40}}?{_SECRET_NAME}["']?[ ]{{0,4}}[=:][ ]{{0,4}}["']?"""
    r"|AKIA|gh[opsu]_|sk-|xox[abp]-"
)


class PiiFormat(NamedTuple):
    """A regex without capturing groups, and the function that pseudonymizes its matches."""

    pattern: str
    pseudonym: Callable[[str, Permutation], str | None]


def _permute_email(address: str, permutation: Permutation) -> str:
    """Permute the local part of an email address, preserving the domain."""
    local_part, _, domain = address.partition("@")
    return f"{_permute_alphanumeric(local_part, f'email {domain.lower()}', permutation)}@{domain}"


def _permute_secret(found: str, permutation: Permutation) -> str:
    """Permute a secret, preserving its name or prefix. Hexadecimal values stay hexadecimal."""
    prefix_end = re.match(_SECRET_PREFIX, found).end()
    return found[:prefix_end] + _permute_alphanumeric(
        found[prefix_end:], "secret", permutation
    )


def _permute_iban(found: str, permutation: Permutation) -> str | None:
    """Permute an IBAN, preserving its country code and letters and recomputing the check digits."""

    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + found[:2]
        )
        return f"{98 - int(number) * 100 % 97:02}"

    digits = _extract_digits(found[4:])
    if len(digits) < 6 or compute_check_digits(found[4:]) != found[2:4]:
        return None
    account = _replace_digits(
        found[4:], _permute_digits(digits, f"iban {found[:2]}", permutation)
    )
    return found[:2] + compute_check_digits(account) + account


def _permute_card_number(found: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the first (industry) digit and recomputing the Luhn digit."""
    digits = _extract_digits(found)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(
        digits[1:-1], f"card {digits[0]}", permutation
    )
    return _replace_digits(found, payload + _luhn_check_digit(payload))


def _permute_ssn(found: str, permutation: Permutation) -> str | None:
    def is_valid_ssn(digits: Iterable[str]) -> bool:
        return bool(
            re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", "".join(digits))
        )

    digits = _extract_digits(found)
    if not is_valid_ssn(digits):
        return None
    alphabets = [string.digits] * len(digits)
    return _replace_digits(
        found, permutation.symbols("ssn", digits, alphabets, is_valid_ssn)
    )


def _permute_phone(found: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving its country code.

    Country codes have one digit in zones 1 and 7, and at most three elsewhere.
    """
    digits = _extract_digits(found)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = (1 if digits[0] in "17" else 3) if found[0] == "+" else 0
    return _replace_digits(
        found,
        digits[:prefix_len]
        + _permute_digits(digits[prefix_len:], "phone", permutation),
    )


def _permute_ipv4(found: str, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the digit count of each octet."""
    octets = [int(part) for part in found.split(".")]
    alphabets = [_OCTET_RANGES[len(part)] for part in found.split(".")]
    if any(
        octet not in alphabet for octet, alphabet in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, permutation.symbols("ipv4", octets, alphabets)))


def _permute_ipv6(found: str, permutation: Permutation) -> str | None:
    """Permute an IPv6 address, preserving the first group and all leading zeros.

    This keeps the compressed and expanded forms of an address linkable.
    """
    try:
        IPv6Address(found)
    except ValueError:
        return None
    chars, alphabets = list(found.lower()), {}
    for group in re.compile("[1-9a-f][0-9a-f]*").finditer(
        found.lower(), found.index(":")
    ):
        for idx in range(*group.span()):
            digits = string.digits[1:] if idx == group.start() else string.digits
            alphabets[idx] = digits if chars[idx].isdigit() else "abcdef"
    symbols = [chars[idx] for idx in alphabets]
    for idx, char in zip(
        alphabets, permutation.symbols("ipv6", symbols, [*alphabets.values()])
    ):
        chars[idx] = char
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(found, chars)
    )


def _permute_numeric_date(found: str, permutation: Permutation) -> str | None:
    """Permute a valid yyyy-mm-dd, d.m.yyyy or m/d/yyyy date within 1900 to 2099.

    The day and month of the result are zero-padded to two digits.
    """
    separator = re.search("[-./]", found)[0]
    field_order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    parts = dict(zip(field_order, map(int, found.split(separator)), strict=True))
    new_date = _permute_calendar_day(parts["Y"], parts["m"], parts["d"], permutation)
    return new_date and new_date.strftime(
        separator.join(f"%{part}" for part in field_order)
    )


def _permute_written_date(found: str, permutation: Permutation) -> str | None:
    """Permute a written date to the same date as its numeric form would map to.

    The result keeps the original language, and its day is not zero-padded.
    """
    template, months = next(
        fmt
        for fmt in _WRITTEN_DATE_FORMATS
        if re.fullmatch(_written_date_pattern(*fmt), found)
    )
    day, year = map(int, re.findall("[0-9]+", found))
    month = next(
        number for number, name in enumerate(months, 1) if name in found.split()
    )
    new_date = _permute_calendar_day(year, month, day, permutation)
    return new_date and template.format(
        day=new_date.day, month=months[new_date.month - 1], year=new_date.year
    )


_YEAR_PATTERN = "(?:19|20)[0-9]{2}"


def _written_date_pattern(template: str, months: list[str]) -> str:
    """Build the regex for one written date format."""
    month_pattern = f"(?:{'|'.join(months)})"
    return template.replace(".", "[.]").format(
        day="[0-9]{1,2}", month=month_pattern, year=_YEAR_PATTERN
    )


# Listed in order of precedence for matches that start at the same position.
FORMATS = {
    "email": PiiFormat(
        r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}", _permute_email
    ),
    "secret": PiiFormat(
        rf"(?:{_SECRET_PREFIX})(?=[A-Za-z_/+-]{{0,64}}[0-9])[\w/+-]{{12,}}",
        _permute_secret,
    ),
    "iban": PiiFormat(
        "[A-Z]{2}[0-9]{2}"
        "(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,2}(?: [0-9]{4}){1,5}(?: [0-9]{1,3})?)",
        _permute_iban,
    ),
    "card": PiiFormat(
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _permute_card_number,
    ),
    "ssn": PiiFormat("[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    "ip_address": PiiFormat(
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])", _permute_ipv4
    ),
    "ipv6_address": PiiFormat(
        r"(?<!:)(?i:(?:[23][0-9a-f]{3}|fe80)(?:::?[0-9a-f]{1,4}){1,7})(?!:*\w|\.[0-9])",
        _permute_ipv6,
    ),
    "written_date": PiiFormat(
        "|".join(_written_date_pattern(*fmt) for fmt in _WRITTEN_DATE_FORMATS),
        _permute_written_date,
    ),
    "date": PiiFormat(
        rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}|(?:(?:[0-9]{{1,2}}\.){{2}}|(?:[0-9]{{1,2}}/){{2}}){_YEAR_PATTERN}",
        _permute_numeric_date,
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\)\s?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}(?![-./][0-9]|\) [0-9]{3})",
        _permute_phone,
    ),
}


def _permute_calendar_day(
    year: int, month: int, day: int, permutation: Permutation
) -> date | None:
    try:
        day_offset = date(year, month, day).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    day_offset = permutation.number("date", day_offset, _LAST_DAY - _FIRST_DAY + 1)
    return date.fromordinal(_FIRST_DAY + day_offset)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: Iterable[str]) -> str:
    remaining = iter(digits)
    return re.sub("[0-9]", lambda _: next(remaining), text)


def _permute_digits(digits: str, tweak: str, permutation: Permutation) -> str:
    return f"{permutation.number(tweak, int(digits), 10 ** len(digits)):0{len(digits)}}"


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - idx % 2) for idx, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _permute_alphanumeric(text: str, tweak: str, permutation: Permutation) -> str:
    """Permute letters to letters and digits to digits, in chunks of 64 characters."""

    def is_free_form(chars: Iterable[str]) -> bool:
        return len(text) < 12 or not set(chars) <= set(string.hexdigits)

    permuted = []
    for chunk in batched(text, 64):
        upper_mask = [
            char != char.lower() and char.lower().upper() == char for char in chunk
        ]
        chars = [
            char.lower() if is_upper else char
            for char, is_upper in zip(chunk, upper_mask)
        ]
        if is_free_form(chars):
            alphabets = [_get_alphabet(char) for char in chars]
            chars = permutation.symbols(tweak, chars, alphabets, is_free_form)
        else:
            alphabets = [
                string.digits if char.isdigit() else "abcdef" for char in chars
            ]
            chars = permutation.symbols(tweak, chars, alphabets)
        permuted += (
            char.upper() if is_upper else char
            for char, is_upper in zip(chars, upper_mask)
        )
    return "".join(permuted)


@cache
def _get_alphabet(char: str) -> str:
    """Return the characters of the same class as ``char`` in its block of 128 code points.

    A non-alphanumeric character maps only to itself.
    """

    def classify_char(candidate: str) -> tuple[str, bool, bool]:
        has_upper = (
            candidate != candidate.upper() and candidate.upper().lower() == candidate
        )
        is_upper = (
            candidate != candidate.lower() and candidate.lower().upper() == candidate
        )
        return unicodedata.category(candidate), has_upper, is_upper

    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        candidate
        for candidate in block
        if classify_char(candidate) == classify_char(char)
    )
