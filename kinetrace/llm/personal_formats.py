"""PII formats: detection patterns, validation and format-preserving pseudonymisation."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from kinetrace.llm.feistel import FeistelCipher

DIGIT = re.compile("[0-9]")
# Each letter in an email local part is replaced by one from the same alphabet. The code point ranges
# cover Cyrillic, Hebrew, Arabic, Devanagari, Hiragana, Katakana, Chinese and Korean.
SCRIPTS = (
    (0x0430, 0x045F),
    (0x05D0, 0x05EA),
    (0x0620, 0x064A),
    (0x0904, 0x0939),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "āăąćčďđēėęěğīįľłńňőœřśşšţťūůűųźżžșț",
    "άέήίαβγδεζηθικλμνξοπρστυφχψωόύώ",
    *("".join(map(chr, range(first, last + 1))) for first, last in SCRIPTS),
)
HEX_LETTERS = "abcdef"
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country calling codes have one digit (1 and 7), two digits (listed here) or otherwise three.
CALLING_CODE = re.compile(
    "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)
# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
MONTHS = (
    "january february march april may june july august september october november december"
).split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` returns the pseudonym for a ``pattern`` match, or None if invalid."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _replace_digits(template: str, digits: Iterable[str]) -> str:
    digit_iter = iter(digits)
    return DIGIT.sub(lambda _: next(digit_iter), template)


def _permute_digits(digits: str, shuffler: FeistelCipher, tweak: str) -> str:
    return f"{shuffler.number(int(digits), 10 ** len(digits), tweak):0{len(digits)}d}"


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _rewrite_card(match: re.Match, shuffler: FeistelCipher) -> str | None:
    digits = _extract_digits(match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], shuffler, f"card{digits[0]}")
    return _replace_digits(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _rewrite_iban(match: re.Match, shuffler: FeistelCipher) -> str | None:
    iban = match[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if check_digits != _iban_check_digits(country, account) or not _extract_digits(
        account
    ):
        return None
    digits = _permute_digits(_extract_digits(account), shuffler, f"iban{country}")
    return _replace_digits(
        match[0], _iban_check_digits(country, _replace_digits(account, digits)) + digits
    )


def _rewrite_ssn(match: re.Match, shuffler: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in domain for part, domain in zip(parts, SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*shuffler.choices(parts, SSN_PARTS, "ssn"))


def _rewrite_phone(match: re.Match, shuffler: FeistelCipher) -> str | None:
    digits = _extract_digits(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix = CALLING_CODE.match(digits)[0] if match[0].startswith("+") else digits[:-10]
    national_number = digits[len(prefix) :]
    country_code = prefix or "1"
    domains = [string.digits] * len(national_number)
    # In area codes and North American exchanges, preserve a leading 0 or 1 and map 2-9 to 2-9.
    for pos in (0, 3) if country_code == "1" else (0,):
        domains[pos] = (
            national_number[pos] if national_number[pos] in "01" else string.digits[2:]
        )
    permuted_digits = shuffler.choices(national_number, domains, f"phone{country_code}")
    return _replace_digits(match[0], [*prefix, *permuted_digits])


def _rewrite_ipv4(match: re.Match, shuffler: FeistelCipher) -> str | None:
    fields = match[0].split(".")
    octets = list(map(int, fields))
    domains = [OCTETS_BY_WIDTH[len(field)] for field in fields]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(
        map(str, shuffler.choices(octets, domains, f"ipv4{list(map(len, fields))}"))
    )


def _permute_characters(
    text: str, domains: dict[int, str], shuffler: FeistelCipher, tweak: str
) -> str | None:
    """Jointly permute the characters at the positions in ``domains``, preserving case."""
    if not domains:
        return None
    values = [text[pos].lower() for pos in domains]
    chars = list(text)
    for pos, replacement in zip(
        domains, shuffler.choices(values, [*domains.values()], tweak)
    ):
        chars[pos] = replacement.upper() if text[pos].isupper() else replacement
    return "".join(chars)


def _rewrite_ipv6(match: re.Match, shuffler: FeistelCipher) -> str | None:
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    # Preserve the first group, which identifies the network type, and zeros the notation may omit.
    domains = {
        pos: string.digits[pos == group.start() :] if char.isdigit() else HEX_LETTERS
        for group in [*re.finditer("[^0:][^:]*", match[0])][1:]
        for pos, char in enumerate(group[0], group.start())
    }
    return _permute_characters(match[0], domains, shuffler, "ipv6")


def _rewrite_mac(match: re.Match, shuffler: FeistelCipher) -> str | None:
    domains = {
        pos: string.digits if char.isdigit() else HEX_LETTERS
        for pos, char in enumerate(match[0])
        if char.isalnum()
    }
    return _permute_characters(match[0], domains, shuffler, "mac")


def _rewrite_email(match: re.Match, shuffler: FeistelCipher) -> str | None:
    local_part, _, host = match[0].partition("@")
    domains = {
        pos: alphabet
        for pos, char in enumerate(local_part)
        if char in (char.lower(), char.lower().upper())
        for alphabet in ALPHABETS[: 2 if char.isascii() else None]
        if char.lower() in alphabet
    }
    return _permute_characters(match[0], domains, shuffler, f"email{host.lower()}")


def _rewrite_date(match: re.Match, shuffler: FeistelCipher) -> str | None:
    # Assume MM/DD/YYYY, falling back to DD/MM/YYYY if the first field is greater than 12.
    is_swapped = match[0].startswith(f"{match['month']}/") and int(match["month"]) > 12
    day_group, month_group = ("month", "day") if is_swapped else ("day", "month")
    month = match[month_group]
    is_month_name = month.isalpha()
    is_abbreviated = is_month_name and month.lower() not in MONTHS
    month_names = SHORT_MONTHS if is_abbreviated else MONTHS
    month_no = month_names.index(month.lower()) + 1 if is_month_name else int(month)
    try:
        ordinal = date(int(match["year"]), month_no, int(match[day_group])).toordinal()
    except ValueError:
        return None

    def format_fields(date_index: int) -> dict[str, str]:
        new_date = date.fromordinal(DATE_ORDINALS[date_index])
        name = month_names[new_date.month - 1]
        cased_name = (
            name.upper()
            if month.isupper()
            else name if month.islower() else name.title()
        )
        return {
            "year": str(new_date.year),
            month_group: (
                cased_name if is_month_name else f"{new_date.month:0{len(month)}d}"
            ),
            day_group: f"{new_date.day:0{len(match[day_group])}d}",
        }

    def preserves_format(date_index: int) -> bool:
        fields = format_fields(date_index)
        numeric_groups = [day_group] if is_month_name else [day_group, month_group]
        same_widths = all(
            len(fields[name]) == len(match[name]) for name in numeric_groups
        )
        # The pseudonym must not parse as a different format: month-first, or a full name like May.
        parses_as_full_name = is_abbreviated and fields[month_group].lower() in MONTHS
        return (
            same_widths
            and not (is_swapped and int(fields[day_group]) <= 12)
            and not parses_as_full_name
        )

    if ordinal not in DATE_ORDINALS:
        return None
    fields = format_fields(
        shuffler.number(
            DATE_ORDINALS.index(ordinal), len(DATE_ORDINALS), "date", preserves_format
        )
    )
    text = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (pos - match.start() for pos in match.span(name))
        text = text[:start] + fields[name] + text[end:]
    return text


def _compile_with_boundaries(
    pattern: str, joiners: str = ".-", then: str = r"(?!\w)"
) -> re.Pattern:
    """Compile ``pattern`` with lookarounds that prevent matches inside a longer word or number."""
    ascii_digit_pattern = pattern.replace(r"\d", "[0-9]")
    return re.compile(
        rf"(?<!\w)(?<!\d[{joiners}])(?:{ascii_digit_pattern}){then}(?![{joiners}]\d)"
    )


_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_CARD_PATTERN = r"[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
_NANP_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_CASES = (str.title, str.lower, str.upper)
_MONTH_PATTERN = "|".join(
    case(name) for name in [*MONTHS, *SHORT_MONTHS] for case in _CASES
)
_HEX_PATTERN = "[0-9a-fA-F]"
# Match only global, unique local and link-local addresses, to skip source code like ``add::face``.
_IPV6_PATTERN = rf"(?:[23]{_HEX_PATTERN}|[fF][c-eC-E]){_HEX_PATTERN}{{2}}(?:::?{_HEX_PATTERN}{{1,4}}){{1,7}}+(?:::)?+"
# Exclude six hyphen-separated pairs of decimal digits, which are more likely a timestamp.
_MAC_PATTERN = rf"(?!(?:\d\d-){{5}}\d\d){_HEX_PATTERN}{{2}}([:-])(?:{_HEX_PATTERN}{{2}}\1){{4}}{_HEX_PATTERN}{{2}}"
_NO_PAIR_BEFORE = rf"(?<!\b{_HEX_PATTERN}{{2}}[:-])"
_NO_PAIR_AFTER = rf"(?!\w|[:-]{_HEX_PATTERN}{{2}}\b)"
# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)++"),
        _rewrite_email,
    ),
    PiiFormat("iban", _compile_with_boundaries(_IBAN_PATTERN), _rewrite_iban),
    PiiFormat("card", _compile_with_boundaries(_CARD_PATTERN), _rewrite_card),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ipv4",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}", joiners="."),
        _rewrite_ipv4,
    ),
    PiiFormat(
        "ipv6", _compile_with_boundaries(_IPV6_PATTERN, joiners="."), _rewrite_ipv6
    ),
    PiiFormat(
        "mac",
        _compile_with_boundaries(_NO_PAIR_BEFORE + _MAC_PATTERN, then=_NO_PAIR_AFTER),
        _rewrite_mac,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}([-/]){_MONTH}\2{_DAY}", then=r"(?:(?=T\d)|(?!\w))"
        ),
        _rewrite_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}", joiners="/"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"(?P<month>{_MONTH_PATTERN})\.? {_DAY},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([ -])(?P<month>{_MONTH_PATTERN})\2{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat("phone", _compile_with_boundaries(_NANP_PHONE_PATTERN), _rewrite_phone),
    PiiFormat(
        "phone", _compile_with_boundaries(_INTERNATIONAL_PHONE_PATTERN), _rewrite_phone
    ),
)
