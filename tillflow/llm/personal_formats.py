"""PII format definitions: how each format is detected, validated, encoded and rendered.

Each format maps its valid values one-to-one to mixed-radix numbers. Any permutation of those
numbers therefore maps valid values to valid values without collisions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.expressions import all_matches, interleave, let, total


@dataclass(frozen=True)
class PiiFormat:
    """One text representation of a PII type. Formats with the same ``kind`` share pseudonyms.

    ``pattern`` matches candidates, which the callables take as input: ``is_valid`` validates one,
    ``places`` and ``radices`` encode it as a mixed-radix number, ``kept`` returns the part to
    preserve, and ``write`` renders new mixed-radix digits in its original layout.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    kept: Callable[[Column], Column] = lambda value: F.lit("")


def _always_valid(value: Column) -> Column:
    return F.lit(True)


def _extract_digits(value: Column) -> Column:
    return all_matches(value, r"\d").cast("array<int>")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return interleave(F.split(value, r"\d"), new_digits.cast("array<string>"))


def _join_digits(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), "")


def _middle_digits(numbers: Column, head: int, tail: int) -> Column:
    return F.slice(numbers, head + 1, F.size(numbers) - head - tail)


def _digit_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    head: int,
    tail: int = 0,
    complete: Callable[[Column], Column] = lambda numbers: numbers,
) -> PiiFormat:
    """Build a format that preserves the first ``head`` digits and permutes the middle ones.

    ``complete`` appends the last ``tail`` digits, such as a check digit.
    """

    def get_prefix(value: Column) -> Column:
        return F.slice(_extract_digits(value), 1, head)

    return PiiFormat(
        kind,
        pattern,
        is_valid,
        places=lambda value: _middle_digits(_extract_digits(value), head, tail),
        radices=lambda value: F.array_repeat(
            F.lit(10), F.size(_extract_digits(value)) - head - tail
        ),
        write=lambda value, places: _replace_digits(
            value, complete(F.concat(get_prefix(value), places))
        ),
        kept=lambda value: _join_digits(get_prefix(value)),
    )


def _luhn_remainder(numbers: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    return total(F.transform(F.reverse(numbers), weight_digit)) % 10


def _with_luhn_digit(numbers: Column) -> Column:
    return F.array_append(
        numbers, (10 - _luhn_remainder(F.array_append(numbers, 0))) % 10
    )


# Preserve the first two digits, which identify the card network. No network prefix looks like a
# year, and matching a year as the first group would miss a card number that follows it.
CARD = _digit_format(
    "card",
    r"(?!20\d\d[ -])[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    head=2,
    tail=1,
    complete=_with_luhn_digit,
)

_SPACED_CARD_LENGTH = 19

# Five digit groups: either of the first two could start a card, and the last starts no other value.
_FIVE_GROUPS = (
    r"(?!20\d\d )[2-6]\d{3} (?!20\d\d )[2-6]\d{3}(?: \d{4}){3}"
    r"(?! \d{4}|[/-]\d|[\w.%+-]{0,60}+@)"
)


def _card_with_extra_group_format(start: int) -> PiiFormat:
    def extract_card(value: Column) -> Column:
        return F.substring(value, start, _SPACED_CARD_LENGTH)

    return PiiFormat(
        CARD.kind,
        _FIVE_GROUPS,
        lambda value: CARD.is_valid(extract_card(value)),
        places=lambda value: CARD.places(extract_card(value)),
        radices=lambda value: CARD.radices(extract_card(value)),
        write=lambda value, places: F.overlay(
            value, CARD.write(extract_card(value), places), start
        ),
        kept=lambda value: CARD.kept(extract_card(value)),
    )


# Only the check digit can determine whether the extra group follows or precedes the card number.
CARDS_WITH_EXTRA_GROUP = (
    _card_with_extra_group_format(1),
    _card_with_extra_group_format(6),
)

# Preserve the first three digits, enough to cover any country code.
INTERNATIONAL_PHONE = _digit_format(
    "phone", r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d(?!-\d)", _always_valid, head=3
)


def _select_by_phone_digit_class(
    value: Column, low_leading: int, high_leading: int, other: int
) -> Column:
    """Map each of the ten national digits to the argument for its digit class.

    Area codes and exchanges starting with 0 or 1 are not in service and stay within that class.
    """

    def select_for_digit(digit: Column, index: Column) -> Column:
        leading = F.when(digit < 2, low_leading).otherwise(high_leading)
        return F.when(index.isin(0, 3), leading).otherwise(other)

    return F.transform(F.slice(_extract_digits(value), -10, 10), select_for_digit)


def _parse_phone(value: Column) -> Column:
    national_digits = F.slice(_extract_digits(value), -10, 10)
    offsets = _select_by_phone_digit_class(value, 0, 2, 0)
    return F.zip_with(national_digits, offsets, lambda digit, offset: digit - offset)


def _format_phone(value: Column, places: Column) -> Column:
    national_digits = F.zip_with(
        places,
        _select_by_phone_digit_class(value, 0, 2, 0),
        lambda digit, offset: digit + offset,
    )
    return _replace_digits(
        value, F.concat(_middle_digits(_extract_digits(value), 0, 10), national_digits)
    )


# Without a country code, match only numbers that could be in service.
AMERICAN_PHONE = PiiFormat(
    "phone",
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
    _always_valid,
    places=_parse_phone,
    radices=lambda value: _select_by_phone_digit_class(value, 2, 8, 10),
    write=_format_phone,
)


def _extract_integers(value: Column) -> Column:
    return all_matches(value, r"\d+").cast("array<int>")


def _parse_social_security(value: Column) -> Column:
    area, group, serial = (_extract_integers(value)[index] for index in range(3))
    return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)


def _format_social_security(value: Column, places: Column) -> Column:
    area = places[0] + 1 + (places[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, places[1] + 1, places[2] + 1)


# No segment can be all zeros, and area numbers 666 and 900 to 999 are never issued.
SOCIAL_SECURITY = PiiFormat(
    "social_security",
    r"\d{3}-\d\d-\d{4}",
    lambda value: value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    places=_parse_social_security,
    radices=lambda value: F.lit([898, 99, 9999]),
    write=_format_social_security,
)


def _select_by_octet_width(octet: Column, *choices: int) -> Column:
    return F.lit(list(choices))[F.length(octet.cast("string")) - 1]


def _format_ip_address(value: Column, places: Column) -> Column:
    octets = F.zip_with(
        _extract_integers(value),
        places,
        lambda octet, offset: _select_by_octet_width(octet, 0, 10, 100) + offset,
    )
    return F.array_join(octets.cast("array<string>"), ".")


# Preserve the number of digits in each octet.
IP_ADDRESS = PiiFormat(
    "ip_address",
    r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
    lambda value: F.array_max(_extract_integers(value)) < 256,
    places=lambda value: F.transform(
        _extract_integers(value), lambda n: n - _select_by_octet_width(n, 0, 10, 100)
    ),
    radices=lambda value: F.transform(
        _extract_integers(value), lambda n: _select_by_octet_width(n, 10, 90, 156)
    ),
    write=_format_ip_address,
)


def _iban_mod97(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(all_matches(rotated, "[0-9A-Z]"), F.lit(0), update_remainder)


def _format_iban(value: Column, places: Column) -> Column:
    def with_checksum(checksum: Column) -> Column:
        return _replace_digits(
            value, F.concat(F.array((checksum / 10).cast("int"), checksum % 10), places)
        )

    return let(98 - _iban_mod97(with_checksum(F.lit(0))), with_checksum)


# Preserve the IBAN's letters and recompute its check digits.
BANK_ACCOUNT = PiiFormat(
    "bank_account",
    r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7} (?=[A-Z]{0,3}\d)[0-9A-Z]{1,4})",
    lambda value: value.rlike("^..(?!00|01|99)") & (_iban_mod97(value) == 1),
    places=lambda value: _middle_digits(_extract_digits(value), 2, 0),
    radices=lambda value: F.array_repeat(F.lit(10), F.size(_extract_digits(value)) - 2),
    write=_format_iban,
    kept=lambda value: F.regexp_replace(value, "[^A-Z]", ""),
)

_MIN_DATE = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_RADICES = [17, 4297]


def _date_format(pattern: str, date_format: str) -> PiiFormat:
    def to_day_offset(value: Column) -> Column:
        return F.datediff(F.try_to_date(value, date_format), F.lit(_MIN_DATE))

    def render_date(value: Column, places: Column) -> Column:
        new_date = F.date_add(F.lit(_MIN_DATE), places[0] * _DAY_RADICES[1] + places[1])
        return F.date_format(new_date, date_format)

    def to_mixed_radix(day_offset: Column) -> Column:
        return F.array(
            (day_offset / _DAY_RADICES[1]).cast("int"), day_offset % _DAY_RADICES[1]
        )

    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).isNotNull(),
        places=lambda value: let(to_day_offset(value), to_mixed_radix),
        radices=lambda value: F.lit(_DAY_RADICES),
        write=render_date,
    )


_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

DATES = (
    _date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _date_format(rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy"),
    _date_format(rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy"),
    _date_format(rf"\d\d?/\d\d?/{_YEAR}", "d/M/yyyy"),
    _date_format(rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy"),
    _date_format(rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
)

_LOCAL_PART_CHAR_PATTERN = r"[0-9A-Za-z](?=.*@)"


def _get_alphabet(char: Column) -> Column:
    letters = F.when(char < "a", ascii_lowercase.upper()).otherwise(ascii_lowercase)
    return F.when(char <= "9", digits).otherwise(letters)


def _transform_local_part_chars(
    function: Callable[[Column], Column], value: Column
) -> Column:
    return F.transform(all_matches(value, _LOCAL_PART_CHAR_PATTERN), function)


def _format_email(value: Column, places: Column) -> Column:
    def replace_char(char: Column, alphabet_index: Column) -> Column:
        return F.substr(_get_alphabet(char), alphabet_index + 1, F.lit(1))

    new_chars = F.zip_with(
        all_matches(value, _LOCAL_PART_CHAR_PATTERN), places, replace_char
    )
    return interleave(F.split(value, _LOCAL_PART_CHAR_PATTERN), new_chars)


# Letters map to letters of the same case and digits map to digits. The domain is preserved.
EMAIL = PiiFormat(
    "email",
    r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    _always_valid,
    places=partial(
        _transform_local_part_chars, lambda char: F.instr(_get_alphabet(char), char) - 1
    ),
    radices=partial(
        _transform_local_part_chars, lambda char: F.length(_get_alphabet(char))
    ),
    write=_format_email,
    kept=lambda value: F.lower(F.substring_index(value, "@", -1)),
)

FORMATS = (
    EMAIL,
    BANK_ACCOUNT,
    *CARDS_WITH_EXTRA_GROUP,
    CARD,
    AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SOCIAL_SECURITY,
    IP_ADDRESS,
    *DATES,
)
