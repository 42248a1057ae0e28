"""PII type definitions: how each is detected, validated, parsed into digits and formatted."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    decode,
    element_at,
    expr,
    find_in_set,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    left,
    lit,
    overlay,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    size,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    year,
    zip_with,
)

from duetide.llm.expressions import replace_matches, let, extract_matches

_DIGITS = tuple("0123456789")

# Don't match a number inside a word or inside a longer dotted or hyphenated number.
_NUMBER_START_BOUNDARY = "(?<![0-9A-Za-z_])(?<![0-9][.])(?<![0-9]{2}-)"
_NUMBER_END_BOUNDARY = "(?![0-9A-Za-z_]|[.-][0-9])"


@dataclass(frozen=True)
class PiiType:
    """A type of personally identifiable information (PII).

    Attributes:
        name: Label reported in findings. Also used to derive the type's permutation key.
        pattern: Java regex that matches candidates. A match never spans lines.
        read: Parses a candidate into ``digits`` and ``radices``, or null if it is invalid.
        write: Formats replacement digits as a valid value in the candidate's format.
        signs: Prefilter substrings. Every candidate contains at least one, so lines with none
            are skipped.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    signs: Sequence[str] = _DIGITS


def _mixed_radix_number(digits: Column, radices: Column) -> Column:
    return struct(
        digits.cast("array<bigint>").alias("digits"),
        radices.cast("array<bigint>").alias("radices"),
    )


def _extract_integers(text: Column, pattern: str = "[0-9]") -> Column:
    return extract_matches(text, pattern).cast("array<bigint>")


def _decimal_number(digits: Column) -> Column:
    return _mixed_radix_number(digits, array_repeat(lit(10), size(digits)))


def _standalone_pattern(pattern: str) -> str:
    return f"{_NUMBER_START_BOUNDARY}(?:{pattern}){_NUMBER_END_BOUNDARY}"


def _standalone_or_range_pattern(
    pattern: str, end_boundary: str = _NUMBER_END_BOUNDARY
) -> str:
    """Like ``_standalone_pattern``, but also match either end of a hyphenated range."""
    start_boundary = f"(?:{_NUMBER_START_BOUNDARY}|(?<=-)(?<=(?:{pattern})-))"
    return f"{start_boundary}(?:{pattern})(?:{end_boundary}|(?=-(?:{pattern})))"


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(digit)

    weighted = transform(reverse(digits), apply_weight)
    return pmod(
        -aggregate(weighted, lit(0).cast("bigint"), lambda a, b: a + b), lit(10)
    )


# Maximum card length in characters: 19 digits, or four groups of four plus separators.
_CARD_LENGTH = 19
# Valid range for a payment card's first two digits. Rules out sequences of years.
_ISSUER_PREFIX_RANGE = (22, 69)


def _card_digits(text: Column, start: Column) -> Column:
    return _extract_integers(substr(text, start, lit(_CARD_LENGTH)))


def _card_start(text: Column) -> Column:
    """Return the position of the first valid card number, which may start at any digit group."""

    def is_card(digits: Column) -> Column:
        luhn_ok = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
            digits, -1
        )
        return luhn_ok & (10 * digits[0] + digits[1]).between(*_ISSUER_PREFIX_RANGE)

    last_start = greatest(F.length(text) - _CARD_LENGTH + 1, lit(1))
    starts = sequence(lit(1), last_start, lit(5))
    return get(
        F.filter(starts, lambda start: let(_card_digits(text, start), is_card)), 0
    )


def _parse_card(text: Column) -> Column:
    def parse(digits: Column) -> Column:
        return when(
            isnotnull(digits), _decimal_number(F.slice(digits, 3, size(digits) - 3))
        )

    return let(_card_digits(text, _card_start(text)), parse)


def _format_card(text: Column, digits: Column) -> Column:
    def replace_card_at(start: Column) -> Column:
        card = substr(text, start, lit(_CARD_LENGTH))
        payload = concat(F.slice(_extract_integers(card), 1, 2), digits)
        full_number = array_append(payload, _luhn_check_digit(payload))
        return overlay(text, replace_matches(card, "[0-9]", full_number), start)

    return let(_card_start(text), replace_card_at)


# Country codes from the ISO 13616 registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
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


def _iban_pattern() -> str:
    """Build the IBAN regex, using per-country lengths to avoid capturing a trailing amount."""
    country_patterns = [
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback = (
        "[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)"
    )
    return "(?=[A-Z]{2}[0-9])" + _standalone_pattern(
        "|".join([*country_patterns, fallback])
    )


def _iban_remainder(text: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(text, lit(5)), left(text, lit(4)))
    return aggregate(extract_matches(rotated, "[0-9A-Z]"), lit(0), mod97_step)


def _parse_iban(text: Column) -> Column:
    account = _extract_integers(substr(text, lit(5)))
    return when(
        (_iban_remainder(text) == 1) & (size(account) >= 6), _decimal_number(account)
    )


def _format_iban(text: Column, digits: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return let(
        replace_matches(text, "[0-9]", concat(lit([0, 0]), digits)), set_check_digits
    )


# Preserve the country code: up to three digits between the plus sign and a separator. If no
# separator marks the end of the code, only its first digit is preserved.
_PHONE_DIGIT = (
    r"(?<!\+)(?!(?<=\+[0-9])[0-9]{1,2}[^0-9]|(?<=\+[0-9]{2})[0-9][^0-9])[0-9]"
)


def _parse_phone(text: Column) -> Column:
    is_valid = size(_extract_integers(text)).between(8, 15)
    return when(is_valid, let(_extract_integers(text, _PHONE_DIGIT), _decimal_number))


def _parse_ssn(text: Column) -> Column:
    """Parse an SSN. Valid areas are 1-899 except 666; group and serial numbers start at 1."""

    def parse(parts: Column) -> Column:
        area, group, serial = (parts[index] for index in range(3))
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        digits = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)
        return when(is_valid, _mixed_radix_number(digits, lit([898, 99, 9999])))

    return let(_extract_integers(text, "[0-9]+"), parse)


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _find_range(value: Column, ranges: Sequence[range]) -> Column:
    """Return the ``start`` and ``size`` of the range containing ``value``, or null if none does."""
    structs_sql = ", ".join(
        f"struct({span.start} AS start, {len(span)} AS size)" for span in ranges
    )

    def contains_value(span: Column) -> Column:
        return (value - span["start"]).between(0, span["size"] - 1)

    return get(F.filter(expr(f"array({structs_sql})"), contains_value), 0)


def _to_range_offsets(values: Column, ranges: Sequence[range]) -> Column:
    """Encode each value as an offset into its range, so it stays in that range when permuted."""
    return _mixed_radix_number(
        transform(values, lambda value: value - _find_range(value, ranges)["start"]),
        transform(values, lambda value: _find_range(value, ranges)["size"]),
    )


def _from_range_offsets(
    values: Column, digits: Column, ranges: Sequence[range]
) -> Column:
    return zip_with(
        values, digits, lambda value, digit: _find_range(value, ranges)["start"] + digit
    )


# IPv4 octet values with one, two and three digits.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))


def _parse_ipv4(text: Column) -> Column:
    return let(
        _extract_integers(text, "[0-9]+"),
        lambda octets: when(
            array_max(octets) < 256, _to_range_offsets(octets, _OCTET_RANGES)
        ),
    )


def _format_ipv4(text: Column, digits: Column) -> Column:
    octets = _from_range_offsets(
        _extract_integers(text, "[0-9]+"), digits, _OCTET_RANGES
    )
    return replace_matches(text, "[1-9][0-9]*|0(?![0-9])", octets)


def _make_alphabet_pii_type(
    name: str,
    pattern: str,
    alphabets: str,
    signs: Sequence[str],
    head: str = "",
    tail: str = "",
) -> PiiType:
    """Build a PII type that permutes each character within its own alphabet.

    ``alphabets`` lists character ranges, such as ``"0-9 a-f"``. Characters outside them are
    preserved, as are a prefix matching ``head`` and a suffix matching ``tail``.
    """
    ranges = [range(ord(first), ord(last) + 1) for first, _, last in alphabets.split()]
    char_class = f"[{alphabets.replace(' ', '')}]"
    parts_regex = f"^({head})(.*?)({tail})$"

    def to_code_points(text: Column) -> Column:
        chars = extract_matches(regexp_extract(text, parts_regex, 2), char_class)
        return transform(chars, lambda char: F.ascii(char))

    def to_char(code_point: Column) -> Column:
        return decode(unhex(format_string("%04x", code_point)), "UTF-16BE")

    def parse_value(text: Column) -> Column:
        return let(
            to_code_points(text),
            lambda code_points: _to_range_offsets(code_points, ranges),
        )

    def format_value(text: Column, digits: Column) -> Column:
        prefix, body, suffix = (
            regexp_extract(text, parts_regex, group) for group in (1, 2, 3)
        )
        chars = transform(
            _from_range_offsets(to_code_points(text), digits, ranges), to_char
        )
        return concat(prefix, replace_matches(body, char_class, chars), suffix)

    return PiiType(name, pattern, parse_value, format_value, signs)


# The 73,049 days from 1900 to 2099 are encoded as a two-digit mixed-radix number.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Maps each date field to its regex and its printf format over (year, month, day, month name).
_DATE_FIELDS = {
    "yyyy": ("[0-9]{4}", "%1$04d"),
    "mmmm": ("|".join(_MONTHS), "%4$s"),
    "mmm": ("|".join(_SHORT_MONTHS), "%4$.3s"),
    "mm": ("[0-9]{2}", "%2$02d"),
    "m": ("[0-9]{1,2}", "%2$d"),
    "dd": ("[0-9]{2}", "%3$02d"),
    "d": ("[0-9]{1,2}", "%3$d"),
}
_DATE_FIELD = re.compile("|".join(_DATE_FIELDS))


def make_date_pii_type(*formats: str) -> PiiType:
    """Build a PII type for calendar dates from 1900 to 2099.

    Dates are parsed with the first of ``formats`` that yields a valid date. A format consists of
    separators, ``yyyy``, ``mm`` and ``dd``. ``m`` and ``d`` need no leading zero, ``mmmm`` is the
    English month name and ``mmm`` is its three-letter abbreviation.
    """
    high_radix, low_radix = _DAY_RADICES

    def to_regex(fmt: str, group: str) -> str:
        return _DATE_FIELD.sub(
            lambda field: group % _DATE_FIELDS[field[0]][0], re.escape(fmt)
        )

    def parse_date(text: Column, fmt: str) -> Column:
        anchored_regex = f"^{to_regex(fmt, '(%s)')}$"
        fields = {}
        for group_index, name in enumerate(_DATE_FIELD.findall(fmt), start=1):
            field = regexp_extract(text, anchored_regex, group_index)
            if name.startswith("mmm"):
                field = find_in_set(
                    substring(field, 1, 3), lit(",".join(_SHORT_MONTHS))
                )
            fields[name[0]] = field
        day = concat_ws("-", fields["y"], fields["m"], fields["d"]).try_cast("date")
        return when(text.rlike(anchored_regex), day)

    def to_mixed_radix(days: Column) -> Column:
        digits = array(floor(days / low_radix), days % low_radix)
        return when(
            days.between(0, high_radix * low_radix - 1),
            _mixed_radix_number(digits, lit([high_radix, low_radix])),
        )

    def parse_value(text: Column) -> Column:
        day = coalesce(*[parse_date(text, fmt) for fmt in formats])
        return let(date_diff(day, lit(_MIN_DATE)), to_mixed_radix)

    def format_date(text: Column, day: Column) -> Column:
        fields = (
            year(day),
            F.month(day),
            F.day(day),
            element_at(lit(_MONTHS), F.month(day)),
        )

        def try_format(fmt: str) -> Column:
            template = _DATE_FIELD.sub(lambda field: _DATE_FIELDS[field[0]][1], fmt)
            return when(
                isnotnull(parse_date(text, fmt)), format_string(template, *fields)
            )

        return coalesce(*map(try_format, formats))

    def format_value(text: Column, digits: Column) -> Column:
        day = date_add(lit(_MIN_DATE), (digits[0] * low_radix + digits[1]).cast("int"))
        return let(day, lambda day: format_date(text, day))

    date_regex = "|".join(dict.fromkeys(to_regex(fmt, "(?:%s)") for fmt in formats))
    pattern = _standalone_or_range_pattern(
        date_regex, f"(?=T[0-9])|{_NUMBER_END_BOUNDARY}"
    )
    return PiiType("date", f"(?=[0-9A-Z]){pattern}", parse_value, format_value)


_HEX = "[0-9A-Fa-f]"
_HEX_GROUP = f"(?::{_HEX}{{1,4}})"
# Don't match a network address inside a word or a longer run of groups, such as a fingerprint.
_NETWORK_START_BOUNDARY = (
    f"(?={_HEX}{{2,4}}:)(?<![0-9A-Za-z_])(?<!(?<![0-9A-Za-z]){_HEX}{{1,4}}:)"
)
_NETWORK_END_BOUNDARY = "(?![0-9A-Za-z_]|:[:0-9A-Fa-f])"
_FOUR_GROUPS = "[0-9]{4}(?:[ -][0-9]{4}){3}"

# Access keys are detected by a preceding label or by a provider-specific prefix.
_KEY_LABEL = """(?i:key|token|secret|password)["']? ?[:=] ?["']?|Bearer """
_KEY_PREFIX = "gh[opsru]_|hf_|sk-|[rs]k_(?:live|test)_"
_KEY_BODY = (
    "(?=[A-Za-z+/]*+[0-9])(?=[0-9+/]*+[A-Za-z])"
    "[0-9A-Za-z][0-9A-Za-z+/]{15}[0-9A-Za-z+/._-]*+(?![(@])"
)

EMAIL = _make_alphabet_pii_type(
    "email",
    r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}\.){1,8}\p{L}{2,24}",
    "0-9 A-Z a-z À-Ö Ø-Þ ß-ö ø-ÿ Ā-ſ Α-Ρ Σ-Ω ά-ώ Ѐ-Я а-џ",
    signs=("@",),
    tail=r"\.[^.]+",
)
ACCESS_KEY = _make_alphabet_pii_type(
    "access_key",
    f"(?:(?:{_KEY_LABEL})(?!AKIA)|(?<![0-9A-Za-z_-])(?:{_KEY_PREFIX})){_KEY_BODY}"
    "|(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "0-9 A-F G-Z a-f g-z",
    signs=(*_DIGITS, "AKIA"),
    head=f"{_KEY_LABEL}|{_KEY_PREFIX}|AKIA",
)
# Preserve zeros so that compressed and expanded forms of an address get the same pseudonym.
IPV6 = _make_alphabet_pii_type(
    "ipv6",
    f"{_NETWORK_START_BOUNDARY}[23Ff]{_HEX}{{3}}(?=(?::?{_HEX_GROUP}){{2}})"
    f"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}){_NETWORK_END_BOUNDARY}",
    "1-9 A-F a-f",
    signs=(":",),
    head=f"{_HEX}{{4}}",
)
MAC = _make_alphabet_pii_type(
    "mac",
    f"{_NETWORK_START_BOUNDARY}{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}{_NETWORK_END_BOUNDARY}",
    "0-9 A-F a-f",
    signs=(":",),
)
IBAN = PiiType("iban", _iban_pattern(), _parse_iban, _format_iban)
PHONE = PiiType(
    "phone",
    _standalone_pattern(
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        rf"|\+[1-9](?:(?! {_FOUR_GROUPS}(?![ -]?[0-9]{{4}}))(?:[ .-]| ?\(|\) ?)?[0-9]){{7,14}}"
    ),
    _parse_phone,
    lambda text, digits: replace_matches(text, _PHONE_DIGIT, digits),
)
CARD = PiiType(
    "card",
    _standalone_pattern(
        "[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        f"|{_FOUR_GROUPS}(?:(?:[ -][0-9]{{4}}){{1,3}}(?![ -][0-9]{{4}}|/))?"
    ),
    _parse_card,
    _format_card,
)
SSN = PiiType(
    "ssn", _standalone_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _parse_ssn, _format_ssn
)
IPV4 = PiiType(
    "ipv4",
    _standalone_or_range_pattern(r"\.".join(4 * ["[0-9]{1,3}"])),
    _parse_ipv4,
    _format_ipv4,
)
DATE = make_date_pii_type(
    *("yyyy-mm-dd", "yyyy/mm/dd", "dd.mm.yyyy", "dd/mm/yyyy", "mm/dd/yyyy"),
    *("d.m.yyyy", "d/m/yyyy", "m/d/yyyy"),
    *("d mmmm yyyy", "d mmm yyyy", "mmmm d, yyyy", "mmm d, yyyy"),
)

PII_TYPES = (EMAIL, ACCESS_KEY, IPV6, MAC, IBAN, PHONE, CARD, SSN, IPV4, DATE)
