"""PII formats: detection patterns, validation rules and format-preserving permutations."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    forall,
    format_string,
    greatest,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from lapwright.llm.columns import let
from lapwright.llm.feistel import FeistelCipher

# Dates are permuted within the years 1900 to 2099, which span 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_LAST_DAY = "2099-12-31"
_DAY_RADICES = (17, 4297)
# Three in five dates fall after the 12th, so the probability of reaching none in this many steps is below 1e-25.
_MAX_CYCLE_WALK_STEPS = 64

# Countries whose IBANs end in a full group of four, keyed by the number of groups after the check digits (ISO 13616).
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII type. ``pseudonym`` maps a ``pattern`` match to a valid value in the same format, or to null if invalid.

    Every match contains a character from the regex character class ``cue``, so texts without one can be skipped.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    cue: str = "0-9"


def _rewrite_alphanumerics(
    value: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite the ASCII letters and digits of ``value`` as one lowercase string, preserving separators and case.

    A value therefore gets the same pseudonym regardless of its formatting.
    """

    def match_case(new: Column, old: Column) -> Column:
        return when(old.between("A", "Z"), upper(new)).otherwise(new)

    def restore_formatting(new: Column, old: Column) -> Column:
        # Arrays keep this linear in the value's length; each substring call would rescan from the start.
        characters = zip_with(split(new, ""), split(old, ""), match_case)
        parts = zip_with(
            split(value, "[0-9A-Za-z]"),
            characters,
            lambda sep, char: concat_ws("", sep, char),
        )
        return when(new.isNotNull(), array_join(parts, ""))

    alphanumerics = regexp_replace(value, "[^0-9A-Za-z]", "")
    return let(
        alphanumerics,
        lambda old: let(
            let(lower(old), rewrite), lambda new: restore_formatting(new, old)
        ),
    )


def _middle_group_permuter(
    pattern: str, letters: int = 26
) -> Callable[[Column, FeistelCipher], Column]:
    """Return a function that permutes the second of the three capture groups in ``pattern`` and keeps the others."""

    def pseudonymise(value: Column, feistel: FeistelCipher) -> Column:
        prefix, middle, suffix = (
            regexp_extract(value, pattern, group) for group in (1, 2, 3)
        )
        return concat(
            prefix,
            _rewrite_alphanumerics(
                middle, lambda text: feistel.characters(text, letters)
            ),
            suffix,
        )

    return pseudonymise


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(payload), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, 10).cast("string"))


def _permute_card(value: Column, feistel: FeistelCipher) -> Column:
    """Permute a card number that passes the Luhn check, preserving the two-digit network prefix."""

    def rewrite(digits: Column) -> Column:
        prefix = digits.substr(1, 2)
        body = digits.substr(lit(3), length(digits) - 3)
        is_valid = _append_luhn_digit(concat(prefix, body)) == digits
        return when(
            is_valid, let(concat(prefix, feistel.characters(body)), _append_luhn_digit)
        )

    return _rewrite_alphanumerics(value, rewrite)


def _permute_iban(value: Column, feistel: FeistelCipher) -> Column:
    """Permute an IBAN that passes the mod-97 check, preserving the country code."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def build_iban(country: Column, account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_remainder
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    def rewrite(iban: Column) -> Column:
        country = iban.substr(1, 2)
        account = iban.substr(5, 40)
        pseudonym = let(
            feistel.characters(account),
            lambda new_account: build_iban(country, new_account),
        )
        return when(build_iban(country, account) == iban, pseudonym)

    return _rewrite_alphanumerics(value, rewrite)


def _permute_phone(value: Column, feistel: FeistelCipher) -> Column:
    """Permute up to the last ten digits of an 8- to 15-digit number, so it matches with or without a country code."""

    def rewrite(digits: Column) -> Column:
        prefix_len = greatest(length(digits) - 10, value.startswith("+").cast("int"))
        pseudonym = concat(
            digits.substr(lit(1), prefix_len),
            feistel.characters(digits.substr(prefix_len + 1, lit(10))),
        )
        return when(length(digits).between(8, 15), pseudonym)

    return _rewrite_alphanumerics(value, rewrite)


def _permute_ssn(value: Column, feistel: FeistelCipher) -> Column:
    """Permute a valid SSN: an area from 1 to 899 other than 666, and nonzero group and serial numbers."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    return when(is_valid, let(feistel.digits(digits, lit([898, 99, 9999])), format_ssn))


def _permute_ip_address(value: Column, feistel: FeistelCipher) -> Column:
    """Permute an IPv4 address whose octets are all at most 255, preserving each octet's digit count."""
    octets = split(value, r"\.")
    lower_bounds = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    digits = feistel.digits(
        zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    pseudonym = array_join(
        zip_with(digits, lower_bounds, lambda digit, low: (digit + low).cast("string")),
        ".",
    )
    return when(forall(octets, lambda octet: octet.cast("int") <= 255), pseudonym)


def _permute_date(date: Column, feistel: FeistelCipher) -> Column:
    min_date = lit(_FIRST_DAY).cast("date")
    low_radix = _DAY_RADICES[1]
    day_offset = datediff(date, min_date)
    digits = feistel.digits(
        array(floor(day_offset / low_radix), day_offset % low_radix),
        lit(list(_DAY_RADICES)),
    )
    return let(
        digits,
        lambda new: date_add(min_date, (new[0] * low_radix + new[1]).cast("int")),
    )


def date_format(layout: str, from_day: int = 1) -> PiiFormat:
    """Build a format for valid dates in 1900 to 2099, given a ``layout`` of ``yyyy``, ``MM``, ``dd`` and separators.

    Days of the month before ``from_day`` are neither matched nor produced: the permutation is reapplied until the
    result is in range (cycle walking).
    """

    def pseudonymise(value: Column, feistel: FeistelCipher) -> Column:
        fields = (
            value.substr(layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        date = concat_ws("-", *fields).try_cast("date")

        def cycle_walk(current: Column, step: Column) -> Column:
            is_done = (step > 1) & (dayofmonth(current) >= from_day)
            return when(is_done, current).otherwise(_permute_date(current, feistel))

        new_date = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS if from_day > 1 else 1)),
            date,
            cycle_walk,
        )
        formatted = F.date_format(new_date.cast("timestamp_ntz"), layout)
        return when(
            date.between(lit(_FIRST_DAY).cast("date"), lit(_LAST_DAY).cast("date")),
            formatted,
        )

    day_pattern = "|".join(f"{day:02}" for day in range(from_day, 32))
    pattern_parts = (
        "".join(r"\d" if char in "yM" else f"[{char}]" for char in part)
        for part in layout.split("dd")
    )
    return PiiFormat(
        "date", rf"(?=\d)(?:{day_pattern})".join(pattern_parts), pseudonymise
    )


_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
)
# Phone numbers vary in length, so a match must stop before a following card number, SSN or date.
_NEXT_VALUE = (
    r" (?:\d{4}(?:(?: \d{4}){3}(?! \d{4})|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    r"|\d{3}-\d\d-\d{4}"
    r"|\d{4}[-/]\d\d[-/]\d\d|\d\d[-/]\d\d[-/]\d{4})(?!\d)"
)
_INTERNATIONAL_PHONE = (
    r"\+[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6}"
    + rf"(?:(?!{_NEXT_VALUE})[ .-]?\d){{0,6}}"
)
# Don't match a year followed by four digit groups as the first group of a card number.
_GROUPED_CARD = r"(?!20\d\d(?: \d{4}){4})[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
# Without a short final group, the country determines where an IBAN ends; otherwise a following "BIC" would match too.
_FULL_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{groups}}}"
    for groups, codes in _FULL_IBAN_GROUPS.items()
)
_ANY_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_CREDENTIAL_LABEL = r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?"""

# When several patterns match at the same position, the first one listed takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _middle_group_permuter(r"()(.*)(\.[^.]*)"),
        cue="@",
    ),
    PiiFormat("card", rf"[2-6]\d{{12,18}}|{_GROUPED_CARD}", _permute_card),
    PiiFormat("iban", rf"(?=[A-Z]{{2}}\d)(?:{_FULL_IBAN}|{_ANY_IBAN})", _permute_iban),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiFormat(
        "phone", f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}", _permute_phone
    ),
    PiiFormat(
        "ip_address",
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
        _permute_ip_address,
    ),
    date_format("yyyy-MM-dd"),
    date_format("yyyy/MM/dd"),
    date_format("dd.MM.yyyy"),
    # Ambiguous dates are parsed month-first, so a day-first date must stay after the 12th of the month.
    date_format("dd/MM/yyyy", from_day=13),
    date_format("MM/dd/yyyy"),
    date_format("dd-MM-yyyy", from_day=13),
    date_format("MM-dd-yyyy"),
    PiiFormat(
        "credential",
        rf"{_CREDENTIAL_LABEL}[A-Fa-f\d]{{16,}}(?![\w-])",
        _middle_group_permuter(rf"({_CREDENTIAL_LABEL})(.*)()", letters=6),
        cue="=:",
    ),
    PiiFormat(
        "credential",
        rf"AKIA[A-Z\d]{{16}}|{_CREDENTIAL_LABEL}[A-Za-z\d][\w-]{{15,}}",
        _middle_group_permuter(rf"(AKIA|{_CREDENTIAL_LABEL})(.*)()"),
        cue="K=:",
    ),
)
