"""Parse feed strings into typed values. Leading and trailing spaces are ignored, and malformed values become null."""

from lapwright.functions.sql import is_in

# Boolean representations used by the feeds.
TRUE_VALUES = ("true", "1", "1.0", "yes", "sim")
FALSE_VALUES = ("false", "0", "0.0", "no", "não", "nao")

# Patterns for valid values. Spark renders very large and very small JSON numbers in scientific notation.
_DECIMAL_PATTERN = r"-?\d+(?:\.\d+(?:E-?\d+)?)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DURATION_PATTERN = r"\d{1,9}(?::[0-5]\d){0,2}\.\d{1,3}"
_LAP_TIME_PATTERN = r"\d{1,9}:[0-5]\d\.\d{3}"


def _extract_and_cast(
    field: str, kind: str, pattern: str, optional_suffix: str = ""
) -> str:
    return rf"try_cast(regexp_extract({field}, r'^ *({pattern})(?:{optional_suffix})? *\z', 1) AS {kind})"


def _duration_to_seconds(value: str) -> str:
    suffixes = (
        f"substring_index(concat('0:0:', {value}), ':', {index})" for index in (-3, -2)
    )
    hours, minutes = (
        f"bigint(substring_index({suffix}, ':', 1))" for suffix in suffixes
    )
    return (
        f"({hours} * 3600 + {minutes} * 60 + double(substring_index({value}, ':', -1)))"
    )


def text(field: str) -> str:
    """Trim leading and trailing spaces. Blank input becomes an empty string, not null."""
    return f"trim({field})"


def integer(field: str, kind: str = "INT") -> str:
    """Parse a non-negative integer that fits the SQL type ``kind``, allowing a zero fractional part."""
    return _extract_and_cast(field, kind, r"\d+", r"\.0+")


def decimal(field: str) -> str:
    """Parse a number with an optional minus sign and fractional part as a double."""
    return _extract_and_cast(field, "DOUBLE", _DECIMAL_PATTERN)


def whole_number(field: str) -> str:
    """Parse an integer-valued JSON number, such as 12.0, as an int."""
    number = decimal(field)
    # Spark only reuses a subexpression in a branch if the condition itself repeats it, so this form parses the string once.
    return f"if({number} = rint({number}), try_cast({number} AS INT), NULL)"


def date(field: str, with_clock: bool = False) -> str:
    """Parse a ``yyyy-MM-dd`` date. If ``with_clock`` is set, accept and discard a trailing time of day."""
    return _extract_and_cast(
        field, "DATE", _DATE_PATTERN, f" {_TIME_PATTERN}" if with_clock else ""
    )


def clock_millis(field: str) -> str:
    """Parse ``HH:mm:ss`` with an optional ``Z`` suffix into milliseconds since midnight."""
    seconds = _duration_to_seconds(f"left(trim({field}), 8)")
    return rf"if({field} RLIKE r'^ *{_TIME_PATTERN}Z? *\z', bigint({seconds} * 1000), NULL)"


def span_millis(field: str) -> str:
    """Parse ``s.fff``, ``m:ss.fff`` or ``h:mm:ss.fff`` into milliseconds. Standard lap times use a positional fast path."""
    lap_time_millis = f"bigint(substring_index({field}, ':', 1)) * 60000 + bigint(replace(substr({field}, -6), '.'))"
    return rf"""CASE
        WHEN {field} RLIKE r'^{_LAP_TIME_PATTERN}\z' THEN {lap_time_millis}
        WHEN {field} RLIKE r'^ *{_DURATION_PATTERN} *\z' THEN bigint(rint({_duration_to_seconds(text(field))} * 1000))
    END"""


def boolean(field: str) -> str:
    """Parse a boolean, number or word as a boolean, ignoring case. JSON literals skip the expensive case folding."""
    normalised = f"lower(trim(string({field})))"
    return f"""CASE
        WHEN string({field}) IN ('true', 'false') THEN string({field}) = 'true'
        WHEN {is_in(normalised, TRUE_VALUES)} THEN true
        WHEN {is_in(normalised, FALSE_VALUES)} THEN false
    END"""
