"""Arithmetic that returns null on division by zero, and comparisons that tolerate floating-point error."""

from collections.abc import Sequence


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def percent_delta(value: str, baseline: str) -> str:
    """Return the percentage change from ``baseline`` to ``value``."""
    return f"100 * (try_divide({value}, {baseline}) - 1)"


def at_nine_decimals(value: str) -> str:
    """Round ``value`` to nine decimal places so that numbers differing only by floating-point error compare equal."""
    return f"(rint(({value}) * 1e9) / 1e9 + 0D)"


def snap_to_zero(value: str) -> str:
    """Replace ``value`` with 0 if it is within floating-point tolerance of zero."""
    return f"if(abs({value}) <= 1e-9, 0D, {value})"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to the range [``low``, ``high``], preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def to_millis(seconds: str) -> str:
    """Convert seconds to integer milliseconds, rounding half away from zero."""
    return f"try_cast({seconds} * 1000 + signum({seconds}) / 2 AS BIGINT)"


def band(value: str, thresholds: Sequence[float | str]) -> str:
    """Return the bucket index of ``value``: 1 plus the number of ``thresholds`` it exceeds, or null for null input."""
    return (
        f"(1 + {' + '.join(f'int({value} > {threshold})' for threshold in thresholds)})"
    )


def sorted_median(values: str) -> str:
    """Return the median of a sorted array, averaging the two middle values, or null if the array is empty."""
    return f"(get({values}, shiftright(size({values}) - 1, 1)) + get({values}, shiftright(size({values}), 1))) / 2"


def small_median(value: str) -> str:
    """Build an exact median aggregate for groups known to be small, such as one driver's laps in one race.

    Use ``operators.quantiles`` for groups that grow with the data.
    """
    return sorted_median(f"sort_array(collect_list(double({value})))")


def significant_bits(value: str, bits: int) -> str:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    Rounding preserves order, so the result can serve as a range bucket without knowing the data distribution.
    """
    scaled = f"({value}) * {2 ** (53 - bits) + 1}D"
    return f"nanvl({scaled} - ({scaled} - ({value})), ({value}) * double('inf'))"
