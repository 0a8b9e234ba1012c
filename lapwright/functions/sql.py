"""SQL builders for literals, window clauses and sort keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# The dollar sign is escaped because Spark substitutes ${...} in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` pairs, preserving their order."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: str | float | bool | Sequence | None) -> str:
    """Render a Python value as a SQL literal. Strings are escaped, so values taken from the data are safe to pass."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, Sequence):
        return array(map(literal, value))
    return str(value)


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def struct(columns: Iterable[str]) -> str:
    """Build a struct from columns, using the column names as field names."""
    return f"struct({', '.join(columns)})"


def record(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per mapping in ``records``."""
    return f"inline({array(map(record, records))})"


def find_by_key(records: str, key: str) -> str:
    """Return the first struct in the small array ``records`` whose ``key`` field equals the column of that name, or null."""
    return f"get({records}, int(array_position({records}.{key}, {key})) - 1)"


def is_in(value: str, choices: Iterable) -> str:
    """Build an ``IN`` predicate from the Python values in ``choices``, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def over(
    partition: Sequence[str] = (), order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_by = f"PARTITION BY {', '.join(partition)}" if partition else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def nulls_last(*values: str) -> str:
    """Build a struct sort key for ``min_by`` that orders by each of ``values`` with nulls last."""
    return struct(f"isnull({value}), {value}" for value in values)


def join_sorted_distinct(value: str) -> str:
    """Aggregate distinct non-null values into a comma-separated string in ascending order. For low cardinality only."""
    return f"array_join(CAST(sort_array(collect_set({value})) AS ARRAY<STRING>), ', ')"
