"""Data quality checks, evaluated up front in one job or as row-level assertions in the job that reads the data."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwright.functions.sql import literal, named_columns, explode_records, over
from lapwright.operators.frames import union_all

log = logging.getLogger(__name__)

_UNLIMITED_ROWS = 2**63 - 1


class CheckFailed(Exception):
    """Raised when the data violates a constraint that the job depends on."""


@dataclass(frozen=True)
class Check:
    """A constraint that limits the row count per key; rows over the limit are violations.

    ``claims`` holds the key columns, ``_rows`` and ``_allowed``. This common schema covers uniqueness, foreign keys and
    row conditions, so any number of checks share a single aggregation.
    """

    name: str
    claims: DataFrame


def check_unique(name: str, df: DataFrame, key: Sequence[str]) -> Check:
    """Build a uniqueness check that counts every row after the first per key as a violation."""
    return Check(name, df.selectExpr(*key, "1L AS _rows", "1L AS _allowed"))


def check_foreign_key(
    name: str,
    child: DataFrame,
    parent: DataFrame,
    key: Sequence[str],
    weight: str = "1L",
) -> Check:
    """Build a foreign key check that counts ``weight`` violations per orphaned child row."""
    child_keys_df = child.selectExpr(*key, f"{weight} AS _rows", "0L AS _allowed")
    return Check(
        name, child_keys_df.union(parent.selectExpr(*key, "0L", f"{_UNLIMITED_ROWS}L"))
    )


def check_no_rows_where(
    name: str, df: DataFrame, condition: str, weight: str = "1L"
) -> Check:
    """Build a check that counts ``weight`` violations per row matching ``condition``."""
    return Check(
        name, df.filter(condition).selectExpr(f"{weight} AS _rows", "0L AS _allowed")
    )


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with check_name, violations and passed. A failing check doesn't stop the others."""
    checks_df = union_all(
        check.claims.selectExpr(f"{i} AS _check", "*") for i, check in enumerate(checks)
    )
    key = [
        column for column in checks_df.columns if column not in ("_rows", "_allowed")
    ]
    violation_exprs = {
        f"check{i}": f"coalesce(sum(if(_check = {i}, surplus, 0)), 0)"
        for i in range(len(checks))
    }
    return (
        checks_df.groupBy(*key)
        .agg(*named_columns(surplus="sum(_rows) - max(_allowed)"))
        .filter("surplus > 0")
        .agg(*named_columns(**violation_exprs))
        .selectExpr(
            explode_records(
                {
                    "check_name": literal(check.name),
                    "violations": count_column,
                    "passed": f"{count_column} = 0",
                }
                for check, count_column in zip(checks, violation_exprs)
            )
        )
    )


def enforce_checks(checks: Sequence[Check], warnings: Collection[str] = ()) -> None:
    """Raise ``CheckFailed`` naming every failed check; those listed in ``warnings`` are only logged."""
    failures = []
    for name, violations, passed in run_checks(checks).collect():
        if not passed and name in warnings:
            log.warning("check %s has %d violations", name, violations)
        elif not passed:
            failures.append(f"{name} ({violations} violations)")
    if failures:
        raise CheckFailed(f"failed checks: {', '.join(failures)}")


def require_columns(
    df: DataFrame, required: Collection[str], absent: Collection[str] = ()
) -> None:
    """Raise ``CheckFailed`` if ``df`` is missing a ``required`` column or contains one listed in ``absent``."""
    columns = set(df.columns)
    if missing := sorted(set(required) - columns):
        raise CheckFailed(f"missing columns: {', '.join(missing)}")
    if forbidden := sorted(set(absent) & columns):
        raise CheckFailed(f"forbidden columns: {', '.join(forbidden)}")


def with_assertion(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Add a lazy assertion that fails the job with ``message`` on any row where ``condition`` is false or null."""
    return df.filter(f"if({condition}, true, raise_error({literal(message)}))")


def with_unique_assertion(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add a lazy assertion that fails the job on a duplicate key. Adds no extra shuffle before a join on that key."""
    counted_df = df.selectExpr("*", f"count(*) {over(key)} AS _copies")
    return with_assertion(
        counted_df, "_copies = 1", f"{name} has more than one row per {', '.join(key)}"
    ).drop("_copies")
