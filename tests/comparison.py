"""Helpers for comparing Spark results with the SQL definitions run in DuckDB."""

from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapwright.definitions import Definitions
from lapwright.domain import SESSION_KEY
from lapwright.silver.datasets import DATASETS
from lapwright.sources.tables import SCHEMAS, table_path


class ExpectedResults:
    """Results of the SQL definitions over a folder of tables, computed on first access and cached."""

    def __init__(self, folder: str, definitions: Definitions | None = None):
        self.definitions = definitions or Definitions()
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )

    @classmethod
    def from_documents(cls, folder: str, merged: bool = False) -> Self:
        """Use rows loaded from the documents to replace the silver tables, or upsert them by session if ``merged``."""
        expected = cls(folder)
        for dataset in DATASETS.values():
            loaded_table = f"silver_{dataset.name}"
            existing_table = f"'{table_path(folder, dataset.table)}'"
            assert expected[loaded_table].num_rows
            columns = expected.query(f"FROM {existing_table}").column_names
            sql = f"SELECT {', '.join(columns)} FROM {loaded_table}"
            if merged:
                merge_keys = [column for column in SESSION_KEY if column in columns]
                join_condition = " AND ".join(
                    f"old.{column} IS NOT DISTINCT FROM new.{column}"
                    for column in merge_keys
                )
                sql += f" UNION ALL SELECT old.* FROM {existing_table} old ANTI JOIN {loaded_table} new ON {join_condition}"
            expected.database.execute(
                f"CREATE OR REPLACE VIEW {dataset.table} AS {sql}"
            )
        return expected

    def __getitem__(self, name: str) -> pa.Table:
        for step, sql in self.definitions.steps(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self.query(f"FROM {name}")

    def query(self, sql: str) -> pa.Table:
        return pa.table(self.database.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not matches.all():
            rows = [
                table.slice(int(np.argmin(matches)), 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, such as {rows[0]} instead of {rows[1]}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {f"key{i}": column for i, column in enumerate(non_float_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
