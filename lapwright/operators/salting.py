"""Salted joins for skewed keys when the dimension table is too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from lapwright.operators.frames import create_literal_df
from lapwright.runtime import shuffle_partitions

MAX_KEY_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys in the column ``key``; ``parts`` maps each one to its number of salt buckets."""

    key: str
    parts: dict[Any, int]

    @classmethod
    def of(cls, df: DataFrame, key: str, max_rows: int = MAX_KEY_ROWS) -> Self:
        """Find the key values, including null, that have more than ``max_rows`` rows.

        Collects at most as many keys as there are shuffle partitions; any other key has fewer rows than an average task.
        """
        key_counts_df = (
            df.groupBy(key)
            .count()
            .filter(col("count") > max_rows)
            .orderBy(desc("count"), key)
        )
        top_keys = key_counts_df.take(shuffle_partitions(df.sparkSession))
        return cls(
            key, {value: -(-row_count // max_rows) for value, row_count in top_keys}
        )

    def join(
        self,
        fact_df: DataFrame,
        dim_df: DataFrame,
        salt_columns: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Inner or left join on the key, salting hot keys with a hash of ``salt_columns``.

        Only dimension rows for hot keys are replicated. The result doesn't depend on which keys are treated as hot.
        """
        if not self.parts:
            return fact_df.join(dim_df, self.key, how)
        schema = f"_hot {fact_df.schema[self.key].dataType.simpleString()}, _parts LONG"
        hot_keys_df = broadcast(
            create_literal_df(fact_df.sparkSession, self.parts.items(), schema)
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(hot_keys_df, expr(f"{self.key} <=> _hot"), "left")
            return joined_df.selectExpr(
                "* EXCEPT (_hot, _parts)", f"{salt_expr} AS _salt"
            )

        salted_fact_df = add_salt(
            fact_df, f"pmod(xxhash64({', '.join(salt_columns)}), coalesce(_parts, 1))"
        )
        replicated_dim_df = add_salt(
            dim_df, "explode(sequence(0L, coalesce(_parts, 1) - 1))"
        )
        return salted_fact_df.join(replicated_dim_df, [self.key, "_salt"], how).drop(
            "_salt"
        )
