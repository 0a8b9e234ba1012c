"""Consecutive global row numbers without moving the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapwright.functions.sql import literal
from lapwright.runtime import materialise

# ``monotonically_increasing_id`` stores the partition ID in its upper bits and the row index in its lower 33 bits.
_PARTITION = "int(shiftright(_position, 33))"
_ROW_IN_PARTITION = f"(_position & {2**33 - 1})"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Prepend a 1-based row number as ``output_column``, ascending by the ``order_by`` expressions with nulls last.

    The sort range-partitions the data; a row's number is its position in its partition plus the sizes of all
    preceding partitions. Range boundaries are sampled, so the sorted rows are checkpointed to keep sizes and row
    numbers consistent after executor loss. The input partition ID breaks ties, which lets a large group of equal
    rows span several partitions. Only one count per partition is collected to the driver.
    """
    sort_columns = [expr(expression).asc_nulls_last() for expression in order_by]
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *sort_columns, "_origin"
    )
    indexed_df = materialise(
        sorted_df.selectExpr(
            "* EXCEPT (_origin)", "monotonically_increasing_id() AS _position"
        )
    )
    partition_sizes = dict(indexed_df.groupBy(expr(_PARTITION)).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    return indexed_df.selectExpr(
        f"{literal(offsets)}[{_PARTITION}] + {_ROW_IN_PARTITION} AS {output_column}",
        "* EXCEPT (_position)",
    )
