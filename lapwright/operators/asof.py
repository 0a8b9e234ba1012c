"""A backward as-of join with a tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapwright.functions.sql import CUMULATIVE_FRAME, over, struct
from lapwright.operators.frames import union_all


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Left join each row to the latest right row with the same key that is 0 to ``tolerance`` time units older.

    Times must be integers, and ``right`` must be unique per key and time. Times are bucketed into intervals longer
    than the tolerance, and each right row is replicated to its own bucket and the next. Both sides are then unioned
    and sorted per key and bucket, which spreads a hot key over many tasks and avoids generating candidate row pairs.
    """
    value_columns = [column for column in right.columns if column not in key]

    def time_bucket(time_column: str) -> str:
        return f"({time_column} - pmod({time_column}, {tolerance + 1})) div {tolerance + 1}"

    probe_df = left.selectExpr(
        "*",
        f"{left_time} AS _time",
        f"{time_bucket(left_time)} AS _slice",
        "true AS _probe",
    )
    candidates_df = right.filter(f"{right_time} IS NOT NULL").selectExpr(
        *key,
        f"{right_time} AS _time",
        f"explode(array({time_bucket(right_time)}, {time_bucket(right_time)} + 1)) AS _slice",
        "false AS _probe",
        f"{struct(value_columns)} AS _offer",
    )
    latest_match = f"last(_offer, true) {over([*key, '_slice'], ['_time', '_probe'], CUMULATIVE_FRAME)}"
    within_tolerance = f"_time - _latest.{right_time} <= {tolerance}"
    return (
        union_all([probe_df, candidates_df])
        .selectExpr("*", f"{latest_match} AS _latest")
        .filter("_probe")
        .selectExpr(
            *left.columns,
            *(
                f"if({within_tolerance}, _latest.{column}, NULL) AS {column}"
                for column in value_columns
            ),
        )
    )
