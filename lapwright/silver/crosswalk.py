"""Match the timing feed's three-letter codes to the results feed's driver ids.

The feeds share no identifier, and a code can refer to different drivers in different races. A match therefore
requires the car number to identify exactly one driver in the race, whose code must equal the timing code.
"""

from pyspark.sql import DataFrame

from lapwright.domain import IN_RACE_SESSION, RACE_KEY, TIMING_CODE_KEY
from lapwright.functions.numeric import percent
from lapwright.functions.sql import named_columns
from lapwright.operators.checks import (
    Check,
    check_no_rows_where,
    enforce_checks,
    check_unique,
)
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.files import write_table
from lapwright.sources.tables import table_path

MATCHED = "match_status = 'MATCH_OK'"

COLUMNS = [
    *TIMING_CODE_KEY,
    "driver_number",
    "event_name",
    "match_method",
    "match_status",
    "driver_id",
    "driver_code",
    "driver_name",
]


def match_codes(tyres_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Match each race's timing codes to drivers, flagging codes with multiple numbers or events as ``quarantined``."""
    codes_df = (
        tyres_df.filter("timing_code IS NOT NULL")
        .select(*TIMING_CODE_KEY, "driver_number", "event_name")
        .distinct()
        .groupBy(*TIMING_CODE_KEY)
        .agg(
            *named_columns(
                identities="count(*)",
                driver_number="max(driver_number)",
                event_name="max(event_name)",
            )
        )
    )
    candidates_df = results_df.groupBy(*RACE_KEY, "driver_number").agg(
        *named_columns(
            candidates="count(*)",
            candidate_id="max(driver_id)",
            candidate_code="max(driver_code)",
            candidate_name="max(trim(concat(driver_given_name, ' ', driver_family_name)))",
        )
    )
    return codes_df.join(
        candidates_df, [*RACE_KEY, "driver_number"], "left"
    ).selectExpr(
        *TIMING_CODE_KEY,
        "driver_number",
        "event_name",
        "identities",
        "identities > 1 AS quarantined",
        """CASE
            WHEN identities > 1 THEN NULL
            WHEN candidates IS NULL THEN 'NO_CANDIDATE'
            WHEN candidates > 1 THEN 'AMBIGUOUS_NUMBER'
            WHEN upper(candidate_code) = upper(timing_code) THEN 'NUMBER_AND_CODE'
            ELSE 'NUMBER_WITH_CODE_MISMATCH'
        END AS match_method""",
        """CASE
            WHEN match_method = 'NUMBER_AND_CODE' THEN 'MATCH_OK'
            WHEN match_method = 'AMBIGUOUS_NUMBER' THEN 'AMBIGUO'
            WHEN match_method IS NOT NULL THEN 'SEM_MATCH'
        END AS match_status""",
        *(
            f"if({MATCHED}, candidate_{suffix}, NULL) AS driver_{suffix}"
            for suffix in ("id", "code", "name")
        ),
    )


def build(tyres_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Build the crosswalk with one row per race and non-quarantined timing code, including unmatched codes."""
    return _select_accepted(match_codes(tyres_df, results_df))


def _select_accepted(codes_df: DataFrame) -> DataFrame:
    return codes_df.filter("NOT quarantined").selectExpr(*COLUMNS)


def build_checks(crosswalk_df: DataFrame) -> list[Check]:
    """Return checks for the invariants that downstream joins on the crosswalk rely on."""
    return [
        check_unique("key_unique", crosswalk_df, TIMING_CODE_KEY),
        check_no_rows_where(
            "match_complete",
            crosswalk_df,
            f"{MATCHED} AND (driver_id IS NULL OR driver_number IS NULL)",
        ),
        check_no_rows_where(
            "match_unambiguous",
            crosswalk_df,
            f"{MATCHED} AND match_method != 'NUMBER_AND_CODE'",
        ),
        check_no_rows_where(
            "match_code_agrees",
            crosswalk_df,
            f"{MATCHED} AND NOT upper(driver_code) <=> upper(timing_code)",
        ),
    ]


def publish(
    tyres_df: DataFrame,
    results_df: DataFrame,
    folder: str,
    require_full_match: bool = False,
) -> DataFrame:
    """Quarantine inconsistent codes, validate the crosswalk before writing it, and return the written table."""
    codes_df = materialise(match_codes(tyres_df, results_df))
    crosswalk_df = _select_accepted(codes_df)
    quarantine_df = codes_df.filter("quarantined").selectExpr(
        *TIMING_CODE_KEY, "identities", "'several_numbers_or_events' AS reason"
    )
    checks = build_checks(crosswalk_df)
    if require_full_match:
        checks.append(
            check_no_rows_where(
                "all_codes_matched", codes_df, f"({MATCHED}) IS NOT TRUE"
            )
        )
    run_concurrently(
        codes_df.sparkSession,
        [
            lambda: write_table(
                quarantine_df, table_path(f"{folder}/quarantine", "driver_crosswalk")
            ),
            lambda: enforce_checks(checks),
        ],
    )
    return write_table(crosswalk_df, table_path(folder, "driver_crosswalk"))


def driver_ids(crosswalk_df: DataFrame) -> DataFrame:
    """Return the ``driver_id`` for each matched race and timing code."""
    return crosswalk_df.filter(MATCHED).selectExpr(*TIMING_CODE_KEY, "driver_id")


def join_driver_ids(timing_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Join ``driver_id`` onto the timing feed's race-session rows, dropping unmatched rows.

    Tyre files compress so well that, without the join hint, Spark's size estimate would broadcast the larger side.
    """
    return timing_df.filter(IN_RACE_SESSION).join(
        driver_ids(crosswalk_df).hint("shuffle_hash"), TIMING_CODE_KEY
    )


def coverage(tyres_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Report crosswalk match counts per season, compared with joining timing codes directly to driver ids."""
    direct_keys_df = results_df.selectExpr(
        *RACE_KEY, "driver_id AS timing_code", "true AS direct"
    )
    return (
        match_codes(tyres_df, results_df)
        .join(direct_keys_df, TIMING_CODE_KEY, "left")
        .groupBy("season")
        .agg(
            *named_columns(
                codes="count(*)",
                match_ok=f"count_if({MATCHED})",
                ambiguous="count_if(match_status = 'AMBIGUO')",
                unmatched="count_if(match_status = 'SEM_MATCH')",
                quarantined="count_if(quarantined)",
                direct_matches="count(direct)",
            )
        )
        .selectExpr(
            "*",
            f"{percent('match_ok', 'codes')} AS coverage_pct",
            "match_ok = codes AS fully_matched",
        )
    )
