"""Race, driver and team dimensions, with deterministic surrogate keys and no history tracking."""

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.sql import named_columns, nulls_last, struct
from lapwright.operators.numbering import number_rows
from lapwright.runtime import materialise

RACE_ATTRIBUTES = [
    "race_name",
    "race_date",
    "race_time",
    "race_url",
    "circuit_id",
    "circuit_name",
    "circuit_url",
    "circuit_lat",
    "circuit_long",
    "circuit_locality",
    "circuit_country",
    "first_practice_date",
    "second_practice_date",
    "third_practice_date",
    "qualifying_date",
]

# Keep the listing with the earliest race date. The other attributes break ties so the result is deterministic.
_PREFERRED_LISTING = (
    f"min_by({struct(RACE_ATTRIBUTES)}, {nulls_last('race_date', *RACE_ATTRIBUTES)})"
)


def deduplicate_races(calendar: DataFrame) -> DataFrame:
    """Return one calendar listing per race, without a surrogate key."""
    return (
        calendar.groupBy(*RACE_KEY)
        .agg(*named_columns(listing=_PREFERRED_LISTING))
        .selectExpr(*RACE_KEY, "listing.*")
    )


def dim_race(calendar: DataFrame) -> DataFrame:
    """Return one row per race. Keys are assigned before deduplication, so duplicates leave gaps in ``race_key``."""
    return materialise(
        number_rows(
            calendar.selectExpr(*RACE_KEY, *RACE_ATTRIBUTES), RACE_KEY, "listing_number"
        )
        .groupBy(*RACE_KEY)
        .agg(*named_columns(race_key="min(listing_number)", listing=_PREFERRED_LISTING))
        .selectExpr("race_key", *RACE_KEY, "listing.*")
    )


def dim_driver(results: DataFrame) -> DataFrame:
    """Return one row per driver, taking the maximum of each attribute across all results."""
    drivers = results.groupBy("driver_id").agg(
        *named_columns(
            driver_number="max(driver_number)",
            driver_permanent_number="max(driver_permanent_number)",
            driver_code="max(driver_code)",
            full_name="max(concat(driver_given_name, ' ', driver_family_name))",
            driver_given_name="max(driver_given_name)",
            driver_family_name="max(driver_family_name)",
            driver_nationality="max(driver_nationality)",
            driver_date_of_birth="max(driver_date_of_birth)",
        )
    )
    return number_rows(drivers, ["driver_id"], "driver_key")


def dim_team(results: DataFrame) -> DataFrame:
    """Return one row per team, taking the maximum of each attribute across all results."""
    teams = (
        results.filter("constructor_id IS NOT NULL")
        .groupBy("constructor_id")
        .agg(
            *named_columns(
                constructor_name="max(constructor_name)",
                constructor_nationality="max(constructor_nationality)",
            )
        )
    )
    return number_rows(teams, ["constructor_id"], "team_key")
