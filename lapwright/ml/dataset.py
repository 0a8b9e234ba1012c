"""The wide dataset for win prediction: one row per driver and race, with the target and no columns that leak it."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last

from lapwright.domain import ENTRY_SURROGATE_KEYS, RACE_KEY
from lapwright.functions.parsing import boolean
from lapwright.functions.sql import is_in
from lapwright.gold.measures import compute_climate_features
from lapwright.gold.star import DIMENSIONS, StarSchema, measured_results
from lapwright.gold.stints import compute_stint_features
from lapwright.ml.features import (
    BASE_COLUMNS,
    DATASET_COLUMNS,
    LEAKAGE_COLUMNS,
    MODEL_SEASONS,
    ROW_KEY,
    TARGET,
    TEST_SEASONS,
)
from lapwright.operators.checks import (
    Check,
    CheckFailed,
    check_no_rows_where,
    enforce_checks,
    require_columns,
    check_unique,
)
from lapwright.operators.frames import lookup
from lapwright.operators.salting import HotKeys
from lapwright.runtime import run_concurrently, materialise
from lapwright.sources.files import write_table
from lapwright.sources.tables import Silver, table_path

GOLD_SOURCES = [*DIMENSIONS, "fact_driver_race", "fact_stints", "fact_weather"]

_TARGET_EXPR = f"finish_position <=> 1 AS {TARGET}"


def from_gold(
    gold: Mapping[str, DataFrame],
    seasons: Iterable[int] = MODEL_SEASONS,
    circuit_id: str | None = None,
) -> DataFrame:
    """Build the dataset from the ``GOLD_SOURCES`` of a published star schema, optionally filtered to one circuit."""
    races = gold["dim_race"].filter(is_in("season", seasons))
    if circuit_id is not None:
        races = races.filter(is_in("circuit_id", [circuit_id]))
    hot_drivers, hot_teams = (
        HotKeys.of(gold["fact_driver_race"], key) for key in ("driver_key", "team_key")
    )
    return (
        gold["fact_driver_race"]
        .selectExpr("*", _TARGET_EXPR)
        .join(
            compute_stint_features(gold["fact_stints"], ENTRY_SURROGATE_KEYS).drop(
                "stint_count", "compound_count"
            ),
            ENTRY_SURROGATE_KEYS,
            "left",
        )
        .join(races.select("race_key", *RACE_KEY, "race_name"), "race_key")
        .transform(
            lookup,
            compute_climate_features(gold["fact_weather"], ["race_key"]),
            ["race_key"],
        )
        .transform(
            hot_drivers.join,
            gold["dim_driver"].select("driver_key", "full_name"),
            ENTRY_SURROGATE_KEYS,
        )
        .transform(
            hot_teams.join,
            gold["dim_team"].select("team_key", "constructor_name"),
            ENTRY_SURROGATE_KEYS,
        )
        .selectExpr(*DATASET_COLUMNS)
    )


def build_features(silver: Silver, seasons: Iterable[int] = MODEL_SEASONS) -> DataFrame:
    """Build the features and target with natural keys only, which is sufficient for the feature reports."""
    filtered = silver.in_seasons(seasons)
    df = lookup(
        measured_results(filtered),
        compute_climate_features(filtered.weather, RACE_KEY),
        RACE_KEY,
    ).selectExpr("*", _TARGET_EXPR)
    return df.selectExpr(
        "driver_id", *(column for column in DATASET_COLUMNS if column in df.columns)
    )


def from_silver(silver: Silver, seasons: Iterable[int] = MODEL_SEASONS) -> DataFrame:
    """Build the same dataset as ``from_gold`` without publishing a star schema or reading other seasons' laps."""
    return (
        StarSchema(silver)
        .with_keys(lambda: build_features(silver, seasons))
        .selectExpr(*DATASET_COLUMNS)
    )


def build_development_set(silver: Silver) -> DataFrame:
    """Build the model base table excluding the test seasons, whose lap, tyre and weather data is never read."""
    return model_base(
        from_silver(
            silver, [season for season in MODEL_SEASONS if season not in TEST_SEASONS]
        )
    )


def row_keys(silver: Silver, seasons: Iterable[int] = MODEL_SEASONS) -> DataFrame:
    """Return the row key, race key and season of each dataset row, reading only the results and calendar."""
    entries, races = StarSchema(silver).build("entries", "dim_race").values()
    keyed_entries = entries.join(races.select(*RACE_KEY, "race_key"), RACE_KEY, "left")
    return keyed_entries.filter(is_in("season", seasons)).select(
        ROW_KEY, "race_key", "season"
    )


def row_checks(df: DataFrame) -> list[Check]:
    """Return the uniqueness and not-null checks that every model input must pass."""
    return [
        check_unique("row_key_unique", df, [ROW_KEY]),
        check_unique("driver_race_unique", df, ENTRY_SURROGATE_KEYS),
        check_no_rows_where("target_present", df, f"{TARGET} IS NULL"),
        check_no_rows_where("race_present", df, "race_key IS NULL OR season IS NULL"),
    ]


def publish_dataset(dataset: DataFrame, folder: str) -> DataFrame:
    """Check the dataset, write it in order of season, round and grid, and return it as stored."""
    require_columns(dataset, DATASET_COLUMNS, absent=LEAKAGE_COLUMNS)
    dataset = materialise(dataset)
    enforce_checks(row_checks(dataset))
    sorted_df = dataset.orderBy(*map(asc_nulls_last, [*RACE_KEY, "grid", "driver_key"]))
    return write_verified(sorted_df, table_path(folder, "model_dataset"))


def model_base(dataset: DataFrame) -> DataFrame:
    """Select ``BASE_COLUMNS`` with no fitted transforms. A string or numeric ``rained`` must parse as a boolean."""
    require_columns(dataset, BASE_COLUMNS)
    if dict(dataset.dtypes)["rained"] == "boolean":
        return dataset.selectExpr(*BASE_COLUMNS)
    error_expr = "raise_error(concat('rained is no boolean: ', string(rained)))"
    rained_expr = f"if(rained IS NULL, NULL, coalesce({boolean('rained')}, {error_expr})) AS rained"
    return dataset.selectExpr(
        *(rained_expr if column == "rained" else column for column in BASE_COLUMNS)
    )


def publish_base(
    dataset: DataFrame, folder: str, expected_seasons: Collection[int] | None = None
) -> DataFrame:
    """Validate and write the output of ``model_base``, and return the written table."""
    base_df = materialise(model_base(dataset))
    enforce_checks(row_checks(base_df))
    if expected_seasons is not None:
        require_seasons(base_df, expected_seasons)
    return write_verified(base_df, table_path(folder, "model_base"))


def require_seasons(df: DataFrame, expected: Collection[int]) -> None:
    """Raise ``CheckFailed`` unless ``df`` contains exactly the expected seasons."""
    actual = {season for (season,) in df.select("season").distinct().collect()}
    if actual != set(expected):
        raise CheckFailed(
            f"expected the seasons {sorted(expected)}, found {sorted(actual)}"
        )


def write_verified(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, raising ``CheckFailed`` if the row, win or race counts differ."""
    written_df, expected = run_concurrently(
        df.sparkSession, [lambda: write_table(df, path), lambda: _summary_counts(df)]
    )
    if (actual := _summary_counts(written_df)) != expected:
        raise CheckFailed(f"{path} should hold {expected} but holds {actual}")
    return written_df


def _summary_counts(df: DataFrame) -> Row:
    count_exprs = (
        "count(*) AS row_count",
        f"count_if({TARGET}) AS wins",
        "count(DISTINCT race_key) AS races",
    )
    return df.selectExpr(*count_exprs).first()
