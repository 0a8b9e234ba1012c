"""Column definitions for the model dataset: identifiers, features and target."""

MODEL_SEASONS = range(2018, 2026)
TEST_SEASONS = (2024, 2025)

TARGET = "won"
ROW_KEY = "driver_race_key"

# These columns leak the target and must never be used as model inputs.
LEAKAGE_COLUMNS = ("finish_position", "points", "status")

COVERAGE_FEATURES = ["analysed_laps", "available_laps", "pace_coverage_pct"]
PIT_STOP_FEATURES = ["pit_count", "pit_median_seconds"]
STINT_FEATURES = ["stint_count", "compound_count", "mean_stint_laps"]
WEATHER_MEANS = [
    "air_temp_mean",
    "track_temp_mean",
    "humidity_mean",
    "pressure_mean",
    "wind_speed_mean",
]

NUMERIC_FEATURES = [
    "grid",
    "pace_pct",
    *COVERAGE_FEATURES,
    *PIT_STOP_FEATURES,
    *STINT_FEATURES,
    *WEATHER_MEANS,
]
CATEGORICAL_FEATURES = ["first_compound", "main_compound"]
NUMERIC_AND_RAIN_FEATURES = [*NUMERIC_FEATURES, "rained"]

# Identifier columns, never used as model inputs.
ID_COLUMNS = [
    ROW_KEY,
    "race_key",
    "driver_key",
    "team_key",
    "season",
    "round",
    "full_name",
    "constructor_name",
]

BASE_COLUMNS = [*ID_COLUMNS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "rained", TARGET]
DATASET_COLUMNS = [
    *(
        ROW_KEY,
        "race_key",
        "driver_key",
        "team_key",
        "season",
        "round",
        "race_name",
        "full_name",
        "constructor_name",
    ),
    *("grid", "pace_pct", *COVERAGE_FEATURES, "reduced_sample", *PIT_STOP_FEATURES),
    *("stint_count", "compound_count", *CATEGORICAL_FEATURES, "mean_stint_laps"),
    *(*WEATHER_MEANS, "rained", TARGET),
]

# Features grouped by data source, since features from the same source tend to be missing together.
SOURCE_GROUPS = {
    "grid": ["grid"],
    "pace": ["pace_pct", *COVERAGE_FEATURES],
    "pit_stops": PIT_STOP_FEATURES,
    "tyres": [*STINT_FEATURES, *CATEGORICAL_FEATURES],
    "weather": [*WEATHER_MEANS, "rained"],
}

# Features grouped by topic, for model interpretation.
TOPIC_GROUPS = {
    "performance": ["pace_pct"],
    "qualifying": ["grid"],
    "pit_stops": PIT_STOP_FEATURES,
    "tyres": SOURCE_GROUPS["tyres"],
    "pace_coverage": COVERAGE_FEATURES,
    "weather": SOURCE_GROUPS["weather"],
}
