"""Schemas, logical keys and readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lapwright.domain import ENTRY_KEY, RACE_KEY, SESSION_KEY
from lapwright.functions.sql import is_in
from lapwright.runtime import run_concurrently

_RACE_HEADER = (
    "season INT, round BIGINT, race_name STRING, race_date DATE, circuit_id STRING"
)
_CIRCUIT_PLACE = "circuit_lat DOUBLE, circuit_long DOUBLE, circuit_locality STRING, circuit_country STRING"
_SESSION_HEADER = """season INT, round BIGINT, circuit STRING, session_code STRING, session_name STRING,
    event_name STRING, event_location STRING, event_date DATE"""

SCHEMAS = {
    "api_pages": """page_id BIGINT, dataset STRING, season INT, round BIGINT, circuit_id STRING, page_offset INT,
        http_status INT, fetched_at TIMESTAMP, body STRING""",
    "bronze_documents": """doc_id BIGINT, dataset STRING, season INT, round BIGINT, circuit_id STRING,
        landed_at TIMESTAMP, body STRING""",
    "expected_events": "circuit_id STRING, season INT, event_name STRING, event_location STRING, circuit STRING",
    "race_calendar": f"""{_RACE_HEADER}, race_time STRING, race_url STRING, circuit_name STRING, circuit_url STRING,
        {_CIRCUIT_PLACE}, first_practice_date DATE, second_practice_date DATE, third_practice_date DATE,
        qualifying_date DATE, source_url STRING""",
    "race_results": f"""{_RACE_HEADER}, circuit_name STRING, {_CIRCUIT_PLACE}, driver_id STRING, driver_number INT,
        driver_permanent_number INT, driver_code STRING, driver_given_name STRING, driver_family_name STRING,
        driver_date_of_birth DATE, driver_nationality STRING, constructor_id STRING, constructor_name STRING,
        constructor_nationality STRING, finish_position INT, position_text STRING, points DOUBLE, grid INT, laps INT,
        status STRING, race_time STRING, race_time_millis BIGINT, fastest_lap_rank INT, fastest_lap INT,
        fastest_lap_time STRING, fastest_lap_average_speed DOUBLE, fastest_lap_average_speed_unit STRING""",
    "lap_times": f"""{_RACE_HEADER}, total_laps INT, lap INT, driver_id STRING, track_position INT,
        lap_time_seconds DOUBLE""",
    "pit_stops": f"{_RACE_HEADER}, driver_id STRING, stop INT, lap INT, pit_stop_time STRING, duration DOUBLE",
    "tyre_laps": f"""{_SESSION_HEADER}, timing_code STRING, driver_number INT, lap_number INT, stint INT,
        compound STRING, tyre_life INT, fresh_tyre BOOLEAN""",
    "weather_readings": f"""{_SESSION_HEADER}, weather_time_seconds DOUBLE, air_temp DOUBLE, track_temp DOUBLE,
        humidity DOUBLE, pressure DOUBLE, rainfall BOOLEAN, wind_direction INT, wind_speed DOUBLE""",
}

# The columns expected to uniquely identify a row in each of the six silver tables.
LOGICAL_KEYS = {
    "race_calendar": RACE_KEY,
    "race_results": ENTRY_KEY,
    "lap_times": [*ENTRY_KEY, "lap"],
    "pit_stops": [*ENTRY_KEY, "stop"],
    "tyre_laps": [*SESSION_KEY, "timing_code", "lap_number"],
    "weather_readings": [*SESSION_KEY, "weather_time_seconds"],
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``. It may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Silver:
    """The six silver tables, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Silver:
        """Open the tables in ``folder`` with their declared schemas."""
        return cls(spark, partial(read_table, spark, folder))

    @classmethod
    def as_stored(cls, spark: SparkSession, folder: str) -> Silver:
        """Open the tables in ``folder`` with schemas inferred from their files."""
        return cls(spark, lambda name: spark.read.parquet(table_path(folder, name)))

    @classmethod
    def of(cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]) -> Silver:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, dataframes.__getitem__)

    def in_seasons(self, seasons: Iterable[int]) -> Silver:
        """Return the tables filtered to ``seasons``. The predicate is pushed down to the scans."""
        season_filter = is_in("season", seasons)
        return Silver(self.spark, lambda name: self.table(name).filter(season_filter))

    def at_circuit(self, circuit_id: str) -> Silver:
        """Return the tables filtered to the races that the calendar lists at the given circuit."""
        race_keys = self.calendar.filter(is_in("circuit_id", [circuit_id])).select(
            *RACE_KEY
        )
        return Silver(
            self.spark,
            lambda name: self.table(name).join(race_keys, RACE_KEY, "left_semi"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        return dict(
            zip(
                LOGICAL_KEYS,
                run_concurrently(
                    self.spark, (partial(self.table, name) for name in LOGICAL_KEYS)
                ),
            )
        )

    @property
    def calendar(self) -> DataFrame:
        return self.table("race_calendar")

    @property
    def results(self) -> DataFrame:
        return self.table("race_results")

    @property
    def laps(self) -> DataFrame:
        return self.table("lap_times")

    @property
    def pit_stops(self) -> DataFrame:
        return self.table("pit_stops")

    @property
    def tyres(self) -> DataFrame:
        return self.table("tyre_laps")

    @property
    def weather(self) -> DataFrame:
        return self.table("weather_readings")
