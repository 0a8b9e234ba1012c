"""Bronze-to-silver dataset specifications: entry paths, typed column expressions and duplicate policies.

In the SQL expressions, ``head`` is the document header shared by all entries and ``entry`` is a single entry.
"""

from dataclasses import dataclass
from enum import Enum

from lapwright.functions.numeric import to_millis
from lapwright.functions.parsing import (
    boolean,
    clock_millis,
    date,
    decimal,
    integer,
    span_millis,
    text,
    whole_number,
)
from lapwright.sources.documents import FIRST_RACE, RACES_PATH, flatten_timings


class DuplicatePolicy(Enum):
    """How a load handles entries with duplicate keys."""

    KEEP_PREFERRED = "keep one"
    DROP_EQUAL = "drop equal entries and flag conflicting ones"
    FLAG = "keep and flag all"


@dataclass(frozen=True)
class Dataset:
    """Specification for loading a bronze dataset into a silver table."""

    name: str
    table: str
    head: str
    entries: str
    head_columns: dict[str, str]
    entry_columns: dict[str, str]
    # Required key columns; an entry with a null in any of them is quarantined.
    required: tuple[str, ...] = ()
    # Columns to put right after season and round.
    leading: tuple[str, ...] = ()
    # Columns to put last.
    trailing: tuple[str, ...] = ()
    repeats: DuplicatePolicy = DuplicatePolicy.KEEP_PREFERRED
    # Deduplication keeps the entry that sorts lowest by these columns; see ``preference_order``.
    preference: tuple[str, ...] = ()
    # The time column whose non-null values are counted in the load report.
    time_column: str | None = None

    @property
    def preference_order(self) -> list[str]:
        """The sort order for deduplication: nulls last, with ties broken by position in the document."""
        return [f"{column} NULLS LAST" for column in (*self.preference, "ordinal")]

    @property
    def lists_many_races(self) -> bool:
        """Whether entries carry their own race key, so that duplicates can span documents."""
        return "round" in self.entry_columns

    @property
    def columns(self) -> list[str]:
        """The table's columns in order."""
        typed_columns = [
            name
            for name in (*self.head_columns, *self.entry_columns)
            if name not in self.trailing
        ]
        return list(
            dict.fromkeys(
                ["season", "round", *self.leading, *typed_columns, *self.trailing]
            )
        )


def _race_columns(
    race_path: str, *optional_columns: str, circuit: str = "Circuit"
) -> dict[str, str]:
    """Return the race column expressions; time, URL and lap count columns are opt-in via ``optional_columns``."""
    circuit_path = f"{race_path}.{circuit}"
    columns = {
        "race_name": text(f"{race_path}.raceName"),
        "race_date": date(f"{race_path}.date"),
        "race_time": text(f"{race_path}.time"),
        "race_time_millis": clock_millis(f"{race_path}.time"),
        "race_url": text(f"{race_path}.url"),
        "total_laps": whole_number(f"{race_path}.totalLaps"),
        "circuit_id": text(f"{circuit_path}.circuitId"),
        "circuit_name": text(f"{circuit_path}.circuitName"),
        "circuit_url": text(f"{circuit_path}.url"),
        "circuit_lat": decimal(f"{circuit_path}.Location.lat"),
        "circuit_long": decimal(f"{circuit_path}.Location.long"),
        "circuit_locality": text(f"{circuit_path}.Location.locality"),
        "circuit_country": text(f"{circuit_path}.Location.country"),
    }
    excluded_columns = {*_TIME_COLUMNS, *_URL_COLUMNS, "total_laps"} - set(
        optional_columns
    )
    return {name: sql for name, sql in columns.items() if name not in excluded_columns}


_TIME_COLUMNS = ("race_time", "race_time_millis")
_URL_COLUMNS = ("race_url", "circuit_url")
_SOURCE_COLUMNS = {"source_url": text("doc.MRData.url")}
_SESSION_COLUMNS = {
    "grand_prix": text("head.grand_prix"),
    "circuit": text("head.circuit"),
    "session_code": text("head.session"),
    "session_name": text("head.session_name"),
    "event_name": text("head.event_name"),
    "event_location": text("head.location"),
    "event_date": date("head.event_date", with_clock=True),
}
_FASTEST_TIME = "entry.FastestLap.Time.time"

CALENDAR = Dataset(
    name="calendar",
    table="race_calendar",
    head="doc",
    entries=RACES_PATH,
    head_columns=_SOURCE_COLUMNS,
    entry_columns={
        "season": integer("entry.season"),
        "round": integer("entry.round", "BIGINT"),
        **_race_columns("entry", *_TIME_COLUMNS, *_URL_COLUMNS),
        "first_practice_date": date("entry.FirstPractice.date"),
        "second_practice_date": date("entry.SecondPractice.date"),
        "third_practice_date": date("entry.ThirdPractice.date"),
        "qualifying_date": date("entry.Qualifying.date"),
    },
    required=("season", "round"),
    trailing=("source_url",),
    preference=("race_date", "doc_id"),
    time_column="race_time_millis",
)

RESULTS = Dataset(
    name="results",
    table="race_results",
    head=FIRST_RACE,
    entries="head.Results",
    head_columns=_race_columns("head") | _SOURCE_COLUMNS,
    entry_columns={
        "driver_id": text("entry.Driver.driverId"),
        "driver_number": integer("entry.number"),
        "driver_permanent_number": integer("entry.Driver.permanentNumber"),
        "driver_code": text("entry.Driver.code"),
        "driver_given_name": text("entry.Driver.givenName"),
        "driver_family_name": text("entry.Driver.familyName"),
        "driver_date_of_birth": date("entry.Driver.dateOfBirth"),
        "driver_nationality": text("entry.Driver.nationality"),
        "constructor_id": text("entry.Constructor.constructorId"),
        "constructor_name": text("entry.Constructor.name"),
        "constructor_nationality": text("entry.Constructor.nationality"),
        "finish_position": integer("entry.position"),
        "position_text": text("entry.positionText"),
        "points": decimal("entry.points"),
        "grid": integer("entry.grid"),
        "laps": integer("entry.laps"),
        "status": text("entry.status"),
        "race_time": text("entry.Time.time"),
        "race_time_millis": integer("entry.Time.millis", "BIGINT"),
        "fastest_lap_rank": integer("entry.FastestLap.rank"),
        "fastest_lap": integer("entry.FastestLap.lap"),
        "fastest_lap_time": text(_FASTEST_TIME),
        "fastest_lap_time_millis": f"if(contains({_FASTEST_TIME}, ':'), {span_millis(_FASTEST_TIME)}, NULL)",
        "fastest_lap_average_speed": decimal("entry.FastestLap.AverageSpeed.speed"),
        "fastest_lap_average_speed_unit": text("entry.FastestLap.AverageSpeed.units"),
    },
    required=("driver_id",),
    leading=("driver_id",),
    trailing=("source_url",),
    time_column="race_time_millis",
)

LAPS = Dataset(
    name="laps",
    table="lap_times",
    head="doc",
    entries=flatten_timings("head.Laps"),
    head_columns=_race_columns(
        "head", *_TIME_COLUMNS, "total_laps", "circuit_url", circuit="circuit"
    ),
    entry_columns={
        "lap": integer("entry.number"),
        "driver_id": text("entry.driverId"),
        "track_position": integer("entry.position"),
        "lap_time": text("entry.time"),
        "lap_time_seconds": f"{span_millis('entry.time')} / 1000",
        "lap_time_millis": span_millis("entry.time"),
    },
    required=("lap", "driver_id"),
    leading=("lap", "driver_id"),
    preference=("track_position",),
    time_column="lap_time_millis",
)

PIT_STOPS = Dataset(
    name="pit_stops",
    table="pit_stops",
    head=FIRST_RACE,
    entries="head.PitStops",
    head_columns=_race_columns("head", *_TIME_COLUMNS, *_URL_COLUMNS),
    entry_columns={
        "driver_id": text("entry.driverId"),
        "stop": integer("entry.stop"),
        "lap": integer("entry.lap"),
        "pit_stop_time": text("entry.time"),
        "duration": f"{span_millis('entry.duration')} / 1000",
        "duration_millis": span_millis("entry.duration"),
    },
    required=("driver_id", "stop"),
    leading=("driver_id", "stop"),
    time_column="duration_millis",
)

TYRES = Dataset(
    name="tyres",
    table="tyre_laps",
    head="doc",
    entries="head.laps",
    head_columns=_SESSION_COLUMNS,
    entry_columns={
        "timing_code": text("entry.Driver"),
        "driver_number": integer("entry.DriverNumber"),
        "lap_number": whole_number("entry.LapNumber"),
        "stint": whole_number("entry.Stint"),
        "compound": text("entry.Compound"),
        "tyre_life": whole_number("entry.TyreLife"),
        "fresh_tyre": boolean("entry.FreshTyre"),
    },
    required=("lap_number",),
    trailing=("key_conflict",),
    repeats=DuplicatePolicy.DROP_EQUAL,
)

WEATHER = Dataset(
    name="weather",
    table="weather_readings",
    head="doc",
    entries="head.weather",
    head_columns=_SESSION_COLUMNS,
    entry_columns={
        "weather_time_seconds": decimal("entry.Time"),
        "weather_time_millis": to_millis(decimal("entry.Time")),
        "air_temp": decimal("entry.AirTemp"),
        "track_temp": decimal("entry.TrackTemp"),
        "humidity": decimal("entry.Humidity"),
        "pressure": decimal("entry.Pressure"),
        "rainfall": boolean("entry.Rainfall"),
        "wind_direction": whole_number("entry.WindDirection"),
        "wind_speed": decimal("entry.WindSpeed"),
    },
    trailing=("key_repeated",),
    repeats=DuplicatePolicy.FLAG,
    time_column="weather_time_millis",
)

DATASETS = {
    dataset.name: dataset
    for dataset in (CALENDAR, RESULTS, LAPS, PIT_STOPS, TYRES, WEATHER)
}
