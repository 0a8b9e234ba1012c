"""Build the star schema tables from the silver layer."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, ENTRY_SURROGATE_KEYS, RACE_KEY
from lapwright.functions.sql import find_by_key, named_columns, struct
from lapwright.gold import dimensions, measures, pace
from lapwright.gold.baselines import compute_lap_baselines, find_skewed_keys
from lapwright.gold.stints import build_race_stints
from lapwright.operators.frames import lookup
from lapwright.operators.numbering import number_rows
from lapwright.operators.salting import MAX_KEY_ROWS, HotKeys
from lapwright.runtime import (
    run_concurrently,
    materialise,
    shared_property,
    materialise_as_parquet,
)
from lapwright.silver import crosswalk as crosswalks
from lapwright.sources.tables import Silver

DIMENSIONS = ["dim_race", "dim_driver", "dim_team"]

FACT_COLUMNS = {
    "fact_driver_race": [
        "driver_race_key",
        *ENTRY_SURROGATE_KEYS,
        "team_key",
        *measures.RESULT_COLUMNS,
        "positions_gained",
        "pace_pct",
        "analysed_laps",
        "available_laps",
        "pace_coverage_pct",
        "reduced_sample",
        "pit_count",
        "pit_median_seconds",
        "stint_count",
        "compound_count",
    ],
    "fact_laps": [
        *ENTRY_SURROGATE_KEYS,
        "lap",
        "lap_time_seconds",
        "pace_delta_pct",
        "pit_stop",
        "collective_event",
        "comparable",
    ],
    "fact_pit_stops": [
        *ENTRY_SURROGATE_KEYS,
        "stop",
        "lap",
        "duration_seconds",
        "conventional",
        "extreme",
    ],
    "fact_stints": [
        *ENTRY_SURROGATE_KEYS,
        "stint",
        "compound",
        "observed_laps",
        "first_tyre_life",
        "last_tyre_life",
    ],
    "fact_weather": [
        "weather_key",
        "race_key",
        "weather_time_seconds",
        *measures.CLIMATE_MEASURES,
        "rainfall",
        "wind_direction",
        "event_date",
        "session_code",
        "session_name",
    ],
}

TABLES = [*DIMENSIONS, *FACT_COLUMNS]

# Maximum number of entries whose keys are collected into one array per race. A real race has a few dozen.
MAX_ENTRIES_PER_RACE = 1000

_LAP_DETAIL_COLUMNS = [
    name for name in FACT_COLUMNS["fact_laps"] if name not in ENTRY_SURROGATE_KEYS
]
_WEATHER_ORDER = [
    "season",
    "weather_time_seconds",
    "event_date",
    "session_code",
    "round",
]


def filter_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep only rows whose race is in the calendar; the star schema excludes all other races."""
    return lookup(df, calendar.select(*RACE_KEY).distinct(), RACE_KEY, "left_semi")


def measured_results(silver: Silver) -> DataFrame:
    """Return the central fact's rows and measures by natural key, for jobs that don't need surrogate keys."""
    return measures.compute_entry_measures(
        filter_to_calendar(silver.results, silver.calendar).selectExpr(
            *ENTRY_KEY, *measures.RESULT_COLUMNS
        ),
        pace.compute_driver_pace(
            pace.compute_lap_pace(compute_lap_baselines(silver.laps, silver.pit_stops))
        ),
        measures.classify_stops(silver.pit_stops),
        build_race_stints(silver.tyres, crosswalks.build(silver.tyres, silver.results)),
        ENTRY_KEY,
    )


def with_entry_keys(
    laps: DataFrame, entries: DataFrame, max_entries: int = MAX_ENTRIES_PER_RACE
) -> DataFrame:
    """Add entry surrogate keys to ``laps``, dropping laps with no matching entry.

    Keys are joined as one array per race, which avoids reshuffling laps already partitioned by race and avoids hot keys
    for drivers who enter every race. Only races with more than ``max_entries`` entries are joined on the full entry key.
    """
    skewed_races = find_skewed_keys(entries, RACE_KEY, max_entries)
    unskewed_entries = (
        entries
        if skewed_races is None
        else entries.join(skewed_races, RACE_KEY, "left_anti")
    )
    entries_by_race = unskewed_entries.groupBy(*RACE_KEY).agg(
        *named_columns(field="collect_list(struct(driver_id, race_key, driver_key))")
    )
    joined_laps = laps.join(entries_by_race.hint("shuffle_hash"), RACE_KEY).selectExpr(
        "*", f"{find_by_key('field', 'driver_id')} AS entry"
    )
    keyed_laps = joined_laps.filter("entry IS NOT NULL").select(
        *laps.columns, *(f"entry.{key}" for key in ENTRY_SURROGATE_KEYS)
    )
    if skewed_races is None:
        return keyed_laps
    return keyed_laps.unionByName(
        laps.join(skewed_races, RACE_KEY, "left_semi").join(entries, ENTRY_KEY)
    )


class StarSchema:
    """The star schema tables, exposed as properties that are built on first access and then cached.

    Detail rows are computed on natural keys, so silver tables join without lookups, and surrogate keys are added last.
    The ``keep(name, df)`` callback controls how each fact is persisted; the default materialises it in the shared folder.
    Surrogate key joins are salted for drivers and teams with more than ``max_key_rows`` results.
    """

    def __init__(
        self,
        silver: Silver,
        crosswalk: DataFrame | None = None,
        keep: Callable[[str, DataFrame], DataFrame] | None = None,
        max_key_rows: int = MAX_KEY_ROWS,
    ):
        self.silver = silver
        self._crosswalk = crosswalk
        self._keep = keep
        self._max_key_rows = max_key_rows

    def build(self, *names: str) -> dict[str, Any]:
        """Build the named properties concurrently and return them by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.silver.spark, (partial(getattr, self, name) for name in names)
                ),
            )
        )

    def with_keys(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Add the four surrogate keys and the race, driver and team names to the entry-level rows from ``build_df``.

        The rows are computed concurrently with surrogate key generation.
        """
        df, entries = run_concurrently(
            self.silver.spark,
            [lambda: materialise(build_df()), lambda: self.keyed_entries],
        )
        return entries.drop(*measures.RESULT_COLUMNS).join(df, ENTRY_KEY)

    @shared_property
    def dim_race(self) -> DataFrame:
        return dimensions.dim_race(self.silver.calendar)

    @shared_property
    def dim_driver(self) -> DataFrame:
        return dimensions.dim_driver(self.silver.results)

    @shared_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self.silver.results)

    @shared_property
    def fact_driver_race(self) -> DataFrame:
        sources = self.build(
            "keyed_entries", "entry_pace", "fact_pit_stops", "fact_stints"
        )
        return self._fact(
            "fact_driver_race",
            measures.compute_entry_measures(*sources.values(), ENTRY_SURROGATE_KEYS),
        )

    @shared_property
    def fact_laps(self) -> DataFrame:
        if self._keep is not None:
            return self._fact("fact_laps", self.keyed_laps)
        laps = self.packed_laps.selectExpr(*ENTRY_SURROGATE_KEYS, "inline(packed)")
        return laps.selectExpr(
            "*", f"{pace.comparable_delta()} AS pace_delta_pct"
        ).select(*FACT_COLUMNS["fact_laps"])

    @shared_property
    def fact_pit_stops(self) -> DataFrame:
        return self._fact("fact_pit_stops", self._keyed("classified_stops"))

    @shared_property
    def fact_stints(self) -> DataFrame:
        return self._fact("fact_stints", self._keyed("stints"))

    @shared_property
    def fact_weather(self) -> DataFrame:
        weather, races = self.build("numbered_weather", "dim_race").values()
        return self._fact(
            "fact_weather",
            weather.join(races.select(*RACE_KEY, "race_key"), RACE_KEY, "left"),
        )

    @shared_property
    def entries(self) -> DataFrame:
        """Results with ``driver_race_key`` assigned in natural key order, which matches race and driver key order."""
        results = filter_to_calendar(self.silver.results, self.silver.calendar)
        return number_rows(
            results.selectExpr(*ENTRY_KEY, "constructor_id", *measures.RESULT_COLUMNS),
            ENTRY_KEY,
            "driver_race_key",
        )

    @shared_property
    def hot_drivers(self) -> HotKeys:
        return HotKeys.of(self.silver.results, "driver_id", self._max_key_rows)

    @shared_property
    def hot_teams(self) -> HotKeys:
        return HotKeys.of(self.silver.results, "constructor_id", self._max_key_rows)

    @shared_property
    def keyed_entries(self) -> DataFrame:
        entries, races, drivers, teams, *_ = self.build(
            "entries", *DIMENSIONS, "hot_drivers", "hot_teams"
        ).values()
        return (
            entries.join(
                races.select(*RACE_KEY, "race_key", "race_name"), RACE_KEY, "left"
            )
            .transform(
                self.hot_drivers.join,
                drivers.select("driver_id", "driver_key", "full_name"),
                RACE_KEY,
            )
            .transform(
                self.hot_teams.join,
                teams.select("constructor_id", "team_key", "constructor_name"),
                ENTRY_KEY,
            )
        )

    @shared_property
    def lap_entries(self) -> DataFrame:
        """Distinct entries in the lap data, including those with no matching result."""
        return materialise(self.silver.laps.select(*ENTRY_KEY).distinct())

    @shared_property
    def keyed_lap_entries(self) -> DataFrame:
        return materialise(self._keyed("lap_entries"))

    @shared_property
    def paced_laps(self) -> DataFrame:
        return pace.compute_lap_pace(
            compute_lap_baselines(self.silver.laps, self.silver.pit_stops),
            keep=["clean_median"],
        )

    @shared_property
    def keyed_laps(self) -> DataFrame:
        return with_entry_keys(*self.build("paced_laps", "keyed_lap_entries").values())

    @shared_property
    def packed_laps(self) -> DataFrame:
        """The lap fact as stored in the shared folder: one row per entry, with its pace and a ``packed`` array of laps.

        Both are aggregated while the laps are still partitioned by race. Each lap stores ``clean_median`` instead of its
        own delta, because the median repeats across drivers and compresses well.
        """
        lap_struct = struct(
            "clean_median" if name == "pace_delta_pct" else name
            for name in _LAP_DETAIL_COLUMNS
        )
        return materialise_as_parquet(
            pace.compute_driver_pace(
                self.keyed_laps,
                [*RACE_KEY, *ENTRY_SURROGATE_KEYS],
                packed=f"collect_list({lap_struct})",
            ).drop(*RACE_KEY)
        )

    @shared_property
    def entry_pace(self) -> DataFrame:
        return (
            self.packed_laps.drop("packed")
            if self._keep is None
            else pace.compute_driver_pace(self.fact_laps, ENTRY_SURROGATE_KEYS)
        )

    @shared_property
    def classified_stops(self) -> DataFrame:
        return measures.classify_stops(self.silver.pit_stops)

    @shared_property
    def stints(self) -> DataFrame:
        """Stints for all races, including races missing from the calendar."""
        tyres = self.silver.tyres
        crosswalk = (
            crosswalks.build(tyres, self.silver.results)
            if self._crosswalk is None
            else self._crosswalk
        )
        return materialise(build_race_stints(tyres, crosswalk))

    @shared_property
    def numbered_weather(self) -> DataFrame:
        reading_columns = [
            column
            for column in FACT_COLUMNS["fact_weather"]
            if not column.endswith("_key")
        ]
        weather = filter_to_calendar(
            self.silver.weather, self.silver.calendar
        ).selectExpr(*RACE_KEY, *reading_columns)
        return number_rows(
            weather,
            list(dict.fromkeys(_WEATHER_ORDER + reading_columns)),
            "weather_key",
        )

    def _keyed(self, source_name: str) -> DataFrame:
        """Add race and driver surrogate keys to the named property, dropping rows with no matching race or driver."""
        df, races, drivers, hot_drivers = self.build(
            source_name, "dim_race", "dim_driver", "hot_drivers"
        ).values()
        with_race_key = df.join(races.select(*RACE_KEY, "race_key"), RACE_KEY)
        return hot_drivers.join(
            with_race_key, drivers.select("driver_id", "driver_key"), RACE_KEY, "inner"
        )

    def _fact(self, name: str, df: DataFrame) -> DataFrame:
        fact = df.selectExpr(*FACT_COLUMNS[name])
        return materialise(fact) if self._keep is None else self._keep(name, fact)


def build_central_fact(silver: Silver) -> DataFrame:
    """Build the same rows as ``StarSchema.fact_driver_race`` without building the detail fact tables."""
    return (
        StarSchema(silver)
        .with_keys(partial(measured_results, silver))
        .selectExpr(*FACT_COLUMNS["fact_driver_race"])
    )
