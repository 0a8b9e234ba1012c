"""Intermediate tables shared by the analyses."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapwright.analysis import combined, pace, pit_stops, tyre_pace, tyres, weather
from lapwright.gold.baselines import compute_lap_baselines
from lapwright.runtime import shared_property
from lapwright.silver import crosswalk
from lapwright.sources.tables import Silver


class AnalysisTables:
    """Derives each intermediate table from the silver layer on first access.

    By default the tables are lazy query plans, which Spark prunes to what a single analysis needs. To run many
    analyses, pass ``keep=runtime.materialise`` so each table is computed once. Lap-level tables are partitioned by
    race; pass ``keep_laps=runtime.materialise_in_place`` to avoid another shuffle downstream.
    """

    def __init__(
        self,
        silver: Silver,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep_laps: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.silver = silver
        self._keep = keep
        self._keep_laps = keep_laps or keep

    @shared_property
    def lap_context(self) -> DataFrame:
        return self._keep_laps(
            pace.lap_context(
                compute_lap_baselines(self.silver.laps, self.silver.pit_stops)
            )
        )

    @shared_property
    def pace(self) -> DataFrame:
        return self._keep(pace.summarize_pace(self.lap_context))

    @shared_property
    def stops(self) -> DataFrame:
        return self._keep(pit_stops.summarize_stops(self.silver.pit_stops))

    @shared_property
    def extreme_stops(self) -> DataFrame:
        return pit_stops.build_extreme_stop_context(
            self.silver.pit_stops, self.lap_context
        )

    @shared_property
    def crosswalk(self) -> DataFrame:
        return self._keep(crosswalk.build(self.silver.tyres, self.silver.results))

    @shared_property
    def strategies(self) -> DataFrame:
        return self._keep(tyres.strategies(self.silver.tyres, self.crosswalk))

    @shared_property
    def tyre_laps(self) -> DataFrame:
        return self._keep_laps(
            tyre_pace.join_tyre_laps_with_pace(
                self.silver, self.crosswalk, self.lap_context
            )
        )

    @shared_property
    def conditions(self) -> DataFrame:
        return self._keep(
            weather.compare_rain_with_wet_tyres(self.silver.weather, self.silver.tyres)
        )

    @shared_property
    def base(self) -> DataFrame:
        sources = self.pace, self.stops, self.strategies, self.conditions
        return self._keep(
            combined.build_combined_dataset(self.silver.results, *sources)
        )
