"""Incrementally update each driver's race pace from a stream of laps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwright.domain import ENTRY_KEY, RACE_KEY
from lapwright.functions.sql import named_columns
from lapwright.gold.baselines import compute_lap_baselines
from lapwright.gold.pace import compute_driver_pace, compute_lap_pace
from lapwright.operators.frames import lookup
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import table_path
from lapwright.streaming import batches

NAME = "live_pace"

_SCHEMA = """season INT, round BIGINT, driver_id STRING, pace_pct DOUBLE, analysed_laps BIGINT,
    available_laps BIGINT, reduced_sample BOOLEAN"""


def start(
    laps: DataFrame, pit_stops: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the pace table in ``folder`` from a stream of ``lap_times`` rows; ``pit_stops`` is a static DataFrame."""
    batch_handler = partial(apply_batch, pit_stops=pit_stops, folder=folder)
    return batches.start(
        laps.select(*ENTRY_KEY, "lap", "lap_time_seconds"),
        batch_handler,
        f"{folder}/progress/{NAME}",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pace table: one row per driver and race, computed with the same rules as the star schema."""
    return _table(spark, folder).read()


def apply_batch(
    laps: DataFrame, batch_id: int, pit_stops: DataFrame, folder: str
) -> None:
    """Recompute pace for every race in the micro-batch, since one late-arriving lap can change race-wide medians."""
    history = batches.merge_and_read_history(
        laps, table_path(folder, "lap_log"), batch_id, RACE_KEY
    )
    pace = compute_driver_pace(
        compute_lap_pace(
            compute_lap_baselines(history, filter_stops_to_races(laps, pit_stops))
        )
    )
    _table(laps.sparkSession, folder, laps).replace_groups(pace, RACE_KEY, laps)


def filter_stops_to_races(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Filter pit stops to the races in ``laps``. Each season's round range is pushed down to prune the scan."""
    round_ranges = (
        laps.groupBy("season")
        .agg(*named_columns(first="min(round)", last="max(round)"))
        .collect()
    )
    range_filter = " OR ".join(
        f"season = {season} AND round BETWEEN {first} AND {last}"
        for season, first, last in round_ranges
    )
    return lookup(
        pit_stops.filter(range_filter or "false"),
        laps.select(*RACE_KEY).distinct(),
        RACE_KEY,
        "left_semi",
    )


def _table(
    spark: SparkSession, folder: str, delivery: DataFrame | None = None
) -> RaceBlockTable:
    return RaceBlockTable(spark, table_path(folder, NAME), _SCHEMA, delivery=delivery)
