"""Rebuild stints from the timing feed's per-lap tyre records.

Laps can be duplicated or missing, so stint length is a distinct lap count. Lap numbers are packed into 64-bit masks
before the first shuffle. The masks merge losslessly, so each stint shuffles one or two rows instead of one per lap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapwright.domain import ENTRY_KEY, SESSION_KEY
from lapwright.functions.sql import named_columns
from lapwright.silver.crosswalk import join_driver_ids

# A compound run is a car's laps on one compound within one stint.
COMPOUND_RUN_KEY = [*SESSION_KEY, "timing_code", "stint", "compound"]

# Count distinct laps in a group of ``build_lap_masks`` rows: fold the masks in block order, counting only new bits.
_SEEN_LAPS_MASK = "if(part.lap_block = so_far.lap_block, so_far.lap_mask, 0L)"
DISTINCT_LAPS = f"""aggregate(
    sort_array(collect_list(struct(lap_block, lap_mask))),
    struct(0 AS lap_block, 0L AS lap_mask, 0L AS laps),
    (so_far, part) -> struct(
        part.lap_block,
        part.lap_mask | {_SEEN_LAPS_MASK} AS lap_mask,
        so_far.laps + bit_count(part.lap_mask & ~{_SEEN_LAPS_MASK}) AS laps
    )
).laps"""


def build_lap_masks(tyres: DataFrame) -> DataFrame:
    """Aggregate tyre records into a lap bitmask and summary statistics per compound run and 64-lap block."""
    return tyres.groupBy(
        *COMPOUND_RUN_KEY, expr("shiftright(lap_number, 6) AS lap_block")
    ).agg(
        *named_columns(
            lap_mask="bit_or(shiftleft(1L, lap_number & 63))",
            records="count(*)",
            first_lap="min(lap_number)",
            last_lap="max(lap_number)",
            first_tyre_life="min(tyre_life)",
            last_tyre_life="max(tyre_life)",
            tyre_life_records="count(tyre_life)",
        )
    )


def merge_masks(masks: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge ``build_lap_masks`` rows per group, adding a distinct ``observed_laps`` count and sorted ``compounds``."""
    return masks.groupBy(*group_columns).agg(
        *named_columns(
            observed_laps=DISTINCT_LAPS,
            compounds="sort_array(collect_set(compound))",
            records="sum(records)",
            first_lap="min(first_lap)",
            last_lap="max(last_lap)",
            first_tyre_life="min(first_tyre_life)",
            last_tyre_life="max(last_tyre_life)",
            tyre_life_records="sum(tyre_life_records)",
        )
    )


def build_driver_masks(tyres: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build lap masks for race stints with a stint number and a matched driver, partitioned by entry for later steps."""
    return join_driver_ids(
        build_lap_masks(tyres.filter("stint IS NOT NULL")), crosswalk
    ).repartition(*ENTRY_KEY)


def build_race_stints(tyres: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per entry and stint. If a stint has several compounds, use the last in alphabetical order."""
    return merge_masks(
        build_driver_masks(tyres, crosswalk), [*ENTRY_KEY, "stint"]
    ).selectExpr(
        *ENTRY_KEY,
        "stint",
        "array_max(compounds) AS compound",
        "observed_laps",
        "first_tyre_life",
        "last_tyre_life",
        "size(compounds) AS compounds_recorded",
    )


def compute_stint_features(
    stints: DataFrame, entry_key: list[str] = ENTRY_KEY
) -> DataFrame:
    """Compute each entry's stint and compound counts, first compound, main compound by laps and mean stint length."""
    return (
        stints.groupBy(*entry_key, "compound")
        .agg(
            *named_columns(
                stints="count(*)",
                laps="sum(observed_laps)",
                opened_race="bool_or(stint = 1)",
            )
        )
        .groupBy(*entry_key)
        .agg(
            *named_columns(
                stint_count="sum(stints)",
                compound_count="count(compound)",
                first_compound="max(if(opened_race, compound, NULL))",
                main_compound="min_by(compound, struct(compound IS NULL, -laps, compound))",
                mean_stint_laps="sum(laps) / sum(stints)",
            )
        )
    )
