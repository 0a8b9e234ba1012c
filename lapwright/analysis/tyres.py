"""Tyre compound usage, stint lengths and strategy analysis."""

from pyspark.sql import DataFrame

from lapwright.domain import ENTRY_KEY, SESSION_KEY, TIMING_CODE_KEY
from lapwright.functions.numeric import percent
from lapwright.functions.sql import named_columns, over
from lapwright.gold.stints import (
    COMPOUND_RUN_KEY,
    build_driver_masks,
    build_lap_masks,
    merge_masks,
)
from lapwright.operators.checks import with_unique_assertion
from lapwright.operators.frames import lookup
from lapwright.operators.quantiles import describe_columns
from lapwright.runtime import materialise
from lapwright.silver.crosswalk import driver_ids


def audit_stints(tyres: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per stint in the timing feed, with its compounds, missing laps, tyre age and driver.

    Driver IDs are left-joined and duplicate crosswalk keys raise an error, so the join preserves the row count.
    """
    stint_key = [*SESSION_KEY, "timing_code", "stint"]
    drivers = with_unique_assertion(
        driver_ids(crosswalk), TIMING_CODE_KEY, "the crosswalk"
    )
    return (
        merge_masks(build_lap_masks(tyres), stint_key)
        .join(drivers, TIMING_CODE_KEY, "left")
        .selectExpr(
            *stint_key,
            "driver_id",
            "records",
            "bigint(size(compounds)) AS compound_count",
            "array_join(compounds, ', ') AS compounds",
            "first_lap",
            "last_lap",
            "observed_laps",
            "bigint(last_lap) - first_lap + 1 AS expected_laps",
            "expected_laps - observed_laps AS missing_laps",
            "first_tyre_life",
            "last_tyre_life",
            "tyre_life_records",
            "CASE WHEN first_tyre_life = 1 THEN 'new' WHEN first_tyre_life > 1 THEN 'used' END AS tyre_start",
        )
    )


def compute_compound_usage(tyres: DataFrame) -> DataFrame:
    """Compute each compound's share of laps per season and overall, zero-filling seasons in which it wasn't used."""
    counts = tyres.filter("compound IS NOT NULL").groupBy("season", "compound").count()
    season_totals = (
        counts.groupBy("season")
        .agg(*named_columns(season_records="sum(count)"))
        .selectExpr(
            "struct(collect_list(struct(season, season_records)) AS seasons, sum(season_records) AS records)"
        )
    )
    return (
        counts.groupBy("compound")
        .agg(
            *named_columns(
                by_season="map_from_entries(collect_list(struct(season, count)))",
                compound_records="sum(count)",
                compound_seasons="count(*)",
            )
        )
        .withColumn("overall", season_totals.scalar())
        .selectExpr("*", "inline(overall.seasons)")
        .selectExpr(
            "season",
            "compound",
            "coalesce(by_season[season], 0) AS records",
            f"{percent('records', 'season_records')} AS season_pct",
            "compound_records",
            "compound_seasons",
            f"{percent('compound_records', 'overall.records')} AS overall_pct",
        )
    )


def summarize_stint_lengths(tyres: DataFrame) -> DataFrame:
    """Summarize stint lengths per compound, with the percentage of stints started on new and used tyres."""
    stints = merge_masks(
        build_lap_masks(tyres.filter("compound IS NOT NULL")), COMPOUND_RUN_KEY
    ).selectExpr(
        "compound",
        "observed_laps AS laps",
        "last_tyre_life",
        "(first_tyre_life = 1) IS TRUE AS is_new",
        "(first_tyre_life > 1) IS TRUE AS is_used",
    )
    return describe_columns(
        stints, ["compound"], stints.columns[1:], (25, 50, 75)
    ).selectExpr(
        "compound",
        "laps.n AS stints",
        "laps.mean_value AS mean_laps",
        "laps.p25 AS p25_laps",
        "laps.p50 AS median_laps",
        "laps.p75 AS p75_laps",
        "bigint(laps.max_value) AS longest_laps",
        "last_tyre_life.p50 AS median_last_tyre_life",
        "100 * is_new.mean_value AS new_pct",
        "100 * is_used.mean_value AS used_pct",
    )


def strategies(tyres: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each entry's compound sequence in stint order. Missing compounds appear as 'nan'."""
    ordered_compounds = "sort_array(collect_list(struct(stint, isnull(compound), coalesce(compound, 'nan') AS name))).name"
    return (
        merge_masks(
            build_driver_masks(tyres, crosswalk), [*ENTRY_KEY, "stint", "compound"]
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            *named_columns(
                compound_sequence=f"array_join({ordered_compounds}, ' → ')",
                stint_count="bigint(size(collect_set(stint)))",
                compound_count="bigint(size(collect_set(compound)))",
                observed_laps="sum(observed_laps)",
            )
        )
    )


def compute_strategy_frequency(entry_strategies: DataFrame) -> DataFrame:
    """Compute the per-season frequency of each compound sequence and stint count in the output of ``strategies``."""
    group_cols = ["season", "stint_count"]
    counts = materialise(
        entry_strategies.groupBy(*group_cols, "compound_sequence").agg(
            *named_columns(driver_races="count(*)", drivers="count(DISTINCT driver_id)")
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        *named_columns(
            with_as_many_stints="sum(driver_races)",
            in_season=f"sum(sum(driver_races)) {over(['season'])}",
        )
    )
    return lookup(counts, totals, group_cols).selectExpr(
        *counts.columns,
        f"{percent('driver_races', 'in_season')} AS season_pct",
        f"{percent('with_as_many_stints', 'in_season')} AS stint_count_pct",
    )
