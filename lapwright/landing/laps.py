"""Land lap times. Each race spans many pages, so unfinished downloads are checkpointed."""

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.parsing import integer
from lapwright.functions.sql import record
from lapwright.landing import paging
from lapwright.landing.bronze import BronzeFolder, get_landed_races
from lapwright.landing.results import get_latest_results
from lapwright.runtime import materialise
from lapwright.sources.documents import (
    LAPS_SCHEMA,
    flatten_arrays,
    envelope_schema,
    length,
    race_schema,
)
from lapwright.sources.partitioned import RaceBlockTable

CHECKPOINT_SCHEMA = f"""season INT, round BIGINT, circuit_id STRING, resume_offset BIGINT,
    results STRUCT<fetched_at: TIMESTAMP, page_id: BIGINT, max_laps: INT>,
    pages ARRAY<STRUCT<page_offset: BIGINT, fetched_at: TIMESTAMP, page_id: BIGINT, next_offset: BIGINT, total: BIGINT,
        race: {race_schema(Laps=LAPS_SCHEMA)}>>"""


def get_checkpoint_table(bronze: BronzeFolder) -> RaceBlockTable:
    """Return the checkpoint table, which has one row per race with an unfinished download.

    Each row holds the resume offset, the lap count from the latest results and the latest page for each offset.
    ``pages`` is null if the race's results have arrived but its laps haven't been requested yet.
    """
    return RaceBlockTable(
        bronze.spark, f"{bronze.path}/lap_restart_points", CHECKPOINT_SCHEMA
    )


def land_laps(
    responses: DataFrame, documents: DataFrame, bronze: BronzeFolder
) -> DataFrame:
    """Write one document per race whose pages cover exactly the winner's lap count, and return each race's status.

    Races that already have a lap document in ``documents`` are skipped. ``responses`` may be the full log or an
    incremental batch since the last run, in which case the report covers only races with new responses.
    """
    checkpoint_table = get_checkpoint_table(bronze)
    checkpoint_table.publish_pending()
    downloads = _merge_with_checkpoints(responses, checkpoint_table).join(
        get_landed_races(documents, "laps"), RACE_KEY, "left"
    )
    races = materialise(_with_download_status(paging.with_pagination_state(downloads)))

    bronze.put(
        "laps",
        races.filter("status = 'complete'").selectExpr(
            *RACE_KEY, "circuit_id", f"{_document_expr()} AS body"
        ),
    )
    # Delete the checkpoints of completed races only after their documents have been written.
    checkpoint_table.replace_groups(_build_checkpoint_rows(races), RACE_KEY, races)
    return races.filter("held IS NOT NULL").selectExpr(
        *RACE_KEY,
        "status",
        "laps_found",
        "timings",
        "expected_laps",
        "missing_laps",
        "if(status = 'interrupted', next_offset, NULL) AS next_offset",
    )


def _merge_with_checkpoints(
    responses: DataFrame, checkpoint_table: RaceBlockTable
) -> DataFrame:
    """Merge each race that has new lap pages or results with its checkpointed state.

    The latest version of each page and of the results is kept, so incremental and full runs reach the same state.
    """
    results = get_latest_results(responses).filter("status = 'landed'")
    updates = paging.collect_pages_by_race(
        responses, "laps", envelope_schema(Laps=LAPS_SCHEMA)
    ).join(
        results.selectExpr(
            *RACE_KEY, "struct(fetched_at, page_id, max_laps) AS results"
        ),
        RACE_KEY,
        "full",
    )
    checkpoints = checkpoint_table.read().selectExpr(
        *RACE_KEY, "struct(circuit_id, results, pages) AS saved"
    )
    merged = updates.join(checkpoints, RACE_KEY, "left").selectExpr(
        *RACE_KEY,
        "least(circuit_id, saved.circuit_id) AS circuit_id",
        "greatest(results, saved.results) AS results",
        "coalesce(pages, saved.pages) IS NOT NULL AS asked_for",
        f"{paging.merge_page_lists('pages', 'saved.pages')} AS pages",
    )
    return merged.selectExpr(
        "*", "results.max_laps AS expected_laps", "if(asked_for, pages, NULL) AS held"
    )


def _with_download_status(downloads: DataFrame) -> DataFrame:
    """Count laps in the traversed pages and derive each race's status. ``parts`` holds laps or their per-page fragments."""
    lap_struct = (
        f"named_struct('number', {integer('lap.number')}, 'Timings', lap.Timings)"
    )
    parts_expr = f"filter(transform({flatten_arrays('pages.race.Laps')}, lap -> {lap_struct}), part -> part.number IS NOT NULL)"
    return downloads.selectExpr(
        "*",
        f"{parts_expr} AS parts",
        "sort_array(array_distinct(parts.number)) AS numbers",
        f"{length('numbers')} AS laps_found",
        f"{length(flatten_arrays('parts.Timings'))} AS timings",
    ).selectExpr(
        "*",
        f"expected_laps - {length('filter(numbers, lap -> lap BETWEEN 1 AND expected_laps)')} AS missing_laps",
        """CASE
            WHEN already_landed THEN 'already_landed'
            WHEN expected_laps IS NULL THEN 'no_results'
            WHEN ending != 'finished' THEN ending
            WHEN missing_laps > 0 OR laps_found != expected_laps THEN 'incomplete'
            ELSE 'complete'
        END AS status""",
    )


def _document_expr() -> str:
    """Return a SQL expression for the JSON body: race metadata, lap count and sorted laps with timings in page order."""
    lap_struct = record(
        {
            "number": "string(lap)",
            "Timings": flatten_arrays(
                "filter(parts, part -> part.number = lap).Timings"
            ),
        }
    )
    fields = {
        "season": "season",
        "round": "string(round)",
        "raceName": "pages[0].race.raceName",
        "circuit": "pages[0].race.Circuit",
        "date": "pages[0].race.date",
        "time": "pages[0].race.time",
        "totalLaps": "expected_laps",
        "Laps": f"transform(numbers, lap -> {lap_struct})",
    }
    return f"to_json({record(fields)})"


def _build_checkpoint_rows(races: DataFrame) -> DataFrame:
    unfinished = races.filter("status NOT IN ('complete', 'already_landed')")
    return unfinished.selectExpr(
        *RACE_KEY,
        "circuit_id",
        "next_offset AS resume_offset",
        "results",
        "held AS pages",
    )
