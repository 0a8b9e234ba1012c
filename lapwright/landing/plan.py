"""Determine which documents still need to be fetched."""

from pyspark.sql import DataFrame

from lapwright.domain import FIRST_TIMING_SEASON, RACE_KEY
from lapwright.functions.sql import is_in, literal, named_columns
from lapwright.operators.frames import first_per_key
from lapwright.silver.datasets import CALENDAR
from lapwright.silver.loading import extract_typed_entries
from lapwright.sources.documents import get_latest_documents

RESULTS_FEED = ["results", "laps", "pit_stops"]
TIMING_FEED = ["tyres", "weather"]


def landing_plan(documents: DataFrame, circuit_id: str | None = None) -> DataFrame:
    """Return one row per calendar race and expected dataset: 'skip' if any version has landed, otherwise 'fetch'.

    Only the bodies of calendar documents are read. ``circuit_id`` limits the plan to one circuit.
    """
    calendar_entries = extract_typed_entries(
        CALENDAR, get_latest_documents(documents, CALENDAR.name)
    ).filter("fault IS NULL")
    races = first_per_key(calendar_entries, RACE_KEY, CALENDAR.preference_order)
    if circuit_id is not None:
        races = races.filter(is_in("circuit_id", [circuit_id]))
    datasets_expr = f"if(season >= {FIRST_TIMING_SEASON}, {literal(RESULTS_FEED + TIMING_FEED)}, {literal(RESULTS_FEED)})"
    expected = races.selectExpr(
        *RACE_KEY, f"explode({datasets_expr}) AS dataset", "circuit_id"
    )
    landed = documents.groupBy(*RACE_KEY, "dataset").agg(
        *named_columns(
            versions="count(*)", doc_id="max_by(doc_id, struct(landed_at, doc_id))"
        )
    )
    return expected.join(landed, [*RACE_KEY, "dataset"], "left").selectExpr(
        *expected.columns,
        "coalesce(versions, 0) AS versions",
        "doc_id",
        "if(doc_id IS NULL, 'fetch', 'skip') AS action",
    )
