"""Track pages received, failures and completeness for each paginated download as its responses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwright.domain import RACE_KEY
from lapwright.functions.sql import named_columns, over
from lapwright.landing.paging import parse_pages
from lapwright.runtime import cached
from lapwright.sources.documents import (
    FIRST_RACE,
    LAPS_SCHEMA,
    PIT_STOPS_SCHEMA,
    RESULTS_SCHEMA,
    flatten_arrays,
    envelope_schema,
    length,
)
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import table_path
from lapwright.streaming import batches

NAME = "download_progress"
DOWNLOAD_KEY = ["dataset", *RACE_KEY]

_SCHEMA = """dataset STRING, season INT, round BIGINT, responses BIGINT, throttled BIGINT, unusable BIGINT,
    pages_held BIGINT, entries_covered BIGINT, declared_total BIGINT, complete BOOLEAN"""


def start(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the progress table in ``folder`` from a stream of ``api_pages`` rows."""
    return batches.start(
        responses,
        partial(apply_batch, folder=folder),
        f"{folder}/progress/{NAME}",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the progress table: one row per dataset and race."""
    return _table(spark, folder).read()


def apply_batch(responses: DataFrame, batch_id: int, folder: str) -> None:
    """Log a summary of each response and recompute progress for the affected downloads from their full history."""
    with cached(summarise_responses(responses)) as summaries:
        history = batches.merge_and_read_history(
            summaries, table_path(folder, "response_log"), batch_id, DOWNLOAD_KEY
        )
        _table(responses.sparkSession, folder, summaries).replace_groups(
            progress(history), DOWNLOAD_KEY, summaries
        )


def summarise_responses(responses: DataFrame) -> DataFrame:
    """Extract each response's pagination metadata and drop its body. ``page`` is null for unusable responses."""
    entry_arrays = (
        f"{FIRST_RACE}.Results",
        f"{FIRST_RACE}.PitStops",
        flatten_arrays(f"{FIRST_RACE}.Laps.Timings"),
    )
    page_struct = f"""struct(fetched_at, page_id, body_total AS total, body_offset AS first_entry,
        try_add(body_offset, {" + ".join(map(length, entry_arrays))}) AS end_entry)"""
    return parse_pages(
        responses,
        envelope_schema(
            Results=RESULTS_SCHEMA, PitStops=PIT_STOPS_SCHEMA, Laps=LAPS_SCHEMA
        ),
    ).selectExpr(
        *DOWNLOAD_KEY,
        "page_offset",
        "page_id",
        "http_status",
        f"if(usable, {page_struct}, NULL) AS page",
    )


def progress(summaries: DataFrame) -> DataFrame:
    """Compute progress per download. Pages may overlap, so each counts only entries not covered by preceding pages."""
    preceding_window = over(
        DOWNLOAD_KEY,
        ["page.first_entry", "page_offset"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    count_exprs = {
        "responses": "count(*)",
        "throttled": "count_if(http_status = 429)",
        "unusable": "count_if(page IS NULL)",
    }
    return (
        summaries.distinct()
        .groupBy(*DOWNLOAD_KEY, "page_offset")
        .agg(*named_columns(**count_exprs, page="max(page)"))
        .selectExpr(
            "*",
            f"page.end_entry - greatest(page.first_entry, max(page.end_entry) {preceding_window}) AS added",
        )
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            *named_columns(
                **{column: f"sum({column})" for column in count_exprs},
                pages_held="count(page)",
                entries_covered="sum(greatest(added, 0))",
                declared_total="max(page).total",
            )
        )
        .selectExpr("*", "entries_covered <=> declared_total AS complete")
    )


def _table(
    spark: SparkSession, folder: str, delivery: DataFrame | None = None
) -> RaceBlockTable:
    return RaceBlockTable(spark, table_path(folder, NAME), _SCHEMA, delivery=delivery)
