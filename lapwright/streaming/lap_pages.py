"""Incrementally update a lap table from a stream of API responses, without waiting for a race to be complete."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwright.domain import RACE_KEY, RACE_LAP_KEY
from lapwright.landing.paging import LATEST_RESPONSE_ORDER
from lapwright.operators.frames import first_per_key, union_all
from lapwright.runtime import cached, run_concurrently
from lapwright.silver.datasets import LAPS
from lapwright.sources import documents
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import table_path
from lapwright.streaming import batches

NAME = "live_laps"

_SCHEMA = """season INT, round BIGINT, lap INT, driver_id STRING, page_id BIGINT, track_position INT,
    lap_time_seconds DOUBLE, fetched_at TIMESTAMP"""
_TYPED_COLUMNS = ("lap", "driver_id", "track_position", "lap_time_seconds")
_DEDUP_ORDER = [*LATEST_RESPONSE_ORDER, *LAPS.preference_order]


def start(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert lap timings from a stream of ``api_pages`` rows into the table in ``folder``."""
    lap_pages = responses.filter("dataset = 'laps'")
    return batches.start(
        lap_pages,
        partial(apply_batch, folder=folder),
        f"{folder}/progress/{NAME}",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lap table: one row per race, lap and driver, from the latest page that contains it."""
    return _table(spark, folder).read().drop("fetched_at")


def apply_batch(pages: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert a micro-batch's lap timings and quarantine failed or unparseable pages.

    Each row stores its page's fetch timestamp, so a late-arriving page can't overwrite newer data.
    """
    parsed_pages = documents.parse_bodies(
        pages, documents.envelope_schema(Laps=documents.LAPS_SCHEMA)
    ).selectExpr(
        *RACE_KEY,
        "page_id",
        "fetched_at",
        "CASE WHEN NOT http_status <=> 200 THEN 'failed' WHEN doc IS NULL THEN 'unreadable' END AS reason",
        "if(reason IS NULL, NULL, body) AS payload",
        f"if(reason IS NULL, {documents.flatten_timings(f'{documents.FIRST_RACE}.Laps')}, NULL) AS entries",
    )
    with cached(parsed_pages):
        timings = (
            parsed_pages.selectExpr(
                *RACE_KEY,
                "page_id",
                "fetched_at",
                "posexplode(entries) AS (ordinal, entry)",
            )
            .selectExpr(
                "* EXCEPT (entry)",
                *(
                    f"{LAPS.entry_columns[column]} AS {column}"
                    for column in _TYPED_COLUMNS
                ),
            )
            .dropna(subset=LAPS.required)
        )

        def upsert_timings(existing_rows: DataFrame) -> DataFrame:
            return first_per_key(
                union_all([existing_rows, timings]),
                [*RACE_LAP_KEY, "driver_id"],
                _DEDUP_ORDER,
            )

        table = _table(pages.sparkSession, folder, pages)
        run_concurrently(
            pages.sparkSession,
            [
                lambda: table.revise_groups(
                    parsed_pages.filter("reason IS NULL"), RACE_KEY, upsert_timings
                ),
                lambda: batches.write_quarantine(
                    parsed_pages.filter("reason IS NOT NULL").drop("entries"),
                    folder,
                    NAME,
                    batch_id,
                ),
            ],
        )


def _table(
    spark: SparkSession, folder: str, delivery: DataFrame | None = None
) -> RaceBlockTable:
    return RaceBlockTable(spark, table_path(folder, NAME), _SCHEMA, delivery=delivery)
