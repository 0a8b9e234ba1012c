"""Land pit stops from the feed's paginated responses."""

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.sql import record
from lapwright.landing import paging
from lapwright.landing.bronze import BronzeFolder
from lapwright.runtime import materialise
from lapwright.sources.documents import BODY_SCHEMAS, flatten_arrays, length

_RACE_HEADER = ("season", "round", "url", "raceName", "Circuit", "date", "time")


def land_pit_stops(responses: DataFrame, bronze: BronzeFolder) -> DataFrame:
    """Write one document per race whose stop count matches the declared total, and return every race's status.

    ``status`` is 'complete', 'count_mismatch', 'stalled' or 'interrupted', the last with the ``next_offset`` to fetch.
    """
    races = materialise(
        paging.with_pagination_state(
            paging.collect_pages_by_race(
                responses, "pit_stops", BODY_SCHEMAS["pit_stops"]
            )
        )
        .selectExpr("*", f"{flatten_arrays('pages.race.PitStops')} AS entries")
        .selectExpr(
            *RACE_KEY,
            "circuit_id",
            f"{length('pages')} AS pages_read",
            f"{length('entries')} AS stops",
            "get(pages, 0).total AS declared_total",
            """CASE
                WHEN ending != 'finished' THEN ending
                WHEN stops = declared_total THEN 'complete'
                ELSE 'count_mismatch'
            END AS status""",
            "if(ending = 'interrupted', next_offset, NULL) AS next_offset",
            f"if(status = 'complete', {_document_expr()}, NULL) AS body",
        )
    )
    bronze.put(
        "pit_stops",
        races.filter("status = 'complete'").select(*RACE_KEY, "circuit_id", "body"),
    )
    return races.select(
        *RACE_KEY, "status", "pages_read", "stops", "declared_total", "next_offset"
    )


def _document_expr() -> str:
    """Build SQL for a JSON document in the feed's response format, with all stops on a single page."""
    race = record(
        {field: f"pages[0].race.{field}" for field in _RACE_HEADER}
        | {"PitStops": "entries"}
    )
    race_table = record({"season": "string(season)", "Races": f"array({race})"})
    pagination_fields = {
        "limit": "string(size(entries))",
        "offset": "'0'",
        "total": "string(size(entries))",
    }
    return f"to_json({record({'MRData': record(pagination_fields | {'RaceTable': race_table})})})"
