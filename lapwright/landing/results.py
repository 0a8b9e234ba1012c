"""Land race results, which the feed delivers in a single response."""

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY
from lapwright.functions.parsing import integer
from lapwright.landing.bronze import BronzeFolder
from lapwright.landing.paging import HAS_RACE, LATEST_RESPONSE_ORDER
from lapwright.operators.frames import first_per_key
from lapwright.runtime import materialise
from lapwright.sources.documents import BODY_SCHEMAS, FIRST_RACE, length, parse_bodies


def get_latest_results(responses: DataFrame) -> DataFrame:
    """Return each requested race with its latest usable response, even if a later request failed."""
    results_path = f"{FIRST_RACE}.Results"
    column_exprs = {
        "page_id": "page_id",
        "results": length(results_path),
        "max_laps": f"array_max(transform({results_path}, result -> {integer('result.laps')}))",
        "body": "body",
    }
    responses_with_status = (
        parse_bodies(responses.filter("dataset = 'results'"), BODY_SCHEMAS["results"])
        .selectExpr("*", f"page_offset = 0 AND {HAS_RACE} AS usable")
        .selectExpr(
            *RACE_KEY,
            "circuit_id",
            "fetched_at",
            "if(usable, 'landed', 'no_data') AS status",
            *(
                f"if(usable, {sql}, NULL) AS {name}"
                for name, sql in column_exprs.items()
            ),
        )
    )
    return first_per_key(
        responses_with_status, RACE_KEY, ["status != 'landed'", *LATEST_RESPONSE_ORDER]
    )


def land_results(responses: DataFrame, bronze: BronzeFolder) -> DataFrame:
    """Write each race's latest usable response to bronze unchanged, and return every requested race's status."""
    races = materialise(get_latest_results(responses))
    bronze.put(
        "results",
        races.filter("status = 'landed'").select(*RACE_KEY, "circuit_id", "body"),
    )
    return races.select(*RACE_KEY, "status", "page_id", "results", "max_laps")
