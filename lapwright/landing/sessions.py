"""Land the timing feed's sessions: one document of tyre or weather records per session of the expected event."""

from functools import partial

from pyspark.sql import DataFrame

from lapwright.domain import RACE_KEY, SESSION_KEY
from lapwright.functions.names import names_differ
from lapwright.functions.sql import literal, named_columns, record, join_sorted_distinct
from lapwright.gold.dimensions import deduplicate_races as calendar_races
from lapwright.landing.bronze import BronzeFolder, get_landed_races
from lapwright.operators.frames import union_all
from lapwright.runtime import run_concurrently, materialise
from lapwright.silver.gate import with_expected_event
from lapwright.sources.tables import Silver

_HEADER_COLUMNS = [
    "circuit",
    "session_name",
    "event_name",
    "event_location",
    "event_date",
]

# Map each record field in a document to its source column.
_TYRE_FIELDS = {
    "Driver": "timing_code",
    "DriverNumber": "string(driver_number)",
    "LapNumber": "lap_number",
    "Stint": "stint",
    "Compound": "compound",
    "TyreLife": "tyre_life",
    "FreshTyre": "fresh_tyre",
}
_WEATHER_FIELDS = {
    "Time": "weather_time_seconds",
    "AirTemp": "air_temp",
    "Humidity": "humidity",
    "Pressure": "pressure",
    "Rainfall": "rainfall",
    "TrackTemp": "track_temp",
    "WindDirection": "wind_direction",
    "WindSpeed": "wind_speed",
}
_FIELDS_BY_DATASET = {"tyres": _TYRE_FIELDS, "weather": _WEATHER_FIELDS}

# Top-level document fields.
_DOCUMENT_HEADER = {
    "season": "season",
    "grand_prix": "header.event_name",
    "circuit": "expected_circuit",
    "session": "session_code",
    "session_name": "header.session_name",
    "event_name": "header.event_name",
    "location": "header.event_location",
    "event_date": "string(header.event_date)",
}
_DOCUMENT_CONTENT = {
    "tyres": {
        "lap_records": "records",
        "compounds": "sort_array(array_compact(array_distinct(entries.Compound)))",
        "laps": "entries",
    },
    "weather": {"weather_records": "records", "weather": "entries"},
}


def land_sessions(
    feed: Silver, expected_events: DataFrame, documents: DataFrame, bronze: BronzeFolder
) -> DataFrame:
    """Write the valid tyre and weather sessions in ``feed`` to bronze, and return every session's status.

    Tyre sessions are skipped for races already in ``documents``. Weather data is small, so it is always reloaded.
    """
    races = with_expected_event(calendar_races(feed.calendar), expected_events).select(
        *RACE_KEY, "circuit_id", "expected"
    )

    def land_dataset(
        dataset: str, records: DataFrame, landed_races: DataFrame | None
    ) -> DataFrame:
        sessions = materialise(validate_sessions(records, races, landed_races))
        bronze.put(
            dataset,
            _build_documents(dataset, records, sessions.filter("status = 'landed'")),
        )
        return sessions.selectExpr(
            f"{literal(dataset)} AS dataset",
            *SESSION_KEY,
            "status",
            "records",
            "compounds",
        )

    landing_jobs = [
        partial(
            land_dataset, "tyres", feed.tyres, get_landed_races(documents, "tyres")
        ),
        partial(land_dataset, "weather", feed.weather, None),
    ]
    return union_all(run_concurrently(feed.spark, landing_jobs))


def validate_sessions(
    records: DataFrame, races: DataFrame, landed_races: DataFrame | None = None
) -> DataFrame:
    """Return one row per session with its ``status``. Names are compared per distinct header, not per record."""
    has_compounds = "compound" in records.columns
    sessions = (
        records.groupBy(
            *SESSION_KEY, *_HEADER_COLUMNS, *(["compound"] if has_compounds else [])
        )
        .count()
        .join(races, RACE_KEY, "left")
        .groupBy(*SESSION_KEY)
        .agg(
            *named_columns(
                records="sum(count)",
                compounds=(
                    join_sorted_distinct("compound")
                    if has_compounds
                    else "string(NULL)"
                ),
                header=f"min(struct({', '.join(_HEADER_COLUMNS)}))",
                circuit_id="first(circuit_id)",
                expected_circuit="first(expected.circuit)",
                is_expected="bool_or(expected IS NOT NULL)",
                wrong_name=f"bool_or({names_differ('event_name', 'expected.event_name')})",
                wrong_location=f"bool_or({names_differ('event_location', 'expected.event_location')})",
                wrong_year="bool_or(NOT year(event_date) <=> season)",
            )
        )
    )
    if landed_races is None:
        sessions = sessions.selectExpr("*", "false AS already_landed")
    else:
        sessions = sessions.join(landed_races, RACE_KEY, "left")
    return sessions.selectExpr(
        "*",
        """CASE
            WHEN already_landed THEN 'already_landed'
            WHEN NOT is_expected THEN 'no_expected_event'
            WHEN wrong_name THEN 'event_name'
            WHEN wrong_location THEN 'location'
            WHEN wrong_year THEN 'event_date'
            ELSE 'landed'
        END AS status""",
    )


def _build_documents(
    dataset: str, records: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build one JSON document per session, sorting its records so the output is deterministic."""
    session_entries = (
        records.repartition(*SESSION_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            *named_columns(
                entries=f"sort_array(collect_list({record(_FIELDS_BY_DATASET[dataset])}))"
            )
        )
    )
    body_expr = f"to_json({record(_DOCUMENT_HEADER | _DOCUMENT_CONTENT[dataset])})"
    return session_entries.join(sessions.hint("shuffle_hash"), SESSION_KEY).selectExpr(
        *SESSION_KEY, "circuit_id", f"{body_expr} AS body"
    )
