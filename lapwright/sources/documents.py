"""JSON schemas and parsing helpers for the two source feeds.

Every leaf field is declared as a string and cast later, so an invalid value affects one field, not the whole document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lapwright.domain import RACE_KEY
from lapwright.functions.sql import is_in, literal
from lapwright.operators.frames import first_per_key


def _struct_type(string_fields: str = "", **nested_fields: str) -> str:
    fields = dict.fromkeys(string_fields.split(), "STRING") | nested_fields
    return f"STRUCT<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def _array_type(string_fields: str = "", **nested_fields: str) -> str:
    return f"ARRAY<{_struct_type(string_fields, **nested_fields)}>"


CIRCUIT_SCHEMA = _struct_type(
    "circuitId url circuitName", Location=_struct_type("lat long locality country")
)
RESULTS_SCHEMA = _array_type(
    "number position positionText points grid laps status",
    Time=_struct_type("time millis"),
    Driver=_struct_type(
        "driverId permanentNumber code givenName familyName dateOfBirth nationality"
    ),
    Constructor=_struct_type("constructorId name nationality"),
    FastestLap=_struct_type(
        "rank lap", Time=_struct_type("time"), AverageSpeed=_struct_type("speed units")
    ),
)
PIT_STOPS_SCHEMA = _array_type("driverId lap stop time duration")
LAPS_SCHEMA = _array_type("number", Timings=_array_type("driverId position time"))


def race_schema(**fields: str) -> str:
    """Return the schema of a race in the results feed, extended with dataset-specific fields."""
    return _struct_type(
        "season round url raceName date time", Circuit=CIRCUIT_SCHEMA, **fields
    )


def envelope_schema(**race_fields: str) -> str:
    """Return the schema of the results feed's response envelope."""
    races_type = f"ARRAY<{race_schema(**race_fields)}>"
    return _struct_type(
        MRData=_struct_type(
            "url limit offset total", RaceTable=_struct_type("season", Races=races_type)
        )
    )


_SESSION_HEADER = (
    "season grand_prix circuit session session_name event_name location event_date"
)
_DATE_SCHEMA = _struct_type("date")

# Bronze document body schemas, keyed by dataset.
BODY_SCHEMAS = {
    "calendar": envelope_schema(
        FirstPractice=_DATE_SCHEMA,
        SecondPractice=_DATE_SCHEMA,
        ThirdPractice=_DATE_SCHEMA,
        Qualifying=_DATE_SCHEMA,
    ),
    "results": envelope_schema(Results=RESULTS_SCHEMA),
    "pit_stops": envelope_schema(PitStops=PIT_STOPS_SCHEMA),
    "laps": _struct_type(
        "season round raceName date time totalLaps",
        circuit=CIRCUIT_SCHEMA,
        Laps=LAPS_SCHEMA,
    ),
    "tyres": _struct_type(
        _SESSION_HEADER,
        laps=_array_type(
            "Driver DriverNumber LapNumber Stint Compound TyreLife FreshTyre"
        ),
    ),
    "weather": _struct_type(
        _SESSION_HEADER,
        weather=_array_type(
            "Time AirTemp Humidity Pressure Rainfall TrackTemp WindDirection WindSpeed"
        ),
    ),
}

RACES_PATH = "doc.MRData.RaceTable.Races"
FIRST_RACE = f"get({RACES_PATH}, 0)"
LATEST_DOCUMENT_ORDER = ["landed_at DESC", "doc_id DESC"]


def length(entries: str) -> str:
    """Return a SQL expression for the size of an array, or 0 if it is null."""
    return f"bigint(coalesce(array_size({entries}), 0))"


def flatten_arrays(arrays: str) -> str:
    """Return a SQL expression that flattens an array of arrays, skipping null inner arrays."""
    return f"flatten(array_compact({arrays}))"


def flatten_timings(laps: str) -> str:
    """Return a SQL expression that flattens lap timings in document order, adding the lap ``number`` to each."""
    timing_struct = "struct(lap.number, timing.driverId, timing.position, timing.time)"
    return flatten_arrays(
        f"transform({laps}, lap -> transform(lap.Timings, timing -> {timing_struct}))"
    )


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read single-line or multiline JSON files as ``bronze_documents`` rows, one per file.

    ``folder`` is partitioned as ``dataset=.../season=.../round=.../circuit_id=...``. If a partition contains several
    files, the most recently modified one is the current version.
    """
    schema = "value STRING, dataset STRING, season INT, round BIGINT, circuit_id STRING"
    files = spark.read.schema(schema).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS doc_id",
        *("dataset", "season", "round", "circuit_id"),
        "_metadata.file_modification_time AS landed_at",
        "value AS body",
    )


def parse_bodies(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` with ``schema`` into ``doc``, which is null unless the body is exactly one complete JSON object.

    ``from_json`` alone would return a partial result for a truncated body. It also discards an entire array if one
    element is not an object, so bodies with a schema mismatch are re-parsed as a variant, which nulls only that
    element. Exploding a single-element array prevents the optimiser from inlining the parse into downstream filters.
    """
    is_object = r"""body RLIKE r'^\s*\{\s*["}]' AND json_array_length(concat('[', body, ']')) = 1"""
    schema_literal = literal(
        StructType.fromDDL(schema).add("_misshapen", "string").simpleString()
    )
    parse_expr = f"if({is_object}, from_json(body, {schema_literal}, map('columnNameOfCorruptRecord', '_misshapen')), NULL)"
    variant_fallback = (
        f"coalesce(try_variant_get(try_parse_json(body), '$', {schema_literal}), doc)"
    )
    parse_with_fallback = f"transform(array({parse_expr}), doc -> if(doc._misshapen IS NULL, doc, {variant_fallback}))"
    return df.selectExpr("*", f"explode({parse_with_fallback}) AS doc").withColumn(
        "doc", col("doc").dropFields("_misshapen")
    )


def get_latest_documents(documents: DataFrame, dataset: str) -> DataFrame:
    """Parse and return the latest version of each document in a dataset. Older versions are never parsed.

    Documents with a ``session_code`` column, such as those from ``landing.sessions``, are versioned per session.
    """
    key = (
        [*RACE_KEY, "session_code"] if "session_code" in documents.columns else RACE_KEY
    )
    latest_documents = first_per_key(
        documents.filter(is_in("dataset", [dataset])), key, LATEST_DOCUMENT_ORDER
    )
    return parse_bodies(latest_documents, BODY_SCHEMAS[dataset])
