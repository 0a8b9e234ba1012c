"""Test data builders for table rows, API responses and bronze documents."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwright.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=UTC)
DEFAULTS = {"season": 2020, "round": 1, "circuit_id": "ring", "session_code": "R"}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table, filling omitted columns with their default or null."""
    return pa.Table.from_pylist(
        [DEFAULTS | row for row in rows],
        to_arrow_schema(StructType.fromDDL(SCHEMAS[name])),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_large_lap_table(spark: SparkSession) -> DataFrame:
    """Build 20,000 laps with distinct times: 20 races across two seasons, each with 20 drivers and 50 laps."""
    return spark.range(20_000, numPartitions=2).selectExpr(
        "int(2020 + id div 1000 % 2) AS season",
        "id div 1000 AS round",
        "string(id % 20) AS driver_id",
        "int(id div 20 % 50) AS lap",
        "90 + sin(id) AS lap_time_seconds",
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_envelope(
    race: dict | None, offset: int = 0, limit: int = 100, total: int | str = 0
) -> str:
    races = (
        []
        if race is None
        else [{"raceName": "Ring Trophy", "Circuit": {"circuitId": "ring"}} | race]
    )
    pagination = {"offset": str(offset), "limit": str(limit), "total": str(total)}
    return json.dumps({"MRData": pagination | {"RaceTable": {"Races": races}}})


def make_results_body(*drivers: str | None, laps: int = 2) -> str:
    entries = [
        {"position": str(pos), "laps": str(laps), "Driver": {"driverId": driver}}
        for pos, driver in enumerate(drivers, 1)
    ]
    return make_envelope({"Results": entries}, total=len(entries))


def make_lap(number: int | str, *drivers: str, time: str = "1:30.000") -> dict:
    timings = [
        {"driverId": driver, "position": str(pos), "time": time}
        for pos, driver in enumerate(drivers, 1)
    ]
    return {"number": str(number), "Timings": timings}


def make_response(page_id: int, dataset: str, body: str | None, **overrides) -> dict:
    """Build a response log row whose ``fetched_at`` increases with ``page_id``."""
    metadata = {
        "page_id": page_id,
        "fetched_at": BASE_TIMESTAMP + timedelta(minutes=page_id),
        "page_offset": 0,
        "http_status": 200,
    }
    return metadata | {"dataset": dataset, "body": body} | overrides


def make_document(doc_id: int, dataset: str, body: str, **overrides) -> dict:
    """Build a bronze document row whose ``landed_at`` increases with ``doc_id``."""
    return {
        "doc_id": doc_id,
        "dataset": dataset,
        "landed_at": BASE_TIMESTAMP + timedelta(minutes=doc_id),
        "body": body,
    } | overrides
