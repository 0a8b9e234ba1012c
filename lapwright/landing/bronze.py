"""Bronze layer storage for the landing jobs.

Documents are stored as JSON Lines, partitioned by dataset and race block, because one file per race would cause a
small files problem at scale. Reads return the ``bronze_documents`` columns and are the input to the silver loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapwright.domain import SESSION_KEY
from lapwright.functions.sql import literal
from lapwright.operators.frames import union_all
from lapwright.sources.documents import BODY_SCHEMAS
from lapwright.sources.partitioned import RaceBlockTable
from lapwright.sources.tables import SCHEMAS

# Documents without a session code default to the race session.
_RACE_SESSION = "'R' AS session_code"


class BronzeFolder:
    """Stores the current JSON document for each dataset, race and session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def put(self, dataset: str, documents: DataFrame) -> None:
        """Store rows of season, round, circuit_id, body and optionally session_code, replacing earlier versions."""
        with_metadata = _with_default_session(documents).selectExpr(
            "*",
            f"{literal(dataset)} AS dataset",
            "current_timestamp() AS landed_at",
            f"xxhash64({literal(dataset)}, season, round, session_code, body) AS doc_id",
        )
        self._table(dataset).replace_groups(with_metadata, SESSION_KEY)

    def read(self, *external_documents: DataFrame) -> DataFrame:
        """Read all documents in the folder and union them with any ``external_documents``.

        ``dataset`` is a literal in each dataset's branch of the union, so filtering on it prunes the other datasets' files.
        """
        dataset_dfs = (
            self._table(dataset).read().withColumn("dataset", lit(dataset))
            for dataset in BODY_SCHEMAS
        )
        return union_all(
            [*dataset_dfs, *map(_with_default_session, external_documents)]
        )

    def _table(self, dataset: str) -> RaceBlockTable:
        schema = f"{SCHEMAS['bronze_documents']}, session_code STRING"
        return RaceBlockTable(self.spark, f"{self.path}/{dataset}", schema, "json")


def _with_default_session(documents: DataFrame) -> DataFrame:
    return (
        documents
        if "session_code" in documents.columns
        else documents.selectExpr("*", _RACE_SESSION)
    )


def get_landed_races(documents: DataFrame, dataset: str) -> DataFrame:
    """Return the races with at least one document in ``dataset``, with ``already_landed`` set to true."""
    races = (
        documents.filter(f"dataset = {literal(dataset)}")
        .select("season", "round")
        .distinct()
    )
    return races.selectExpr("*", "true AS already_landed")
