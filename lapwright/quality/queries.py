"""The quality profiles as functions of a session and a folder of silver tables."""

from pyspark.sql import DataFrame, SparkSession
from lapwright.silver import crosswalk
from lapwright.sources.tables import LOGICAL_KEYS, Silver
