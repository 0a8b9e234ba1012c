"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapwright.analysis import queries as analysis
from lapwright.gold import queries as gold
from lapwright.landing import queries as landing
from lapwright.ml import queries as ml
from lapwright.plans import queries as plans
from lapwright.quality import queries as quality
from lapwright.silver import queries as silver
from lapwright.streaming import queries as streaming

# A query is any public function with the signature ``(spark, data_dir)`` in a package's ``queries`` module.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (landing, silver, gold, quality, analysis, ml, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
