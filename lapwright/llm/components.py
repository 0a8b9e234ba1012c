"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from lapwright.operators.frames import lookup
from lapwright.runtime import scratch, materialise_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for all but the smallest node of each component.

    ``input_edges`` has the columns ``id`` and ``other``. Direction, duplicates, self-loops and null endpoints are
    ignored. In each iteration, a node's smallest neighbour becomes its parent, its edge to the parent is redirected to
    the grandparent, and every other edge moves to the parents of its endpoints. Path lengths halve with each
    iteration, until every component is a star graph.
    """
    with scratch(input_edges.sparkSession) as checkpoint:
        edges = input_edges.filter("id != other").selectExpr(
            "greatest(id, other) AS high", "least(id, other) AS low"
        )
        edges = checkpoint(edges.withColumn("moved", lit(True)))
        while not edges.filter("moved").isEmpty():
            edges = checkpoint(_contract_edges(edges))
        return materialise_as_parquet(
            edges.selectExpr("high AS id", "low AS component_id")
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    edges = lookup(edges, parents, ["high"])
    edges = lookup(edges, parents.selectExpr("high AS low", "parent AS above"), ["low"])
    contracted_edges = edges.selectExpr(
        "if(low = parent, high, parent) AS one",
        "coalesce(above, low) AS other",
        "low != parent OR above IS NOT NULL AS moved",
    ).filter("one != other")
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return contracted_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
