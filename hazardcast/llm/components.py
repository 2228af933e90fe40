"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.documents import materialize_and_release_shuffles
from hazardcast.operators.joins import lookup_join


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_parent = lookup_join(
        edges, _find_parents(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return edges_with_parent.select(
        "high", F.coalesce("parent", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_parent = lookup_join(edges, _find_parents(edges), ["high"])
    return edges_with_parent.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. The edge count never grows,
    high-degree nodes are pre-aggregated and salted, and each step is written to shared storage.
    """
    edges = materialize_and_release_shuffles(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_release_shuffles(
            _large_star(materialize_and_release_shuffles(_small_star(edges)))
        )
    return edges.selectExpr("high AS node", "low AS root")
