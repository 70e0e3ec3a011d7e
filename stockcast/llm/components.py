"""Connected components using only DataFrame operations.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Iterations grow logarithmically with component size, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stockcast.llm.rows import ScratchDirectory
from stockcast.operators.skew import prepare_skew_lookup
from stockcast.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored, so
    nodes with no other edges are omitted. A high-degree node's neighbours are never collected
    into one task.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        current_edges = scratch.stage(
            edges.toDF("one", "other")
            .filter("one <> other")
            .selectExpr("greatest(one, other) high", "least(one, other) low")
            .distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = scratch.stage(
                _small_star(scratch.stage(_large_star(current_edges)))
            )
        roots = current_edges.selectExpr("low node", "low component").distinct()
        return stage(roots.union(current_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    not_converged = F.max("has_smaller") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_skew_lookup(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) high", "smallest low"
    ).distinct()
