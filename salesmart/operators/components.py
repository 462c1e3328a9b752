"""Connected components of an undirected graph in a logarithmic number of iterations.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node is merged into the node with the lowest hash among itself and its
neighbours. Reseeding the hash each iteration shrinks any graph, including long chains, by a constant
factor. Only aggregations and joins are used, so no task has to collect all of a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``component``, identified by a representative node.

    ``edges`` has two columns of the same type. Duplicates, self-loops and null endpoints are ignored.
    """
    graph = _to_simple_graph(edges.toDF("a", "b"))
    contractions = []
    while not graph.isEmpty():
        contractions.append(
            materialize(_select_representatives(graph, seed=len(contractions)))
        )
        graph = _to_simple_graph(
            relabel(relabel(graph, "a", contractions[-1]), "b", contractions[-1])
        )

    components = contractions.pop() if contractions else graph.toDF("node", "component")
    for contraction in reversed(contractions):
        components = relabel(contraction, "component", components)
    return materialize(components) if contractions else components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    joined = skew_join(df, components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["node"].alias("component"))
