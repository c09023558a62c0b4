"""Join-based connected components using the connect, shortcut and alter steps (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.operators.balance import NARROW_ROW_BYTES, broadcast_if_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the smallest node id in its ``component``. That root node gets no row.

    ``edges`` has two columns of node ids. Each iteration halves the paths of minimum-neighbour
    pointers, so the iteration count is logarithmic in component size. Neighbours are aggregated and
    never collected into lists, so nodes may have any degree.
    """
    while True:
        oriented = (
            edges.toDF("a", "b")
            .filter("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        unique_edges = materialize(oriented.distinct())
        endpoints = unique_edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, lower)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), count("*").alias("degree")
        )
        # Once a component has converged to a star, each node is the root (no parent) or a leaf (degree 1).
        internal_nodes, metrics = materialize_with_metrics(
            nodes.filter("parent IS NOT NULL AND degree > 1").drop("degree"),
            rows=count("*"),
        )
        if not metrics["rows"]:
            return unique_edges.toDF("node", "component")
        internal_nodes = broadcast_if_small(
            internal_nodes, metrics["rows"] * NARROW_ROW_BYTES
        )
        edges = (
            unique_edges.join(internal_nodes.toDF("high", "above_high"), "high", "left")
            .join(internal_nodes.toDF("low", "above_low"), "low", "left")
            .selectExpr(
                "IF(above_high != low, above_high, high)", "coalesce(above_low, low)"
            )
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, given the result of ``connected_components``."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
