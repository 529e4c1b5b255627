"""Distributed connected components over an edge list, without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.tables import materialize_lookup
from rentmark.sources.scratch import checkpoint_to_parquet


def _build_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return checkpoint_to_parquet(
        df.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "low")
    )


class ConnectedComponents:
    """Connected components of ``input_edges``, an edge list with integer node id columns ``a`` and ``b``.

    Each iteration sets a node's parent to its smallest neighbour. Parent edges are shortcut to the grandparent, and all
    other edges are rewired to their endpoints' parents, until every component is a star (after Liu and Tarjan, 2019).
    The edge count never grows, path lengths halve each iteration, and high-degree nodes are pre-aggregated and salted.
    """

    def __init__(self, input_edges: DataFrame):
        edges = _build_canonical_edges(input_edges, F.col("a"), F.col("b"))
        while True:
            self._parents = materialize_lookup(
                edges.groupBy("node").agg(F.min("low").alias("parent")), "node"
            )
            edges_with_parents = self._parents.attach(
                self._parents.attach(edges), ["low"], "low_", key_source=edges
            )
            if edges_with_parents.filter(
                "low != parent OR low_parent IS NOT NULL"
            ).isEmpty():
                return
            edges = _build_canonical_edges(
                edges_with_parents,
                F.expr("if(low = parent, node, parent)"),
                F.coalesce("low_parent", "low"),
            )

    def label(
        self, df: DataFrame, node_col: str, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Set ``component_id`` to the smallest id in the component of ``node_col``, including the node itself."""
        joined_df = self._parents.attach(df, [node_col], "_", key_source)
        return joined_df.withColumn(
            "component_id", F.coalesce("_parent", node_col)
        ).drop("_parent")
