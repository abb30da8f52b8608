"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.scaling.scratch import keeps_only_result, materialize
from wattlake.scaling.skew import SkewAwareLookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``neighbour``, with ``neighbour < node``. Root nodes have no output row.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The steps
    never increase the edge count, and each iteration halves the length of a chain.
    """
    edges = materialize(edges.distinct())
    while (min_neighbours := _find_min_neighbours(_symmetrize_edges(edges))).measures[
        "inner_nodes"
    ]:
        edges = _contract_edges(edges, min_neighbours)
    return edges.withColumnRenamed("neighbour", "root")


@keeps_only_result
def _contract_edges(edges: DataFrame, smallest: SkewAwareLookup) -> DataFrame:
    return _small_star(_large_star(_symmetrize_edges(edges), smallest)).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _find_min_neighbours(edges: DataFrame) -> SkewAwareLookup:
    node_stats_df = edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    is_inner_node = (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    return SkewAwareLookup(
        node_stats_df, ["node"], "degree", inner_nodes=F.count_if(is_inner_node)
    )


def _large_star(symmetric_edges: DataFrame, smallest: SkewAwareLookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = smallest.join_to(
        symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    )
    return joined_df.select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _find_min_neighbours(edges).join_to(edges)
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    )
