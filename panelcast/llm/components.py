"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from panelcast.llm.skew import salted_join
from panelcast.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given a two-column edge list.

    The root is the smallest node id in a component. The number of iterations is logarithmic in the
    component size. Each iteration is materialized, and joins are salted to handle skew from
    high-degree nodes.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    edge_cols = (greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    edges_df = pairs_df.filter(src != dst).select(*edge_cols)
    while True:
        edges_df = materialize(edges_df.distinct(), "component-edges")
        nodes_df = _aggregate_neighbours(edges_df)
        if nodes_df.filter(
            "n_smaller > 1 OR (n_smaller = 1 AND n_larger > 0)"
        ).isEmpty():
            return edges_df
        edges_df = _small_star(
            materialize(_large_star(edges_df, nodes_df), "component-edges")
        )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    endpoints = array(
        struct("node", col("root").alias("smaller")),
        struct(col("root").alias("node"), lit(None).cast("long").alias("smaller")),
    )
    nodes_df = (
        edges_df.select(inline(endpoints))
        .groupBy("node")
        .agg(
            F.min("smaller").alias("least"),
            count("smaller").alias("n_smaller"),
            count_if(col("smaller").isNull()).alias("n_larger"),
        )
    )
    return materialize(nodes_df, "component-nodes")


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    lookup_df = nodes_df.selectExpr(
        "node AS root", "least", "n_larger AS n_rows"
    ).filter("n_rows > 0")
    joined_df = salted_join(edges_df, lookup_df, "root", spread_by="node")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    lookup_df = edges_df.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("n_rows")
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges_df, lookup_df, "node", spread_by="root")
    return joined_df.select(new_node.alias("node"), col("least").alias("root"))
