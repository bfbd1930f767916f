"""Connected components for graphs of any size and topology."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.scratch import Scratch


def reduce_to_spanning_edges(edges: DataFrame, partition_key: Column) -> DataFrame:
    """Reduce the edges to a spanning forest per `partition_key`, preserving the connected components.

    Within a partition, each non-root node keeps one edge, to the smallest node reachable in that partition.
    `edges` has two bigint node id columns, and each partition must contain a bounded number of edges.
    """

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table[name].to_numpy() for name in ("node", "parent")], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            endpoints = parents[endpoints]
        has_parent = nodes[parents] < nodes
        return pa.table(
            {"node": nodes[has_parent], "parent": nodes[parents[has_parent]]}
        )

    keyed_edges = edges.select(*edges.columns, partition_key).toDF(
        "node", "parent", "region"
    )
    return keyed_edges.groupBy("region").applyInArrow(
        build_spanning_forest, "node bigint, parent bigint"
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` with the smallest node id in its `component`. That smallest node itself is omitted.

    `edges` has two node id columns. Each edge is directed from its larger endpoint to a parent. In each iteration, a
    node's edge to its smallest parent is redirected to the grandparent, and its other edges are rewired to connect
    the smallest parents of both endpoints. Path lengths halve, so the number of iterations is logarithmic in the
    longest path, and no task ever needs all edges of a node.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "parent"
    )
    edges = edges.select(*endpoints).filter("parent < node")
    while True:
        min_parents = scratch.store(
            edges.groupBy("node").agg(F.min("parent").alias("own"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        src = F.when(F.col("parent") == F.col("own"), F.col("node")).otherwise(
            F.col("own")
        )
        dst = F.coalesce("above", "parent")
        updated_edges = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("parent"),
            F.expr("parent != own OR above IS NOT NULL").alias("has_moved"),
        )
        updated_edges = scratch.store(updated_edges.distinct())
        if not updated_edges.filter("has_moved").count():
            return min_parents.toDF("node", "component")
        edges = updated_edges.drop("has_moved")
