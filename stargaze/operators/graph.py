"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node`; `edges` has columns `src` and `dst`, both
    among the nodes. Each round a node looks at the labels of its own and
    its neighbours' labels and offers the smallest to itself and to its
    present label, so whole groups merge at once and a chain of n nodes takes
    about log(n) rounds. Rounds go on until no label changes. Only nodes with an edge take part; each round's labels
    are checkpointed to the shared checkpoint folder, so the lineage stays one
    round long. Returns (node, label).
    """
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True))
    labels = (both.groupBy(F.col("a").alias("node"))
              .agg(F.min("b").alias("label"))
              .select("node", F.least("node", "label").alias("label"), F.lit(True).alias("changed"))
              .checkpoint(eager=True))
    while not labels.where("changed").isEmpty():
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        ahead = labels.join(parents, "label").select("node", "label", "onward")
        near = both.join(ahead, both.b == ahead.node).select(F.col("a").alias("node"), "onward")
        best = (near.unionByName(ahead.select("node", "onward"))
                .groupBy("node").agg(F.min("onward").alias("offer")))
        # The offer goes to the node and to its label, which carries it to the label's other nodes.
        offers = (labels.join(best, "node")
                  .select(F.explode(F.array("node", "label")).alias("node"), "offer")
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        labels = (labels.select("node", F.col("label").alias("old")).join(offers, "node")
                  .select("node", F.least("old", "offer").alias("label"),
                          (F.col("offer") < F.col("old")).alias("changed"))
                  .checkpoint(eager=True))
    found = labels.select(F.col("node").alias("__linked"), "label")
    every = nodes.select(F.col(node).alias("node")).distinct()
    return (every.join(found, every.node == F.col("__linked"), "left")
            .select("node", F.coalesce("label", "node").alias("label")))
