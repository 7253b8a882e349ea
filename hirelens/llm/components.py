"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.sinks import materialize
from hirelens.sources.workspace import new_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each round gives a node the least label among itself and its
    neighbours, then that label's own label, which halves long chains.
    Every round is a written table, so lineage stays short and a lost
    executor costs one round.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = materialize(spark, both, new_folder(spark, "component-links"))
    labels = materialize(spark, edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")),
                         new_folder(spark, "component-labels"))
    changed = True
    while changed:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("to")))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = materialize(spark, lower.join(jump, lower["to"] == jump["via"], "left").select(
            "node", "old", F.least("to", "beyond").alias("component")), new_folder(spark, "component-labels"))
        changed = not after.where("old <> component").isEmpty()
        labels = after.select("node", "component")
    return labels
