"""Connected components of an undirected graph, by iterated minimum-label propagation.

Each node starts with itself as its label; every round a node takes the least label among
itself and its neighbours, and each node also adopts its label's own label (pointer
jumping), which shortens long chains. Rounds repeat until no label changes; the result is
the least node of each component. Labels are checkpointed every round to the session's
checkpoint folder, so lineage stays one round deep and a lost executor recomputes one
round only. Joins are merge joins: labels grow with the graph, and broadcasting them every
round would fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``(node, component)``: component = the least node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Works for any
    orderable node type; string labels order by code point.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        from_neighbours = (
            both.join(labels.withColumnRenamed("node", "src").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("nlabel"))
        )
        stepped = (
            labels.join(from_neighbours.hint("merge"), "node", "left")
            .select("node", F.least("label", F.coalesce("nlabel", "label")).alias("label"))
        )
        # Pointer jumping: take the label of the node named by the label.
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b").hint("merge"), F.col("a.label") == F.col("b.node"), "left")
            .select(
                F.col("a.node").alias("node"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            )
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
