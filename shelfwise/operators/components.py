"""Connected components of a bipartite link table, as repeated joins.

Labels start as each left node's own id. Every round a right node takes the
smallest label among its left neighbours, each left node the smallest label
among its right neighbours, and then every left node jumps to the label of
the node its label names (pointer jumping), which roughly halves the
remaining distance. Labels only decrease and stop at the smallest left id of
the component. Each round is checkpointed to the shared checkpoint folder,
so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def bipartite_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node with a link: the component is
    the smallest left id reachable through shared right nodes."""
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("l").distinct().withColumn("label", F.col("l")).checkpoint(eager=True)
    while True:
        right_label = edges.join(labels, "l").groupBy("r").agg(F.min("label").alias("rl"))
        through = edges.join(right_label, "r").groupBy("l").agg(F.min("rl").alias("nl"))
        stepped = labels.join(through, "l", "left").select(
            "l", F.least("label", F.coalesce("nl", F.col("label"))).alias("label"))
        target = stepped.select(F.col("l").alias("t"), F.col("label").alias("tl"))
        jumped = stepped.join(target, stepped.label == target.t, "left").select(
            "l", F.least("label", F.coalesce("tl", F.col("label"))).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "l").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("label").alias("component"))
