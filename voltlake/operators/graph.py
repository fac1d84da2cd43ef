"""Connected components over an edge DataFrame.

Min-label propagation with pointer jumping: every node repeatedly takes the
smallest label among itself, its neighbours and the node its label names.
Each round is one join and a grouped ``min``; the label table is checkpointed
to the shared checkpoint folder every round so the lineage stays short and a
lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.sources.tables import shared_dir


def star_edges(memberships: DataFrame, key: str, node: str) -> DataFrame:
    """Link every node sharing a key value to the key's smallest node.

    Connectivity equals that of all pairs within the key, with one edge per
    member instead of a quadratic number.
    """
    m = memberships.select(key, node).where(F.col(key).isNotNull() & F.col(node).isNotNull()).distinct()
    hub = m.groupBy(key).agg(F.min(node).alias("_hub"))
    return m.join(hub, key).where(F.col(node) != F.col("_hub")).select(
        F.col(node).alias("src"), F.col("_hub").alias("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``
    (undirected). Stops when a round changes no label.
    """
    shared_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        # A node's own label counts as one more neighbour: the jump to the label
        # of its label shares the join of the messages.
        links = both.unionByName(
            labels.where("label <> node").select(F.col("node").alias("src"), F.col("label").alias("dst"))
        )
        msgs = links.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        # Each node brings its old label along, which tells whether it changed.
        spread = (
            labels.withColumn("old", F.col("label"))
            .unionByName(msgs, allowMissingColumns=True)
            .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
            .checkpoint()
        )
        labels = spread.drop("old")
        if spread.where("label <> old").isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
