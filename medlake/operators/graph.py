"""Connected components of a bipartite graph by min-label propagation.

Nodes on the left (for example providers) are linked when they share a
right-hand node (a patient). Instead of materialising left-left edges,
which grows with the square of a hub's degree, labels travel over the
distinct bipartite edges: each round, every right node takes the smallest
label of its left neighbours and every left node the smallest label of its
right neighbours. Labels start as the node's own id, so a component ends
labelled by its smallest id.

After that step every node takes its label's own label, which doubles the
distance labels travel, so long chains settle in few rounds.

Aggregations are partial first, so a hub node is collapsed map-side. The
labels are checkpointed each round (to the session's checkpoint directory) to
keep the lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component): the smallest left id in the left node's component."""
    e = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).distinct().checkpoint()
    labels = e.select("_l").distinct().withColumn("_lab", F.col("_l"))
    moved = True
    while moved:
        right_labels = e.join(labels, "_l").groupBy("_r").agg(F.min("_lab").alias("_rlab"))
        offers = e.join(right_labels, "_r").groupBy("_l").agg(F.min("_rlab").alias("_cand"))
        # the node's own right neighbours always offer its label or a smaller one
        offered = labels.join(offers, "_l").select("_l", F.col("_lab").alias("_old"), F.col("_cand").alias("_lab"))
        parents = offers.select(F.col("_l").alias("_lab"), F.col("_cand").alias("_up"))
        updated = offered.join(parents, "_lab").select("_l", F.col("_up").alias("_lab"), "_old").checkpoint()
        moved = not updated.where("_lab < _old").isEmpty()
        labels = updated.select("_l", "_lab")
    return labels.select(F.col("_l").alias(left), F.col("_lab").alias("component"))
