"""Connected components of an edge table, by label propagation with pointer jumping.

Every vertex starts labelled with itself. Each round takes the smallest label
among a vertex and its neighbours, then replaces each label by the label of
the vertex it names (pointer jumping), which shortens long chains in few
rounds. The loop ends when no label changes; each round's labels are
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` (any
    direction). ``v`` may be a struct, and is compared by Spark's ordering.
    Returns ``v, label``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    linked = both.select(F.col("src").alias("v")).distinct()
    labels = linked.withColumn("label", F.col("v")).checkpoint()
    changed = 1
    while changed:
        nb = (both.join(labels.withColumnRenamed("v", "src"), "src")
              .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("nb")))
        step = (labels.join(nb, "v", "left")
                .select("v", F.least(F.col("label"), F.coalesce(F.col("nb"), F.col("label"))).alias("label")))
        hop = step.select(F.col("v").alias("_t"), F.col("label").alias("_tl"))
        jumped = (step.join(hop, step["label"] == hop["_t"], "left")
                  .select("v", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
    single = vertices.select("v").join(labels.select("v"), "v", "left_anti").withColumn("label", F.col("v"))
    return labels.unionByName(single)
