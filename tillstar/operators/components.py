"""Connected components of a link relation by iterative min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stored


def link_by_shared_value(members: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Edges (src, dst) from each member to the smallest member sharing its non-null value.

    A star per value instead of every pair: a value shared by k members gives
    k - 1 edges, so a popular value never multiplies into k squared rows.
    """
    keyed = members.where(F.col(value_col).isNotNull()).select(id_col, value_col)
    anchor = keyed.groupBy(value_col).agg(F.min(id_col).alias("dst"))
    return keyed.join(anchor, value_col).where(F.col(id_col) != F.col("dst")).select(F.col(id_col).alias("src"), "dst")


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round takes for every linked node the minimum label over itself and its
    neighbours, then jumps each label to its label's label, which halves chain
    lengths. Labels are stored every round to keep the plan short; the loop ends when
    no label changes. Nodes without links take no part in it. Returns (id, component).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = stored(both, "links")
    labels = both.select(F.col("src").alias("id"), F.col("src").alias("label")).distinct()
    while True:
        offered = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label", F.lit(None).cast("long").alias("old"))
        best = labels.withColumn("old", F.col("label")).unionByName(offered).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"), "a.old"
        )
        hop = stored(hop, "labels")
        labels = hop.select("id", "label")
        if hop.where("label != old").isEmpty():
            break
    linked = labels.withColumnRenamed("id", id_col)
    return nodes.select(id_col).distinct().join(linked, id_col, "left").select(id_col, F.coalesce("label", id_col).alias("component"))
