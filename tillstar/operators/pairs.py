"""Count pairs of items that share a group, also in groups with very many items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a group that meet the same number of others in one task.
DEFAULT_BLOCK = 256


def count_pairs(members: DataFrame, group: str, item: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """(item_a, item_b, groups) for each two different items found in the same group.

    ``members`` holds each non-null item of a group once; ``item_a`` is the smaller one.
    The items of a group are cut into blocks of about ``block``, and each pair of blocks is
    a unit of work of its own. So a group of thousands of items is paired by many tasks,
    none of which holds more than two blocks of it. Pairs are counted before the shuffle.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    blocks = members.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    met = blocks.select(group, item, "_own", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_met"))
    low, high = F.least("_own", "_met"), F.greatest("_own", "_met")
    cells = met.groupBy(group, low.alias("_low"), high.alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") == low, F.col(item))).alias("_lefts"),
        F.collect_list(F.when(F.col("_own") == high, F.col(item))).alias("_rights"),
    )
    lefts = cells.select(F.explode("_lefts").alias("_left"), "_rights", (F.col("_low") < F.col("_high")).alias("_apart"))
    # Within one block each pair is met twice and each item meets itself; only the ascending one counts.
    others = F.filter("_rights", lambda r: F.col("_apart") | (r > F.col("_left")))
    pairs = lefts.select("_left", F.explode(others).alias("_right"))
    return pairs.groupBy(F.least("_left", "_right").alias("item_a"), F.greatest("_left", "_right").alias("item_b")).agg(
        F.count(F.lit(1)).alias("groups")
    )
