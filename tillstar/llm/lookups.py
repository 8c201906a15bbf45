"""Joins to a table with one row per key, where a few keys may carry most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it carries this part of a shuffle partition's rows, or more.
HOT_PART = 4


def look_up(rows: DataFrame, table: DataFrame, key: str, carried: str) -> DataFrame:
    """Add the columns of ``table`` to the rows with the same ``key``, null being equal to null.

    ``table`` has one row per key; its column ``carried`` tells how many of ``rows`` have
    it, and is left out. Hot keys are broadcast: there can be at most ``HOT_PART`` for each
    shuffle partition, whatever the data. Only the other rows are shuffled, so no task
    gets a large part of them. Both frames are read twice and should be stored.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = table.agg(F.sum(carried)).first()[0] or 0
    hot = F.col(carried) * (HOT_PART * partitions) >= total
    side = lambda part: part.drop(carried).withColumnRenamed(key, "_key")
    few, many = F.broadcast(side(table.where(hot))), side(table.where(~hot))
    same = F.col(key).eqNullSafe(F.col("_key"))
    rest = rows.join(few, same, "left_anti")
    return rows.join(few, same).drop("_key").unionByName(rest.join(many, same).drop("_key"))
