"""Spread documents over shards of nearly equal size, with all copies of a text in one shard.

Groups of equal texts are packed by best-fit-decreasing: from the largest down, each
enters the shard that it fills best. A balanced search tree of the shards' free space
finds that shard. Packing is done for units whose number has a fixed bound, whatever the
corpus: a group of at least 1/``LARGE`` of all bytes is a unit of its own, of which no
more than ``LARGE`` can exist; smaller groups are joined by hash into ``LOTS`` lots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import read_documents, stored

LARGE = 32_768
LOTS = 16_384


@dataclass
class _Node:
    """A node of a treap: a search tree by ``key``, kept balanced by a scattered ``rank``."""

    key: tuple[int, int]
    rank: int
    left: _Node | None = None
    right: _Node | None = None


def _merge(a: _Node | None, b: _Node | None) -> _Node | None:
    if a is None or b is None:
        return a or b
    if a.rank > b.rank:
        a.right = _merge(a.right, b)
        return a
    b.left = _merge(a, b.left)
    return b


def _split(tree: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The keys below ``key``, and the others."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.right, rest = _split(tree.right, key)
        return tree, rest
    rest, tree.left = _split(tree.left, key)
    return rest, tree


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size, given in descending order; bins are opened as needed and hold ``capacity``.

    A size goes to the bin with the least free space that still takes it. One above the
    capacity gets a bin of its own.
    """
    tree, bins, out = None, 0, []
    for size in sizes:
        below, fitting = _split(tree, (size, -1))
        if fitting is None:
            free, bin_ = max(capacity, size), bins
            bins += 1
        else:
            tightest = fitting
            while tightest.left:
                tightest = tightest.left
            free, bin_ = tightest.key
            _, fitting = _split(fitting, (free, bin_ + 1))
        node = _Node((free - size, bin_), hash((free, bin_, size)))
        low, high = _split(_merge(below, fitting), node.key)
        tree = _merge(_merge(low, node), high)
        out.append(bin_)
    return out


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best fit into ``bins`` bins of the smallest capacity, of a growing series, that suffices.

    A size above the fair share takes a bin of its own, and the rest share the others.
    """
    rest, alone = sum(sizes), 0
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    left, bins = sizes[alone:], bins - alone
    fair, slack = -(-rest // bins), 0
    while max(found := best_fit(left, fair + slack), default=0) >= bins:
        slack = max(2 * slack, fair >> 14, 1)
    return [*range(alone), *(b + alone for b in found)]


def _sized(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    )


def _with_shards(sized: DataFrame, shards: int | None, capacity: int | None) -> DataFrame:
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * LARGE >= F.lit(total).cast("decimal(38,0)")
    if capacity:
        # Lots must stay well below the capacity to fill shards.
        lots = max(LOTS, 64 * -(-total // capacity))
        large = large | (F.col("bytes") * 64 >= capacity)
    else:
        lots = LOTS
    unit = F.when(large, F.col("text_key")).otherwise(F.pmod("text_key", F.lit(lots)))
    units = groups.groupBy(large.alias("large"), unit.alias("unit")).agg(F.sum("bytes").alias("bytes"))
    found = sorted(units.collect(), key=lambda u: (-u.bytes, u.large, u.unit))
    sizes = [u.bytes for u in found]
    bins = best_fit(sizes, capacity) if capacity else even_bins(sizes, shards)
    placed = sized.sparkSession.createDataFrame([(u.large, u.unit, b) for u, b in zip(found, bins)], "large boolean, unit long, shard int")
    of_groups = F.broadcast(placed.where("large").select(F.col("unit").alias("text_key"), F.col("shard").alias("own")))
    of_lots = F.broadcast(placed.where("NOT large").select(F.col("unit").alias("lot"), F.col("shard").alias("shared")))
    rows = sized.join(of_groups, "text_key", "left").withColumn("lot", F.pmod("text_key", F.lit(lots)))
    return rows.join(of_lots, "lot", "left").withColumn("shard", F.coalesce("own", "shared")).drop("lot", "own", "shared")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: a place within each task, then the tasks' counts add up."""

    def places(batches):
        task, counts = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for x in batches:
            shard = x["shard"].to_numpy()
            if not len(shard):
                continue
            counts = np.pad(counts, (0, max(0, int(shard.max()) + 1 - len(counts))))
            order = np.argsort(shard, kind="stable")
            ordered = shard[order]
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) - np.searchsorted(ordered, ordered) + counts[ordered]
            counts += np.bincount(shard, minlength=len(counts))
            yield pa.RecordBatch.from_arrays([*x.columns, pa.array(np.full(len(shard), task, np.int32)), pa.array(place)], names=[*x.schema.names, "task", "place"])

    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes)
    numbered = stored(rows.mapInArrow(places, f"{schema}, task int, place long"), "shards")
    counts = numbered.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n")).orderBy("shard", "task").collect()
    before, offsets = {}, []
    for c in counts:
        offsets.append((c.shard, c.task, before.get(c.shard, 0)))
        before[c.shard] = offsets[-1][2] + c.n
    first = rows.sparkSession.createDataFrame(offsets, "shard int, task int, first long")
    return numbered.join(first, ["shard", "task"]).withColumn("slot", F.col("first") + F.col("place")).drop("first", "task", "place")


def assign_shards(documents: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Shard and slot of every row of ``documents`` (``doc_id``, ``text``); equal texts share a shard.

    Give either the number of ``shards``, which then get nearly equal sizes, or their
    ``capacity`` in bytes, for as few shards as it allows. A group that is larger than
    that has a shard of its own. A row's size is its text's UTF-8 bytes and one; a null
    text counts as empty. Slots number the rows of each shard from 0 without gaps.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    if (shards is None) == (capacity is None) or (shards or capacity) < 1:
        raise ValueError("give either a number of shards or a capacity, of at least 1")
    sized = stored(_sized(documents), "sizes")
    return _with_slots(_with_shards(sized, shards, capacity)).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents to one folder per shard, given the result of ``assign_shards`` for unique ids."""
    documents.join(assigned.select("doc_id", "shard", "slot"), "doc_id").write.partitionBy("shard").parquet(path)


def eight_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return assign_shards(read_documents(spark, tables_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
