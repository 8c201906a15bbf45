"""Dense surrogate keys 1..N in the order of a position column, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stored

_TAG = "_row_tag"
_PART = "_key_part"
_LOW_BITS = (1 << 33) - 1


def with_dense_key(df: DataFrame, order_col: str, key_col: str) -> tuple[DataFrame, int]:
    """Add ``key_col`` = 1..N following ascending ``order_col`` (unique, non-null).

    A global ``row_number()`` would pull every row into one task. Instead rows are
    range-partitioned on the order column and sorted within each partition; each
    row's index inside its partition comes from ``monotonically_increasing_id``.
    The result is written once, because range bounds are sampled and could differ
    if the plan ran again; readers of the keyed rows then scan only their columns. Per-partition row counts (one small row per partition,
    never the data) give each partition's offset; that table is broadcast back.

    Returns the keyed frame, key first, and the number of rows N.
    """
    ranged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn(_TAG, F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "keyed")
    # One row per partition: a table bounded by the partition count, not the data.
    counts = (
        ranged.groupBy(F.shiftright(F.col(_TAG), 33).alias(_PART))
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(_PART)
        .collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((int(part), running))
        running += int(n)
    spark = df.sparkSession
    offset_frame = spark.createDataFrame(offsets, f"{_PART} long, _offset long")
    keyed = ranged.join(
        F.broadcast(offset_frame),
        F.shiftright(ranged[_TAG], 33) == F.col(_PART),
    )
    key = (F.col("_offset") + F.col(_TAG).bitwiseAND(F.lit(_LOW_BITS)) + 1).alias(key_col)
    return keyed.select(key, *df.columns), running
