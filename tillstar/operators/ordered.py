"""Row windows over a key's lines in order, split into chunks so a hot key never sorts in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order values per chunk; a key with many lines is spread over many chunks.
DEFAULT_CHUNK = 1 << 20


def with_preceding(
    df: DataFrame,
    key: str,
    order: str,
    values: list[str],
    lookback: int,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add, for each row, ``values`` of the ``lookback`` preceding rows of the same key.

    Rows are ordered by ``order`` (unique, integral) within ``key``. The order
    range is cut into chunks of ``chunk`` values and the window runs per (key,
    chunk), so one key's rows spread over many tasks. The last ``lookback`` rows
    of each (key, chunk) form a small carry table; a window over it (at most
    ``lookback`` rows per chunk of a key) hands each chunk the rows just before it,
    which are added to the chunk as context rows and dropped after the window.

    Returns ``df`` plus an array column ``_before`` of structs (nearest last),
    holding up to ``lookback`` earlier rows.
    """
    part = F.floor(F.col(order) / F.lit(chunk)).cast("long")
    base = df.withColumn("_chunk", part)
    row = F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])
    last_in_chunk = Window.partitionBy(key, "_chunk").orderBy(F.col(order).desc())
    tails = (
        base.select(key, "_chunk", order, *values, F.row_number().over(last_in_chunk).alias("_rn"))
        .where(F.col("_rn") <= lookback)
        .drop("_rn")
    )
    # For the first tail row of each chunk, the rows just before it are the carry.
    earlier = Window.partitionBy(key).orderBy("_chunk", order).rowsBetween(-lookback, -1)
    first_tail = Window.partitionBy(key, "_chunk").orderBy(order)
    carries = (
        tails.select(
            key,
            "_chunk",
            F.collect_list(row).over(earlier).alias("_carry"),
            F.row_number().over(first_tail).alias("_rn"),
        )
        .where(F.col("_rn") == 1)
        .select(key, "_chunk", F.explode("_carry").alias("_c"))
        .select(key, "_chunk", F.col("_c._o").alias(order), *[F.col(f"_c.{v}").alias(v) for v in values])
    )
    context = carries.withColumn("_context", F.lit(True))
    rows = base.withColumn("_context", F.lit(False))
    combined = rows.unionByName(context, allowMissingColumns=True)
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    before = F.array(
        *[
            F.lag(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values]), k).over(w)
            for k in range(1, lookback + 1)
        ]
    )
    out = combined.withColumn("_before", F.filter(before, lambda x: x.isNotNull()))
    return out.where(~F.col("_context")).drop("_context", "_chunk")


def running_totals(df: DataFrame, key: str, order: str, values: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Replace ``values`` by their sums over all rows of the key up to and including each ``order``.

    ``df`` has one row per (key, order), and ``order`` is integral. Sums run within chunks
    of ``chunk`` order values. What came before a chunk is carried in from the chunks'
    totals, so a key with very many rows is spread over many tasks.
    """
    rows = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    totals = rows.groupBy(key, "_chunk").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_chunk", *(F.sum(v).over(earlier).alias(f"_before_{v}") for v in values))
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {v: F.sum(v).over(within) for v in values}
    joined = rows.withColumns(sums).join(carried, [key, "_chunk"])
    return joined.select(
        *(c for c in df.columns if c not in values),
        *((F.coalesce(F.col(v), F.lit(0)) + F.coalesce(F.col(f"_before_{v}"), F.lit(0))).alias(v) for v in values),
    )


def rolling_totals(df: DataFrame, key: str, order: str, values: list[str], span: int) -> DataFrame:
    """Replace ``values`` by their sums over the rows of the key less than ``span`` before each ``order``, and at it.

    ``df`` has one row per (key, order). Each row enters the running total at its own place
    and leaves it ``span`` later. This costs the same for any number of rows in the span,
    where a window frame would add them up again for each row.
    """
    leaving = df.select(key, (F.col(order) + span).alias(order), *((-F.col(v)).alias(v) for v in values), F.lit(False).alias("_own"))
    moves = df.select(key, order, *values, F.lit(True).alias("_own")).unionByName(leaving)
    steps = moves.groupBy(key, order).agg(*(F.sum(v).alias(v) for v in values), F.max("_own").alias("_own"))
    return running_totals(steps, key, order, values, span).where("_own").drop("_own")
