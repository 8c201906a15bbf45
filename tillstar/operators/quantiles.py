"""Exact quantiles with linear interpolation, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import materialize


def with_prefix_sum(df: DataFrame, order_cols: list, weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before each row in ``order_cols`` order.

    Rows are range-partitioned on the order and materialised (the sampled bounds
    must not change between uses); each partition's total, one small row per
    partition, gives its offset, and a window within each partition adds the rest.
    ``order_cols`` (names or sort-order columns) must identify rows uniquely.
    """
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id().cast("long"))
    )
    ranged = materialize(ranged)
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_t")).orderBy("_part").collect()
    offsets, running = [], 0
    for part, total in totals:
        offsets.append((int(part), running))
        running += int(total or 0)
    offset_frame = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    before = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    keyed = ranged.join(F.broadcast(offset_frame), "_part")
    return keyed.withColumn(out, F.col("_offset") + F.coalesce(F.sum(weight).over(before), F.lit(0))).drop("_part", "_offset")


def exact_quantiles(values: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: quantiles interpolated between order statistics at position q * (n - 1).

    Equal values are counted map-side into a (group, value) histogram, so a value
    repeated on most rows is one histogram row. Each histogram row learns how many
    values of its group come before it from a prefix sum; the few target ranks per
    group (two per quantile, a table bounded by the number of groups) are then
    matched to the histogram rows that contain them. Returns one row per group
    with non-null values: ``group``, then one column per entry of ``probs``.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    cum = with_prefix_sum(hist, [group, value], "_w", "_before")
    starts = cum.groupBy(group).agg(F.min("_before").alias("_start"), F.sum("_w").alias("_n"))
    # Two target ranks per quantile and group: a table bounded by the number of groups.
    targets = starts.select(
        group,
        "_start",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("q"),
                        F.lit(p).alias("p"),
                        F.floor(F.lit(p) * (F.col("_n") - 1)).cast("long").alias("lo"),
                        F.ceil(F.lit(p) * (F.col("_n") - 1)).cast("long").alias("hi"),
                        F.col("_n").alias("_n"),
                    )
                    for name, p in probs.items()
                ]
            )
        ).alias("_t"),
    ).select(group, "_start", F.col("_t.q").alias("q"), F.col("_t.p").alias("p"), F.col("_t.lo").alias("lo"), F.col("_t.hi").alias("hi"), F.col("_t._n").alias("_n"))
    ranks = targets.select(
        F.col(group).alias("_g"), "_start", "q", F.lit("lo").alias("side"), F.col("lo").alias("k")
    ).unionByName(targets.select(F.col(group).alias("_g"), "_start", "q", F.lit("hi").alias("side"), F.col("hi").alias("k")))
    hits = cum.join(
        F.broadcast(ranks),
        F.col(group).eqNullSafe(F.col("_g"))
        & (F.col("k") + F.col("_start") >= F.col("_before"))
        & (F.col("k") + F.col("_start") < F.col("_before") + F.col("_w")),
    ).select(F.col("_g").alias(group), "q", "side", F.col(value).alias("_v"))
    pairs = hits.groupBy(group, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"),
    )
    params = targets.select(F.col(group).alias("_g"), F.col("q").alias("_q"), "p", "lo", "_n")
    with_frac = pairs.join(params, F.col(group).eqNullSafe(F.col("_g")) & (F.col("q") == F.col("_q")))
    frac = F.col("p") * (F.col("_n") - 1) - F.col("lo")
    interp = F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))
    wide = with_frac.groupBy(group).pivot("q", list(probs)).agg(F.first(interp))
    return wide.select(group, *[F.col(name).cast("double").alias(name) for name in probs])
