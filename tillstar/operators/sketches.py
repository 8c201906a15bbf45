"""Approximate aggregates for dashboards over large extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps every group well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: list[str], value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and approximate distinct count of ``value`` per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(value, rsd).alias(out),
    )


def approx_quantiles_by(
    df: DataFrame, group: list[str], value: str, probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact count and approximate quantiles (each a value of the group) of ``value`` per group."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_q")
    agg = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(value).alias("n"), q)
    return agg.select(*group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, item: str, support: float) -> DataFrame:
    """Items on at least ``support`` of the non-null rows, with their counts.

    Counts per item are combined map-side, so only one (item, count) pair per
    item and task is shuffled and the counts are exact, which is within any
    approximation bound; the threshold compares against the total as a scalar.
    """
    counts = df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias("approx_lines"))
    total = df.where(F.col(item).isNotNull()).select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(support) * total)
