"""Exact-repeat detection that keeps the first occurrence of each tuple."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_of_repeats(df: DataFrame, columns: list[str], pos_col: str) -> DataFrame:
    """One row per distinct ``columns`` tuple (null equal to null).

    Adds ``first_<pos_col>``, the smallest position carrying the tuple, and
    ``copies``, how many rows carry it. The aggregate combines map-side first, so a
    tuple repeated on a large share of the rows never lands whole in one task.
    """
    return df.groupBy(*columns).agg(
        F.min(pos_col).alias(f"first_{pos_col}"),
        F.count(F.lit(1)).alias("copies"),
    )
