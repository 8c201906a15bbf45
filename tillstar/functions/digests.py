"""Digests that stand for several columns where rows are compared or joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(df: DataFrame, columns: list[str]) -> Column:
    """128 bits of the SHA-256 of the columns' values: equal for equal tuples, null equal to null.

    Each value goes in with its length, so that no two tuples read the same. The two zeros of
    floating point are equal, as they are for a grouping.
    """

    def text(c: str) -> Column:
        value = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if dict(df.dtypes)[c] == "double" else F.col(c)
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _hashed(F.concat(*map(text, columns)))


def digest_of_nulls(columns: list[str]) -> Column:
    """The digest of as many nulls."""
    return _hashed(F.lit("-" * len(columns)))


def _hashed(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text.cast("binary"), 256)), 1, 16)
