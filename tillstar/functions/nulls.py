"""Null tokens: field values that a CSV reader treats as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing, matched exactly and case-sensitively on the raw text
# before any trimming (the default missing-value markers of common CSV readers).
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def is_null_token(c: Column) -> Column:
    """True when the raw value is exactly a null token; null when the value is null."""
    return c.isin(NULL_TOKENS)


def null_tokens_to_null(c: Column) -> Column:
    """Turn a raw value that is exactly a null token into null; keep everything else."""
    return F.when(~is_null_token(c), c)
