"""Pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: SHA-256 works on blocks of this many bytes.
_BLOCK = 64


class Pseudonyms:
    """HMAC-SHA256 of values under ``secret``, as 64 hex digits, from built-in functions only.

    The two keys derived from the secret are read from a one-row table by scalar
    subqueries, so neither they nor the secret appear in query plans or event logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("pseudonyms need a secret")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        self.keys = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner binary, outer binary")

    def of(self, value: Column, purpose: str) -> Column:
        """Pseudonym of a text; the same text has another one for each ``purpose``."""
        inner, outer = (self.keys.select(k).scalar() for k in ("inner", "outer"))
        message = F.concat(F.lit(f"{purpose}:"), value).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
