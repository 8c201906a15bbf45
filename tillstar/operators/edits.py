"""Pairs of texts that are one edit apart, found by what is left after an edit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(texts: DataFrame, text: str) -> DataFrame:
    """(text_a, text_b) for each two texts of which one becomes the other by a single edit.

    An edit inserts, removes or replaces one character (code point). ``texts`` holds each
    text once; ``text_a`` is the smaller by code point. Every text is entered once for each
    of its characters, with that character missing. Two texts that agree but for the
    character at one place share such an entry, and a text with one character less is an
    entry itself. So each joined pair is an answer, and no pairs are compared and rejected.
    """
    places = F.sequence(F.lit(1), F.length(text))
    entries = texts.where(F.length(text) > 0).select(F.col(text).alias("_text"), F.explode(places).alias("_place")).withColumn(
        "_rest", F.concat(F.expr("substring(_text, 1, _place - 1)"), F.expr("substring(_text, _place + 1)"))
    )
    other = entries.select(F.col("_text").alias("_other"), "_place", "_rest")
    replaced = entries.join(other, ["_place", "_rest"]).where("_text < _other").select("_text", "_other")
    removed = entries.join(texts.select(F.col(text).alias("_other")), F.col("_rest") == F.col("_other")).select("_text", "_other")
    pairs = replaced.unionByName(removed).select(F.least("_text", "_other").alias("text_a"), F.greatest("_text", "_other").alias("text_b"))
    return pairs.distinct()
