"""Document fingerprints from closed syncmers, and how alike two of them are.

A text is read as hashes of its words. Of each run of ``WORDS`` words, the pairs of
neighbouring words are compared: the run is an anchor if the pair with the smallest hash
is its first or last. Whether a run is an anchor depends on its own words only, so texts
that share a passage have the same anchors there, whatever surrounds it and wherever it
stands. About two runs in seven are anchors. A fingerprint lists them in text order.

Everything is done with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import read_documents

WORDS = 8
_NO_ID = -(1 << 63)


def with_anchors(texts: DataFrame, text: str, anchors: str, positions: str | None = None) -> DataFrame:
    """Add the distinct anchors of a column ``text`` as an array of integers, in the order of the text.

    A text without any, such as one under ``WORDS`` words, has a hash of the whole text
    as its only anchor. ``positions`` also adds the number of words before each anchor
    run, repeated runs included. Words over 32 characters count as several.
    """
    words, pairs, at = "_words", "_pairs", "_at"
    out = texts.withColumn(words, F.transform(F.regexp_extract_all(text, F.lit(r"\S{1,32}"), F.lit(0)), lambda w: F.xxhash64(w)))
    out = out.withColumn(pairs, F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    pair = lambda i, k: F.get(pairs, i + k)
    closed = lambda i: F.least(pair(i, 0), pair(i, WORDS - 2)) <= F.least(*(pair(i, k) for k in range(1, WORDS - 2)))
    starts = F.when(F.size(pairs) >= WORDS, F.sequence(F.lit(0), F.size(pairs) - WORDS)).otherwise(F.array().cast("array<int>"))
    out = out.withColumn(at, F.filter(starts, closed))
    code = lambda i: F.xxhash64(*(pair(i, k) for k in range(0, WORDS, 2))).bitwiseAND(F.lit(0xFFFFFFFF))
    found = F.when(F.size(at) > 0, F.array_distinct(F.transform(at, code))).otherwise(F.array(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF))))
    out = out.withColumn(anchors, found)
    if positions:
        out = out.withColumn(positions, F.col(at))
    return out.drop(words, pairs, at)


def as_text(anchors: str) -> Column:
    """A fingerprint as a string: eight hex digits for each anchor."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 8, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Share of anchors that two fingerprints have in common, from 0 to 1."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def _bounds_below(bounds: list[int], key: Column) -> Column:
    """How many of the ascending ``bounds`` are less than ``key``: first whole runs of them are compared, then one run."""
    run = int(len(bounds) ** 0.5) + 1
    runs = [bounds[i : i + run] for i in range(0, len(bounds), run)]
    last = [(1 << 63) - 1]  # nothing is greater
    below = lambda values: F.size(F.filter(values, lambda b: b < key))
    whole = below(F.array(*(F.lit(r[-1]).cast("long") for r in [*runs, last])))
    within = below(F.get(F.array(*(F.array(*(F.lit(b).cast("long") for b in r)) for r in [*runs, last])), whole))
    return F.least(whole * run + within, F.lit(len(bounds)))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; the last row gets the first one's.

    A missing id counts as the smallest; rows that share an id are ordered by their text.
    Rows are cut into chunks of neighbouring ids, several for each shuffle partition, and
    each chunk also receives the first row of the next. The chunks' bounds are quantiles
    of the ids, so that they hold about equally many rows wherever the ids lie.
    """
    key, tie = F.coalesce("doc_id", F.lit(_NO_ID)), F.xxhash64("text")
    chunks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / chunks for i in range(1, chunks)]
    quantiles, greatest = rows.agg(F.percentile_approx(key, shares, max(10_000, 4 * chunks)), F.max(key)).first()
    bounds = sorted({b for b in quantiles or [] if b < greatest})
    rows = rows.withColumn("_chunk", _bounds_below(bounds, key))
    heads = rows.groupBy("_chunk").agg(F.max(F.struct(key.alias("_key"), tie.alias("_tie"))).alias("_head")).select("_chunk", "_head.*")
    carried = rows.withColumns({"_key": key, "_tie": tie}).join(F.broadcast(heads), ["_chunk", "_key", "_tie"], "left_semi").drop("_key", "_tie")
    carried = carried.withColumn("_chunk", F.pmod(F.col("_chunk") + 1, F.lit(len(bounds) + 1)))
    both = rows.withColumn("_carried", F.lit(False)).unionByName(carried.withColumn("_carried", F.lit(True)))
    order = Window.partitionBy("_chunk").orderBy("_carried", key.desc(), tie.desc())
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("NOT _carried").drop("_chunk", "_carried")


def edited_halves(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the next text's beginning.

    ``documents`` has ``doc_id`` and ``text`` (null counts as empty); the next document
    is that with the next smaller id. ``near_edited`` and ``near_next`` tell how alike the
    fingerprint is to that of the edited and of the next text.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_anchors(texts, "text", "anchors"), ["text", "anchors"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    return with_anchors(rows, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("anchors").alias("fingerprint"), as_text("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"), likeness("anchors", "next_anchors").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return edited_halves(read_documents(spark, tables_dir))
