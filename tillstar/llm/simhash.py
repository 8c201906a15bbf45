"""Near duplicates by SimHash: fingerprints within a few bits of each other, and their connected groups.

Fingerprints are compared by multi-index hashing. Each is cut into two segments of 32
bits, and its entries are the small Hamming balls within them: the fingerprint itself
and every one that differs in one bit of one segment. Two fingerprints at most two
bits apart meet in an entry, wherever the bits lie. The entry keeps the other segment
in its key, so it holds at most 65 fingerprints however many copies a text has; a
table keyed by one segment alone would put a large group of near copies in one place
and pair them all.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import read_documents, stored
from tillstar.llm.text_arrays import blocks
from tillstar.operators.components import connected_components

_SHIFTS = np.arange(16, dtype=np.uint64)
_LANES = np.uint64(0x0001000100010001)
_ROWS = 65_535  # as many ones as a lane of 16 bits can count


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; zero for none."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _ROWS):
        lanes = ((hashes[i : i + _ROWS, None] >> _SHIFTS) & _LANES).sum(0, dtype=np.uint64)
        counts += lanes.view(np.uint16).reshape(16, 4).T.ravel()
    return sum(1 << int(i) for i in np.flatnonzero(counts * 2 > len(hashes)))


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text over its shingles of lower-cased words, repeats included."""
    words = text.lower().split()  # on bytes: A-Z, and ASCII white space
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64))


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; a null or blank text gets zero."""

    def of(batches):
        for x in batches:
            for b in blocks(x["text"]):
                data = b.data.tobytes()
                found = [fingerprint(data[i:j], shingle_words) for i, j in zip(b.starts.tolist(), b.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [x["doc_id"][b.first : b.last], pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"]
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(of, "doc_id long, fingerprint long")


def links(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``max_bits`` (0 to 2) bits.

    Each value of an entry is linked to the entry's smallest, after a check of their
    whole distance. Values that are close but share no link are joined over others.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("entries of one differing bit find fingerprints up to two bits apart")
    own = F.col("fingerprint")
    if max_bits < 2:
        # Within one bit, a ball must meet a fingerprint itself, not just another ball.
        near = F.explode(F.array(*(own.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))) if max_bits else own
        balls = values.select(own.alias("src"), near.alias("dst")).where("src > dst")
        return balls.join(values.select(own.alias("dst")), "dst", "left_semi").select("src", "dst")
    flips = [own, *(own.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64))]
    entries = values.select(own, F.explode(F.array(*flips)).alias("entry"))
    least = entries.withColumn("least", F.min("fingerprint").over(Window.partitionBy("entry")))
    return (
        least.where(F.col("least") != own)
        .where(F.bit_count(F.col("least").bitwiseXOR(own)) <= max_bits)
        .select(own.alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (``doc_id``, ``text``).

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included; null if none of them has an
    id. Equal fingerprints are one node, so copies add no links.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    linked = stored(links(values, max_bits), "fingerprint-links")
    nodes = linked.select(F.explode(F.array("src", "dst")).alias("fingerprint")).distinct()
    groups = connected_components(nodes, linked, "fingerprint")
    labels = values.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(labels.join(first, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Groups are made of rows, not of ids: different texts stay, also if they share an id or
    have none. Rows without an id stay only if no row of their group has one; of equal ids,
    one row stays. Survivors are chosen on ids alone. The texts are then read in place
    against the dropped rows, and shuffled only if these are too many to broadcast.
    """
    row = max(documents.columns, key=len) + "_row"  # no column has this name
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(numbered.select(row, "doc_id"), row)
    first = F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias(row)
    kept = members.groupBy("component_id").agg(first)
    dropped = stored(members.join(kept, row, "left_anti").select(row), "dropped-rows")
    return numbered.join(dropped, row, "left_anti").drop(row)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, at most two differing bits."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)
