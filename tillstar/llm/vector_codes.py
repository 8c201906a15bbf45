"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted by Lloyd's rounds over all vectors. Late rounds move few entries, so
a round remembers each part's entry and exact distance. If that entry stayed where it
was, the entries that also stayed have lost already, and the part is compared with the
moved ones only. Parts whose own entry moved are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import stored
from tillstar.llm.lookups import look_up
from tillstar.llm.vectors import as_lists, as_matrix, first_vectors, squared_distances, whole_vectors

#: Vectors compared at once.
SLICE = 4096


def nearest_entries(points: np.ndarray, book: np.ndarray, before: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for each point (the first of equals), and its squared distance.

    ``codes`` and ``distances`` are those of the book as it was ``before``.
    """
    codes, distances = codes.copy(), distances.copy()
    moved = (book != before).any(1)
    rescan = moved[codes]
    if rescan.any():
        every = squared_distances(points[rescan], book)
        codes[rescan], distances[rescan] = every.argmin(1), every.min(1)
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~rescan)
    if len(active) and len(kept):
        some = squared_distances(points[kept], book[active])
        best, found = active[some.argmin(1)], some.min(1)
        wins = (found < distances[kept]) | ((found == distances[kept]) & (best < codes[kept]))
        codes[kept[wins]], distances[kept[wins]] = best[wins], found[wins]
    return codes, distances


def assigned(coded: DataFrame, books: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``coded`` with the ``codes`` and ``distances`` of its vectors' parts brought up to date.

    ``before`` holds the codebooks that the present ones belong to; None if there are none yet.
    """
    parts, _, width = books.shape

    def assign(batches):
        for whole in batches:
            for i in range(0, len(whole), SLICE):
                x = whole.slice(i, SLICE)
                points = as_matrix(x["vector"], parts * width)
                if before is None:
                    found = [squared_distances(points[:, p * width : (p + 1) * width], books[p]) for p in range(parts)]
                    found = [(d.argmin(1), d.min(1)) for d in found]
                else:
                    codes, distances = as_matrix(x["codes"], parts), as_matrix(x["distances"], parts)
                    found = [nearest_entries(points[:, p * width : (p + 1) * width], books[p], before[p], codes[:, p], distances[:, p]) for p in range(parts)]
                codes, distances = (as_lists(np.stack(columns, 1).astype(kind)) for columns, kind in zip(zip(*found), (np.int32, np.int64)))
                yield pa.RecordBatch.from_arrays([x["vec_id"], x["label"], x["vector"], codes, distances], names=["vec_id", "label", "vector", "codes", "distances"])

    label = coded.schema["label"].dataType.simpleString()
    return coded.mapInArrow(assign, f"vec_id long, label {label}, vector array<int>, codes array<int>, distances array<bigint>")


def means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean, rounded down, of the parts that have it; unused entries stay."""
    parts, _, width = books.shape
    cut = F.array(*(F.struct(F.get("codes", F.lit(p)).alias("code"), F.slice("vector", p * width + 1, width).alias("x")) for p in range(parts)))
    rows = coded.select(F.posexplode(cut).alias("part", "of")).groupBy("part", "of.code")
    books = books.copy()
    for part, code, n, *sums in rows.agg(F.count(F.lit(1)), *(F.sum(F.get("of.x", F.lit(i)).cast("long")) for i in range(width))).collect():
        books[part, code] = [s // n for s in sums]
    return books


def compress(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``label``, ``codes``, ``distances``) of each usable row of ``embeddings``, and the codebooks.

    See ``whole_vectors`` for the rows that are left out. Codebooks start as the parts of
    the vectors with the smallest ids (missing ids last, repeated ids by their vectors);
    with fewer vectors they have fewer entries. Repeated rows are coded each. At most
    ``parts`` x ``entries`` sums per round reach the driver.
    """
    vectors = stored(whole_vectors(embeddings, dimensions, F.col("vec_id").cast("long").alias("vec_id"), "label"), "whole-vectors")
    first = first_vectors(vectors, F.col("vec_id").asc_nulls_last(), entries)
    books, before = first.reshape(-1, parts, dimensions // parts).swapaxes(0, 1), None
    coded = vectors
    for step in range(rounds + 1):
        coded = stored(assigned(coded, books, before), f"vector-codes-{step}")
        if step < rounds:
            before, books = books, means(coded, books)
    return coded.drop("vector"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as four bytes each, with their errors, the errors of equal labels, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress(embeddings)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = coded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    labels = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("carried")), "label-errors")
    return look_up(rows, labels, "label", "carried").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
