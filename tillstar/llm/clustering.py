"""K-means clusters of whole vectors, with distances computed once per distinct piece of a vector.

Vectors are kept in chunks. Within a chunk, the dimensions are cut into blocks, and each
block becomes a dictionary: its distinct subvectors, and one code per vector. Nothing is
rounded, so the vectors can be restored from their codes. In each round the distances from
a dictionary's entries to the centroids are computed once; a vector's distance is the sum
of its entries' distances. The sums for new centroids come from how often each entry
occurs in each cluster. A chunk sends only these sums, so the driver sees a few numbers
per cluster and copies of a vector in any number cost no more than others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import stored
from tillstar.llm.vectors import as_matrix, first_vectors, squared_distances, whole_vectors

#: Dimensions of the widest blocks.
WIDEST = 8
#: Vectors in a chunk.
CHUNK = 4096

_CHUNK_SQL = "ids array<bigint>, widths array<int>, entries array<binary>, codes array<binary>"


def dictionaries(block: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distinct subvectors, code of each row) of a block of dimensions.

    A block whose subvectors hardly repeat is halved, down to single dimensions.
    """
    wide = np.ascontiguousarray(block)
    _, first, codes = np.unique(wide.view(f"V{wide.itemsize * wide.shape[1]}").ravel(), return_index=True, return_inverse=True)
    if 2 * len(first) > len(block) and (half := block.shape[1] // 2):
        return dictionaries(block[:, :half]) + dictionaries(block[:, half:])
    return [(wide[first], codes.astype(np.min_scalar_type(len(first))))]


def encoded(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``) in chunks of dictionaries and codes."""

    def encode(batches):
        for x in batches:
            for i in range(0, len(x), CHUNK):
                part = x.slice(i, CHUNK)
                whole = as_matrix(part["vector"], dimensions)
                found = [d for at in range(0, dimensions, WIDEST) for d in dictionaries(whole[:, at : at + WIDEST])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays([0, len(part)], part["vec_id"]),
                        pa.array([[e.shape[1] for e, _ in found]], pa.list_(pa.int32())),
                        pa.array([[e.tobytes() for e, _ in found]], pa.list_(pa.binary())),
                        pa.array([[c.tobytes() for _, c in found]], pa.list_(pa.binary())),
                    ],
                    names=["ids", "widths", "entries", "codes"],
                )

    return vectors.mapInArrow(encode, _CHUNK_SQL)


def _blocks(chunk: dict, size: int):
    """(dimensions, entries, codes) of a chunk's blocks."""
    at = 0
    for width, entries, codes in zip(chunk["widths"], chunk["entries"], chunk["codes"]):
        yield slice(at, at + width), np.frombuffer(entries, np.int32).reshape(-1, width).astype(np.int64), np.frombuffer(codes, f"u{len(codes) // size}")
        at += width


def nearest(chunk: dict, size: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each of the chunk's ``size`` vectors (the first of equals), and its squared distance."""
    distances = sum(squared_distances(entries, centroids[:, at])[codes] for at, entries, codes in _blocks(chunk, size))
    clusters = distances.argmin(1)
    return clusters, distances[np.arange(size), clusters]


def _chunks(batches):
    """The chunks of stored batches one by one, with their ids and numbers of vectors."""
    for x in batches:
        for i in range(len(x)):
            row = x.slice(i, 1)
            ids = row["ids"].flatten()
            yield ids, len(ids), {c: row[c][0].as_py() for c in ("widths", "entries", "codes")}


def moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids as the means, rounded down, of the vectors nearest to them; those without vectors stay."""
    k, dimensions = centroids.shape

    def add_up(batches):
        for _, size, chunk in _chunks(batches):
            clusters, _ = nearest(chunk, size, centroids)
            sums = np.zeros((k, dimensions + 1), np.int64)
            sums[:, dimensions] = np.bincount(clusters, minlength=k)
            for at, entries, codes in _blocks(chunk, size):
                times = np.bincount(clusters * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                sums[:, at] = times @ entries
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, sums.size], pa.array(sums.ravel()))], names=["sums"])

    parts = chunks.mapInArrow(add_up, "sums array<bigint>").select(F.posexplode("sums").alias("at", "part"))
    sums = np.zeros(k * (dimensions + 1), np.int64)
    for at, total in parts.groupBy("at").agg(F.sum("part")).collect():
        sums[at] = total
    sums = sums.reshape(k, -1)
    counts = sums[:, dimensions:]
    return np.where(counts > 0, sums[:, :dimensions] // np.maximum(counts, 1), centroids)


def clusters(embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster``, ``distance`` squared) of each usable row of ``embeddings``, and the centroids.

    See ``whole_vectors`` for the rows that are left out. Centroids start as the ``k``
    vectors whose ids have the smallest hashes; of repeated ids, the smaller vectors come
    first, and a missing id counts as empty text. With fewer vectors there are fewer
    clusters, and none for an empty table. Repeated rows are clustered each.
    """
    vectors = stored(whole_vectors(embeddings, dimensions, F.col("vec_id").cast("long").alias("vec_id")), "whole-vectors")
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = first_vectors(vectors, ticket, k).reshape(-1, dimensions)
    chunks = stored(encoded(vectors, dimensions), "vector-dictionaries")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(chunks, centroids)

    def assign(batches):
        for ids, size, chunk in _chunks(batches):
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, nearest(chunk, size, centroids))], names=["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(assign, "vec_id long, cluster long, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds, with their inertia and a digest of each centroid."""
    found, centroids = clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    found = stored(found, "vector-clusters")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest(c)) for i, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
