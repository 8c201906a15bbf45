import hashlib
import random

import numpy as np
import pytest

from tillstar.llm.clustering import clusters, dictionaries, embedding_clusters
from tillstar.llm.vectors import squared_distances

COLUMNS = "vec_id long, embedding array<float>, label int, cluster string, vector int"


def plain_clusters(rows, k=8, rounds=10):
    """K-means with Python's whole numbers, one vector at a time."""
    whole = [(i, [int(np.floor(float(np.float32(c)) * 1024)) for c in v]) for i, v in rows]
    key = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=key)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for _, v in whole:
            held.setdefault(nearest(v)[1], []).append(v)
        for j, vs in held.items():
            centroids[j] = [sum(c) // len(vs) for c in zip(*vs)]
    return {i: nearest(v)[::-1] for i, v in whole}, centroids


def vectors(n, seed=1, spread=0.3):
    rng = random.Random(seed)
    means = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    return [(i, [m + rng.gauss(0, spread) for m in means[i % 6]]) for i in range(n)]


def test_equals_plain_k_means(spark, scratch):
    rows = vectors(150) + [(1000 + i, [0.25] * 64) for i in range(60)]
    odd = [(2000, None), (2001, [0.1] * 63), (2002, [0.1] * 63 + [None]), (2003, [float("nan")] * 64), (2004, [0.1] * 63 + [float("-inf")]), (2005, [])]
    spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows + odd], COLUMNS).write.parquet(f"{scratch}/embeddings.parquet")
    got = embedding_clusters(spark, scratch).collect()
    want, centroids = plain_clusters(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(rows)
    inertia = {j: sum(d for c, d in want.values() if c == j) for j in range(8)}
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_dictionaries_restore_the_vectors():
    rng = np.random.default_rng(1)
    for block in (rng.integers(-9, 9, (300, 8)), np.repeat(rng.integers(0, 9, (5, 8)), 40, 0), np.array([[1, 2, 3]])):
        block = block.astype(np.int32)
        assert (np.hstack([entries[codes] for entries, codes in dictionaries(block)]) == block).all()


@pytest.mark.parametrize("largest", [100, 1 << 27])
def test_distances_are_exact(largest):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-largest, largest + 1, (20, 64)), rng.integers(-largest, largest + 1, (5, 64))
    assert squared_distances(a, b).tolist() == [[sum((x - y) ** 2 for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]


def test_few_repeated_odd_and_empty_rows(spark, odd_dir):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    few = clusters(frame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [1e30] * 64)]))[0].collect()
    assert sorted((r.vec_id or 0, r.distance) for r in few) == [(0, 0), (1, 0), (1, 0)]
    assert clusters(frame([]))[0].count() == 0
    assert embedding_clusters(spark, odd_dir).count() == 492
