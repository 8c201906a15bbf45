import hashlib
import random

import numpy as np

from tillstar.llm.vector_codes import compress, embedding_codes, nearest_entries
from tillstar.llm.vectors import squared_distances


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Lloyd's rounds with full scans, one part at a time."""
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(np.int64).reshape(parts, -1) for i, v in rows}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((int(((x - e) ** 2).sum()), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for x in whole.values():
                held.setdefault(nearest(x[p], books[p])[1], []).append(x[p])
            for j, xs in held.items():
                books[p][j] = sum(xs) // len(xs)
    found = {i: [nearest(x[p], books[p]) for p in range(parts)] for i, x in whole.items()}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_equals_rounds_with_full_scans(spark, scratch):
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.1, 0.2, 0.5]) + rng.gauss(0, 0.02) for _ in range(64)]) for i in range(330)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)]
    odd = [(-1, None), (-2, [0.1] * 63 + [None]), (-3, [float("inf")] * 64)]
    table = [(i, v, i % 3 if i % 4 else None, "x") for i, v in rows + odd]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, code string").write.parquet(f"{scratch}/embeddings.parquet")
    want, books = plain_codes(rows)
    got = embedding_codes(spark, scratch).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    label = {i: lab for i, _, lab, _ in table}
    sums = {}
    for i, (_, error) in want.items():
        sums[label[i]] = sums.get(label[i], 0) + error
    assert all(r.label_error == sums[label[r.vec_id]] for r in got)
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e.tolist()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_moved_entries_alone_decide_where_the_own_entry_stayed():
    rng = np.random.default_rng(5)
    for _ in range(50):
        points, before = rng.integers(0, 4, (200, 3)), rng.integers(0, 4, (12, 3))
        book = np.where(rng.random((12, 1)) < 0.3, rng.integers(0, 4, (12, 3)), before)
        old, new = squared_distances(points, before), squared_distances(points, book)
        codes, distances = nearest_entries(points, book, before, old.argmin(1), old.min(1))
        assert (codes == new.argmin(1)).all() and (distances == new.min(1)).all()


def test_few_repeated_odd_and_empty_rows(spark, odd_dir):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    coded, books = compress(frame([(1, [0.5] * 64, 1), (1, [0.5] * 64, None), (None, [1e30] * 64, 1)]))
    assert books.shape == (4, 3, 16) and sorted((r.vec_id or 0, r.codes) for r in coded.collect()) == [(0, [2] * 4), (1, [0] * 4), (1, [0] * 4)]
    assert compress(frame([]))[0].count() == 0
    assert embedding_codes(spark, odd_dir).count() == 492
