import random
import zlib

import pytest

from tillstar.llm.sharding import assign_shards, best_fit, even_bins, write_shards


def by_scan(sizes, capacity):
    free, out = [], []
    for s in sizes:
        fits = [(f, i) for i, f in enumerate(free) if f >= s]
        if not fits:
            free.append(max(capacity, s))
            fits = [(free[-1], len(free) - 1)]
        out.append(min(fits)[1])
        free[out[-1]] -= s
    return out


def test_best_fit_equals_a_scan_of_all_bins():
    rng = random.Random(3)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 60) for _ in range(rng.randint(0, 200))), reverse=True)
        assert best_fit(sizes, 50) == by_scan(sizes, 50)


def test_even_bins():
    assert even_bins([], 4) == []
    assert sorted(even_bins([90, 5, 5, 5, 5], 3)) == [0, 1, 1, 2, 2]
    sizes = sorted((random.Random(1).randint(1, 1000) for _ in range(5000)), reverse=True)
    loads = [0] * 8
    for s, b in zip(sizes, even_bins(sizes, 8)):
        loads[b] += s
    assert max(loads) - min(loads) <= 0.01 * max(loads)


def test_rows_keep_their_group_and_slots_have_no_gaps(spark, scratch):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randint(0, 300) + str(i), 7) for i in range(400)]
    rows += [(1000 + i, "copied text", 7) for i in range(300)] + [(None, None, 7), (5, None, 7), (6, "", 7), (6, "", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    got = assign_shards(df, shards=4).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    assert len({r.shard for r in got if r.text_crc32 == zlib.crc32(b"copied text")}) == 1
    assert len({r.shard for r in got if r.text_crc32 == 0}) == 1
    loads = {}
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
        loads[s] = sum(r.size for r in got if r.shard == s)
    assert max(loads.values()) <= 1.02 * min(loads.values())
    limited = assign_shards(df, capacity=10_000).collect()
    assert max(sum(r.size for r in limited if r.shard == s) for s in {r.shard for r in limited}) <= 10_000
    assert len({r.shard for r in limited}) <= -(-sum(r.size for r in got) // 10_000) + 1
    assert assign_shards(df.limit(0), shards=4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(df)
    unique = df.where("doc_id < 400").dropDuplicates(["doc_id"]).drop("shard")
    write_shards(unique, assign_shards(unique, shards=2), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == unique.count()
