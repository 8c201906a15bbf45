import random

import xxhash

from tillstar.llm.simhash import fingerprint, links, near_duplicates, one_of_each_group


def plain_fingerprint(text):
    words = (text or "").lower().split()
    s = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_of(values, max_bits):
    """Connected groups by comparing every pair."""
    left, out = set(values), {}
    while left:
        todo, group = [left.pop()], set()
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= max_bits}
            left -= near
            todo += near
        out.update(dict.fromkeys(group, frozenset(group)))
    return out


def test_fingerprint_equals_a_plain_count_of_bits(spark):
    for text in ["", "  ", "One", "one TWO", "a b c", "the cat sat on the mat and the cat sat on the rug", "w " * 70_000]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)
    x = spark.sql("SELECT xxhash64('a b c') h").first().h
    assert x % 2**64 == xxhash.xxh64_intdigest(b"a b c", 42)


def test_links_connect_exactly_what_pairwise_distances_connect(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    for x in list(values)[:15]:
        for _ in range(12):
            x ^= 1 << rng.randrange(64) ^ rng.choice([0, 1 << rng.randrange(64)])
            values.add(x)
    signed = lambda x: x - 2**64 if x >> 63 else x
    df = spark.createDataFrame([(signed(x),) for x in values], "fingerprint long")
    for max_bits in (0, 1, 2):
        want = groups_of(values, max_bits)
        found = {x: {x} for x in values}
        for src, dst in links(df, max_bits).collect():
            a, b = found[src % 2**64], found[dst % 2**64]
            assert (src ^ dst).bit_count() if src ^ dst >= 0 else ((src ^ dst) % 2**64).bit_count() <= max_bits
            a |= b
            for y in b:
                found[y] = a
        assert {x: frozenset(g) for x, g in found.items()} == want


def test_groups_and_survivors_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [
        (5, base), (3, base), (9, base), (4, "quite another text of a few words"), (4, "quite another text of a few words"),
        (7, ""), (8, None), (None, "an orphan text without an id"), (None, base),
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = near_duplicates(df).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3), (4, 4), (4, 4), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert {r.fingerprint for r in got if r.doc_id in (7, 8)} == {"0" * 16}
    kept = one_of_each_group(df)
    assert kept.columns == df.columns and sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 7]
    assert near_duplicates(df.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(6)
    text = lambda: " ".join(str(rng.randrange(10_000)) for _ in range(50))
    first, second, copied = text(), text(), text()
    rows = [(None, first), (None, second), (4, text()), (4, text()), (9, copied), (None, copied), (9, copied)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, _row long, component_id string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in rows[:5])
