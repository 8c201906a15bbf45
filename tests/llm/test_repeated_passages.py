import random

import pytest

from tillstar.llm.repeated_passages import remove_repeats


def brute_force(rows, length):
    """Mark every window that an earlier place also holds."""
    places = {}
    texts = [(i if i is not None else -(1 << 63), (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            w = t[p : p + length]
            places[w] = min(places.get(w, (i, p)), (i, p))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if places[t[p : p + length]] < (i, p):
                gone[p : p + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def removed(spark, rows, length, deal=lambda df: df.repartition(4)):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = remove_repeats(deal(df), length).select("document.*", "*").drop("document").collect()
    return sorted((r[0] if r[0] is not None else -(1 << 63), r.n_bytes, r.n_removed, r.n_spans, bytes(r[2])) for r in got)


@pytest.mark.parametrize("length", [10, 100])
def test_equals_brute_force_on_copies_edits_and_periodic_texts(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(120)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(6, 40):
        t = rng.choice(base)
        at = rng.randrange(len(t))
        rows.append((i, t[:at] + rng.choice(["", "Q", rng.choice(base)[:150]]) + t[at:]))
    rows += [(50, "a" * 500), (51, "ab" * 300), (52, None), (53, ""), (54, "short"), (None, base[0]), (5, base[5]), (5, "z" + base[4]), (60, base[2])]
    assert removed(spark, rows, length) == brute_force(rows, length)


def test_rows_in_descending_order_of_ids(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    rows = []
    for i in range(0, 300, 3):
        piece = text(150)
        rows += [(i, piece), (i + 1, text(40) + piece[20:125] + text(40)), (i + 2, piece)]
    rows.reverse()
    assert removed(spark, rows, 100, lambda df: df.coalesce(1)) == brute_force(rows, 100)


def test_empty_table_and_whole_characters(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).count() == 0
    df = spark.createDataFrame([(1, "éabcdefgh"), (2, "èabcdefgh")], "doc_id long, text string")
    # The last byte of é and è differ, so the repeat begins with the letter a; 5-byte windows stay whole.
    kept = {r.document.doc_id: bytes(r.kept).decode() for r in remove_repeats(df, 5, whole_characters=True).collect()}
    assert kept == {1: "éabcdefgh", 2: "è"}
