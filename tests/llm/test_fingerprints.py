import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillstar.llm.fingerprints import WORDS, _bounds_below, edited_halves, with_anchors, with_next

RNG = random.Random(11)


def prose(words):
    return " ".join(RNG.choice(["tea", "cup", "été", "日本", "run", "sky"]) + str(RNG.randint(0, 99)) for _ in range(words))


def test_anchors_depend_on_their_own_words_only(spark):
    shared = prose(200)
    texts = [(1, shared), (2, prose(50) + " " + shared + "\n" + prose(50)), (3, prose(3)), (4, ""), (5, "x" * 5000), (6, prose(3))]
    rows = {r.id: r for r in with_anchors(spark.createDataFrame(texts, "id int, t string"), "t", "found", "at").collect()}
    assert set(rows[1].found) <= set(rows[2].found)
    assert {p + 50 for p in rows[1]["at"]} == {p for p in rows[2]["at"] if 50 <= p <= 250 - WORDS}
    assert 200 / 7 < len(rows[1]["at"]) < 200 * 3 / 7
    assert len(rows[3].found) == len(rows[4].found) == 1 and rows[3].found != rows[6].found
    assert len(rows[5].found) > 1


@pytest.mark.parametrize("ids", ["dense", "clustered"])
def test_edited_texts_and_next_documents(spark, ids):
    rows = [(i if ids == "dense" else i**5, prose(RNG.randint(0, 120))) for i in range(300)]
    rows[7], rows[8], rows[9] = (rows[7][0], None), (rows[8][0], "a"), (rows[9][0], "日本é")
    rows.append((None, "no id: " + prose(40)))
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars int").repartition(4)
    got = {r.doc_id: r for r in edited_halves(df).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: -(1 << 63) if r[0] is None else r[0], reverse=True)
    assert len(got) == len(rows)
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(t) // 2
        edited = t[: len(t) - half] + following[:half]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    long = [r for r in got.values() if r.n_chars > 400]
    assert sum(r.near_edited for r in long) / len(long) == pytest.approx(0.5, abs=0.15)


def test_copies_repeated_rows_and_empty_tables(spark):
    text = prose(60)
    got = edited_halves(spark.createDataFrame([(1, text), (2, text), (2, text), (2, text)], "doc_id long, text string")).collect()
    assert len(got) == 4 and len({r.fingerprint for r in got}) == 1 and {r.near_next for r in got} == {1.0}
    one = edited_halves(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).collect()
    assert [r.edited_sha256 for r in one] == [hashlib.sha256(b"a a").hexdigest()]
    assert edited_halves(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_far_ids_leave_no_task_with_most_rows(spark):
    ids = [*range(5000), 10**15, -(10**17)]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r for r in with_next(rows, ["text"]).collect()}
    ordered = sorted(ids, reverse=True)
    assert [got[i].next_text for i in ordered] == [str(i) for i in ordered[1:] + ordered[:1]]
    bounds = [3, 5, 6, 9, 20, 21, 40]
    below = spark.range(-1, 50).select("id", _bounds_below(bounds, F.col("id")).alias("n")).collect()
    assert [r.n for r in below] == [sum(b < r.id for b in bounds) for r in below]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = with_next(rows, ["text"]).groupBy(F.spark_partition_id()).count().toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks["count"].max() < 2 * len(ids) / 4
