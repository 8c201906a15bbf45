"""Chunked preceding-row windows equal a plain window, also for a key holding most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.ordered import with_preceding


def test_chunked_preceding_rows_match_plain_window(spark):
    # Made-up lines: key 1 holds most rows and spans many chunks; key 3 has gaps and nulls.
    rows = [(i, 1 if i % 5 else 2, float(i % 7) if i % 11 else None) for i in range(1, 400)]
    rows += [(1000 + 37 * i, 3, None if i % 3 == 0 else float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "o long, k long, v double")
    w = Window.partitionBy("k").orderBy("o")
    want = {
        r["o"]: (r["p1"], r["p2"])
        for r in df.select("o", F.lag("v", 1).over(w).alias("p1"), F.lag("v", 2).over(w).alias("p2")).collect()
    }
    want_n = {r["o"]: r["n"] for r in df.select("o", F.count(F.lit(1)).over(w.rowsBetween(-2, -1)).alias("n")).collect()}
    for chunk in (3, 16, 10_000):
        got = with_preceding(df, "k", "o", ["v"], 2, chunk=chunk).collect()
        assert len(got) == len(rows)
        for r in got:
            before = r["_before"]
            assert len(before) == want_n[r["o"]]
            p1 = before[0]["v"] if len(before) > 0 else None
            p2 = before[1]["v"] if len(before) > 1 else None
            assert (p1, p2) == want[r["o"]], (chunk, r["o"])
