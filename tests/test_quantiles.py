"""Distributed exact quantiles equal Spark's in-memory percentile."""

import random

from pyspark.sql import functions as F

from tillstar.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_percentile(spark):
    rnd = random.Random(7)
    # Made-up values: a group with a value repeated on most rows, a tiny group, one with a single value.
    rows = [("a", float(rnd.randint(-50, 50))) for _ in range(700)] + [("a", 3.0)] * 900
    rows += [("b", 1.0), ("b", 2.0), ("b", 3.0), ("b", 4.0)] + [("c", 9.5)] + [("d", None)]
    rows += [(None, float(i)) for i in range(11)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    got = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in exact_quantiles(df, "g", "v", probs).collect()}
    want = {
        r["g"]: (r["a"], r["b"], r["c"])
        for r in df.groupBy("g").agg(
            F.percentile("v", 0.25).alias("a"), F.percentile("v", 0.5).alias("b"), F.percentile("v", 0.75).alias("c")
        ).collect()
        if r["a"] is not None
    }
    assert set(got) == set(want)
    for g in want:
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[g], want[g])), g
    assert got["b"] == (1.75, 2.5, 3.25)
