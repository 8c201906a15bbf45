"""Drift of deliveries against exact shares. All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.drift import delivery_drift_report, delivery_summaries
from tillstar.schema import MEASURE_COLUMNS


def plain_drift(own, earlier):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(own, x) - share(earlier, x)) for x in {*own, *earlier})


def test_drift_and_medians_against_exact_shares(spark):
    rng = random.Random(1)
    files = {
        1: [rng.gauss(10, 3) for _ in range(3000)], 2: [rng.gauss(10, 3) for _ in range(2000)], 3: [rng.choice([5.0, 5.0, 7.0, 50.0]) for _ in range(1500)],
        4: [-abs(rng.gauss(10, 3)) for _ in range(10)], 5: [], 6: [10.0],
    }
    order = [2, 1, 5, 4, 3, 6]
    at = {f: dt.datetime(2024, 1, 1 + i) for i, f in enumerate(order[:-1])}
    rows = [(f, repr(v)) for f, vs in files.items() for v in vs] + [(f, bad) for f in files for bad in (None, "tbc")]
    staged = spark.createDataFrame(rows, "file_id long, qty string").select("file_id", "qty", *(F.lit(None).cast("string").alias(c) for c in MEASURE_COLUMNS if c != "qty"))
    log = spark.createDataFrame(list(at.items()), "file_id long, arrived_at timestamp_ntz")
    report = delivery_drift_report(delivery_summaries(staged), log).collect()
    assert len(report) == len(files) * len(MEASURE_COLUMNS)
    assert all((r.n, r.median, r.drift) == (0, None, None) for r in report if r.column_name != "qty")
    got, earlier = {r.file_id: r for r in report if r.column_name == "qty"}, []
    for f in order:
        own, r = sorted(files[f]), got[f]
        assert (r.n, r.missing, r.earlier_n) == (len(own), 2, len(earlier))
        if own:
            low, high = sum(v < r.median for v in own), sum(v <= r.median for v in own)
            slack = max(1, 0.01 * len(own))
            assert r.median in own and low - slack <= len(own) / 2 <= high + slack
        if own and earlier:
            assert abs(r.drift - plain_drift(own, earlier)) <= 0.02
        else:
            assert r.drift is None
        earlier += own


def test_every_delivery_and_measure_has_a_row(spark, odd_dir):
    report = jobs.run_delivery_drift_report(spark, odd_dir)
    sizes = jobs.extract(spark, odd_dir).groupBy("file_id").count()
    assert report.count() == sizes.count() * len(MEASURE_COLUMNS)
    assert report.join(sizes, "file_id").where("n + missing != count OR drift < 0 OR drift > 1").isEmpty()
