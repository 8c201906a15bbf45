"""Streams give the batch answer, also when stopped and restarted between deliveries."""

import os

from pyspark.sql import functions as F

from tabular import rows
from tillstar import jobs
from tillstar.streaming.new_customers import stream_new_customers_per_file
from tillstar.streaming.running_totals import stream_running_store_totals


def split_by_delivery(spark, small_dir, target):
    """Write each delivery's lines as its own file, in arrival order, into a landing folder."""
    deliveries = spark.read.parquet(f"{small_dir}/extract_files.parquet").orderBy("arrived_at", "file_id").collect()
    lines = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    paths = []
    for i, d in enumerate(deliveries):
        path = f"{target}/lines/{i:04d}"
        lines.where(F.col("file_id") == d["file_id"]).coalesce(1).write.parquet(path)
        paths.append(path)
    return deliveries, paths


def landing_files(paths):
    out = []
    for p in paths:
        out += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    return out


def arrive(src, landing, i):
    """Copy a delivery file into the landing folder with a later modification time than earlier ones."""
    import shutil

    dst = f"{landing}/{i:04d}.parquet"
    shutil.copyfile(src, dst)
    stamp = 1_700_000_000 + 60 * i
    os.utime(dst, (stamp, stamp))


def test_running_totals_survive_restart(spark, small_dir, scratch):
    deliveries, paths = split_by_delivery(spark, small_dir, scratch)
    files = landing_files(paths)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    log = spark.read.parquet(f"{small_dir}/extract_files.parquet")
    # First run sees the first half of the deliveries; the second run resumes from the checkpoint.
    half = max(1, len(files) // 2)
    for i, f in enumerate(files[:half]):
        arrive(f, landing, i)
    stream_running_store_totals(spark, landing, log, f"{scratch}/state")
    for i, f in enumerate(files[half:], start=half):
        arrive(f, landing, i)
    resumed = stream_running_store_totals(spark, landing, log, f"{scratch}/state").toPandas()
    whole = jobs.run_stream_running_store_totals(spark, small_dir).toPandas()
    cols = list(whole.columns)
    assert rows(resumed, cols) == rows(whole, cols)


def test_new_emails_survive_restart(spark, small_dir, scratch):
    _, paths = split_by_delivery(spark, small_dir, scratch)
    files = landing_files(paths)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    log = spark.read.parquet(f"{small_dir}/extract_files.parquet")
    arrive(files[0], landing, 0)
    stream_new_customers_per_file(spark, landing, log, f"{scratch}/state")
    for i, f in enumerate(files[1:], start=1):
        arrive(f, landing, i)
    resumed = stream_new_customers_per_file(spark, landing, log, f"{scratch}/state").toPandas()
    whole = jobs.run_stream_new_customers_per_file(spark, small_dir).toPandas()
    cols = list(whole.columns)
    assert rows(resumed, cols) == rows(whole, cols)


def test_a_changed_extract_gives_a_new_star(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    for n in (30, 50):
        lines.where(F.col("src_pos") < lines.agg(F.min("src_pos")).first()[0] + n).write.mode("overwrite").parquet(f"{scratch}/pos_extract.parquet")
        result = jobs.published(spark, scratch)
        assert result.counts["rows"] == n and jobs.published(spark, scratch) is result
