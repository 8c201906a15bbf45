"""Physical plans stay in the JVM, push work to the scan and avoid pairwise joins."""

import pytest

from tillstar import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = sorted(
    n[4:]
    for n in dir(jobs)
    if n.startswith("run_")
    and not n.startswith(("run_stream_", "run_file_arrival", "run_append_files", "run_run_accepted", "run_load_star"))
)


def bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start : i + 1])
    return groups


def unpartitioned_windows(text: str) -> list[str]:
    """Window operators without a partition spec: printed as expressions then the order only."""
    bad = []
    for line in text.splitlines():
        if "Window [" not in line:
            continue
        groups = bracket_groups(line[line.index("Window [") + len("Window ") :])
        if len(groups) == 1 or (len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])):
            bad.append(line)
    return bad


def test_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10)
    assert unpartitioned_windows(plan(df.withColumn("x", F.sum("id").over(Window.orderBy("id")))))
    assert not unpartitioned_windows(plan(df.withColumn("x", F.sum("id").over(Window.partitionBy(F.col("id") % 2).orderBy("id")))))
    assert not unpartitioned_windows(plan(df.withColumn("x", F.sum("id").over(Window.partitionBy(F.col("id") % 2)))))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_jobs_have_no_python_or_pairwise_joins(spark, small_dir, name):
    text = plan(getattr(jobs, f"run_{name}")(spark, small_dir))
    assert not any(b in text for b in BANNED), name
    assert not unpartitioned_windows(text), name


def test_preview_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.run_table_preview(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id), GreaterThanOrEqual(customer_id,1), LessThanOrEqual(customer_id,10)]" in text


def test_reports_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.run_region_category_revenue(spark, small_dir))
    assert "ReadSchema: struct<store_id:bigint,product_id:bigint,line_amount:double>" in text


def test_top_k_limits_rows_before_the_sort(spark, small_dir):
    assert "WindowGroupLimit" in plan(jobs.run_top_products_per_category(spark, small_dir))
