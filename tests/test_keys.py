"""Dense keys: exactly 1..N in position order, whatever the partitioning."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions.digests import digest
from tillstar.operators.dedupe import first_of_repeats
from tillstar.operators.keys import with_dense_key
from tillstar.plans.clean import clean_all_lines
from tillstar.plans.star import build_star


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=300, unique=True), st.integers(1, 7))
def test_dense_key_follows_order(spark, positions, parts):
    df = spark.createDataFrame([(p, f"v{p}") for p in positions], "pos long, v string").repartition(parts)
    keyed, n = with_dense_key(df, "pos", "k")
    got = sorted((r["k"], r["pos"]) for r in keyed.collect())
    assert n == len(positions)
    assert got == list(enumerate(sorted(positions), start=1))


def test_first_of_repeats_keeps_smallest_position_and_counts(spark):
    rows = [(5, "a", None), (2, "a", None), (9, "a", "x"), (1, "A", None), (7, "a", None)]
    df = spark.createDataFrame(rows, "pos long, c1 string, c2 string")
    out = {(r["c1"], r["c2"]): (r["first_pos"], r["copies"]) for r in first_of_repeats(df, ["c1", "c2"], "pos").collect()}
    assert out == {("a", None): (2, 3), ("a", "x"): (9, 1), ("A", None): (1, 1)}


def test_hot_key_dedupe_plan_combines_map_side(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("pos"), F.lit("same").alias("c"))
    plan = first_of_repeats(df, ["c"], "pos")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_star_does_not_depend_on_partition_count(spark, small_dir, scratch):
    from tillstar.plans.refresh import full_refresh

    raw = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = full_refresh(raw.repartition(5), f"{scratch}/s3", f"{scratch}/w3").tables
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = full_refresh(raw.repartition(2), f"{scratch}/s13", f"{scratch}/w13").tables
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name


def test_star_without_broadcasts_splits_hot_members(spark, small_dir, scratch):
    from tabular import duck, rows
    from tillstar.plans.refresh import full_refresh
    from tillstar.plans.sql import duckdb_sql

    raw = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # No dimension may be broadcast whole, so every lookup takes the hot/cold split.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tables = full_refresh(raw, f"{scratch}/s", f"{scratch}/w").tables
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for name, key in (("sales", "sale_id"), ("customers", "customer_id"), ("stores", "store_id")):
        got = tables[name].toPandas()
        want = duck(small_dir, duckdb_sql(f"{'sales_fact' if name == 'sales' else name[:-1] + '_dimension'}"))
        cols = list(got.columns)
        assert rows(got, cols) == rows(want, cols), name


def test_hot_members_are_looked_up_in_one_branch(spark):
    from tillstar.operators.dimension import attach_key, build_dimension

    rows = [(i, *(("walk-in", None) if i % 3 else (f"c{i}", "x"))) for i in range(1, 301)]
    lines = spark.createDataFrame(rows, "pos long, name string, city string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        dim = build_dimension(lines, ["name", "city"], "member", "pos", 300)
        assert dim.hot_members(8).count() == 1
        keyed = attach_key(lines, dim, "pos")
        assert "Union" not in keyed._jdf.queryExecution().executedPlan().toString()
        got = {r.pos: r.member for r in keyed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    first = {}
    assert got == {i: first.setdefault((name, city), len(first) + 1) for i, name, city in rows}


SHUFFLES_NO_TEXTS = ["sales", "dedupe_raw_lines", "file_quality_report", "apply_corrected_deliveries", "month_close_restatement"]


@pytest.mark.parametrize("name", SHUFFLES_NO_TEXTS)
def test_lines_are_compared_by_digest(spark, small_dir, scratch, name):
    """Repeats are found and members looked up without shuffling lines by their many text columns."""
    if name == "sales":
        lines = jobs.staged(spark, small_dir)
        result = build_star(clean_all_lines(lines)).sales
    else:
        result = getattr(jobs, f"run_{name}")(spark, small_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*(payment_method|customer_city)", plan)


def test_each_large_dimension_is_looked_up_apart(spark, small_dir):
    """Rows shuffled for one lookup don't carry the digests of the others."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = build_star(clean_all_lines(jobs.staged(spark, small_dir))).sales._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert max(len(set(re.findall(r"AS (_[a-z]+_id_member)#", line))) for line in plan.splitlines()) == 1


def test_digest_tells_tuples_apart_as_grouping_does(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("ab", None, 0.0), (None, "ab", 0.0), ("1:a", "b", None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    found = df.select("x", "y", "z", digest(df, ["x", "y", "z"]).alias("d")).collect()
    assert found[0].d == found[1].d and len({bytes(r.d) for r in found}) == 5


def test_repeated_lines_keep_their_first_even_without_a_position(spark):
    from tillstar.plans.clean import LINE
    from tillstar.plans.star import ROW, key_lines
    from tillstar.schema import FACT_KEY, POS

    lines = [(None, b"a"), (None, b"a"), (7, b"b"), (3, b"b"), (5, b"c")]
    rows, keys, n = key_lines(spark.createDataFrame(lines, f"{POS} long, {LINE} binary").coalesce(1))
    kept = keys.join(rows, ROW).orderBy(FACT_KEY).collect()
    assert n == 3 and [(r[FACT_KEY], r[POS]) for r in kept] == [(1, None), (2, 3), (3, 5)]
