"""Sketch bounds, identity resolution and forecasts against brute-force answers."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators.components import connected_components, link_by_shared_value
from tillstar.plans.forecast import weekly_units_forecast
from tillstar.plans.identity import customer_identity_resolution


def test_approx_distinct_within_five_percent(spark, small_dir):
    t = jobs.published(spark, small_dir).tables
    got = {r["store_name"]: r for r in jobs.run_approx_distinct_customers_by_store(spark, small_dir).collect()}
    lines = t["sales"].join(t["customers"], "customer_id").join(t["stores"], "store_id")
    exact = lines.groupBy("store_name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_email").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["store_name"]]
        assert g["n_lines"] == r["n"]
        assert abs(g["approx_customers"] - r["d"]) <= 0.05 * max(r["d"], 1)


def test_approx_quantiles_rank_error(spark, small_dir):
    t = jobs.published(spark, small_dir).tables
    amounts = t["sales"].join(t["products"], "product_id").where(F.col("line_amount").isNotNull()).select("category", "line_amount").toPandas()
    for r in jobs.run_approx_line_amount_quantiles(spark, small_dir).collect():
        group = amounts[amounts.category.isna()] if r["category"] is None else amounts[amounts.category == r["category"]]
        values = sorted(group.line_amount)
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, small_dir):
    t = jobs.published(spark, small_dir).tables
    skus = t["sales"].join(t["products"], "product_id").where(F.col("sku").isNotNull()).groupBy("sku").count().toPandas()
    n = skus["count"].sum()
    got = {r["sku"]: r["approx_lines"] for r in jobs.run_approx_top_products(spark, small_dir).collect()}
    for sku, c in zip(skus.sku, skus["count"]):
        if c >= 0.01 * n:
            assert sku in got and abs(got[sku] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert sku not in got


def union_find(members):
    parent = {m[0]: m[0] for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for field in (1, 2):
        first = {}
        for m in members:
            if m[field] is None:
                continue
            if m[field] in first:
                a, b = find(m[0]), find(first[m[field]])
                parent[max(a, b)] = min(a, b)
            else:
                first[m[field]] = m[0]
    return {m[0]: find(m[0]) for m in members}


def test_identity_resolution_matches_union_find(spark):
    # Made-up members: a chain linked alternately by email and phone, a loner and a walk-in.
    members = [
        (1, "a@x", "1"), (2, "b@x", "1"), (3, "b@x", "2"), (4, "c@x", "2"), (5, "c@x", None),
        (6, None, None), (7, "d@x", "9"), (8, "e@x", "3"), (9, None, "3"), (10, "a@x", None),
    ]
    df = spark.createDataFrame(members, "customer_id long, customer_email string, customer_phone string")
    got = {r["customer_id"]: (r["person_id"], r["group_size"]) for r in customer_identity_resolution(df).collect()}
    want = union_find(members)
    sizes = pd.Series(want).value_counts()
    assert got == {k: (v, int(sizes[v])) for k, v in want.items()}


def test_long_chain_settles(spark):
    # Made-up chain of 40 members, each sharing a phone with the next.
    members = [(i, f"e{(i + 1) // 2}", f"p{i // 2}") for i in range(40)]
    df = spark.createDataFrame(members, "id long, email string, phone string")
    edges = link_by_shared_value(df, "id", "email").unionByName(link_by_shared_value(df, "id", "phone"))
    labels = {r["id"]: r["component"] for r in connected_components(df, edges, "id").collect()}
    assert set(labels.values()) == {0}


def test_forecast_is_weighted_mean_of_recent_weeks(spark):
    # Made-up weekly sales of one store and SKU: units 10, 0 (no sale), 4 in the last three weeks.
    d = dt.datetime
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, 10.0, 10.0), (2, 2, 1, 1, 4.0, 4.0), (3, 3, 1, 1, 2.0, 2.0), (4, 4, 1, 2, 8.0, 8.0)],
        "sale_id long, transaction_id long, store_id long, product_id long, qty double, line_amount double",
    )
    transactions = spark.createDataFrame(
        [(1, d(2024, 1, 1, 10)), (2, d(2024, 1, 15, 9)), (3, d(2024, 1, 17, 9)), (4, d(2023, 8, 28, 9))], "transaction_id long, transaction_date timestamp_ntz"
    )
    stores = spark.createDataFrame([(1, "S")], "store_id long, store_name string")
    products = spark.createDataFrame([(1, "K"), (2, "OLD")], "product_id long, sku string")
    found = {r["sku"]: r for r in weekly_units_forecast(sales, stores, products, transactions, smoothing=0.5).collect()}
    row = found["K"]
    norm = sum(0.5**k for k in range(21))
    # The other product was last sold 20 weeks before the latest week.
    assert abs(found["OLD"]["forecast_units"] - 8.0 * 0.5**20 / norm) < 1e-12 and found["OLD"]["trailing_4w_mean"] == 0
    assert row["forecast_week"] == dt.date(2024, 1, 22)
    assert abs(row["forecast_units"] - (6.0 * 1 + 0 * 0.5 + 10.0 * 0.25) / norm) < 1e-9
    assert row["weeks_with_sales"] == 2
    assert row["last_week_units"] == 6.0


def test_roundtrip_check_by_digests_finds_one_changed_value(spark, small_dir):
    from tillstar.plans.checks import kept_digests, star_roundtrip_check

    result = jobs.published(spark, small_dir)
    # Made-up damage: one member's city is another.
    city = F.when(F.col("store_id") == 1, "elsewhere").otherwise(F.col("store_city"))
    damaged = {**result.tables, "stores": result.tables["stores"].withColumn("store_city", city)}
    for tables, want in ((result.tables, 0), (damaged, result.tables["sales"].where("store_id = 1").count())):
        found = {r.check_name: r.failures for r in star_roundtrip_check(spark, tables, kept_digests(result.star)).collect()}
        assert found == {"keys_dense": 0, "fact_keys_resolve": 0, "row_counts": 0, "roundtrip": want, "members_unique": 0}


def test_roundtrip_check_catches_a_broken_star(spark, small_dir):
    from tillstar.plans.checks import star_roundtrip_check
    from tillstar.plans.star import star_lines

    result = jobs.published(spark, small_dir)
    tables = dict(result.tables)
    # Made-up damage: one sale loses its store key and one customer key is duplicated.
    tables["sales"] = tables["sales"].withColumn("store_id", F.when(F.col("sale_id") == 1, None).otherwise(F.col("store_id")))
    tables["customers"] = tables["customers"].unionByName(tables["customers"].where("customer_id = 1"))
    checks = {r["check_name"]: r["failures"] for r in star_roundtrip_check(spark, tables, star_lines(result.star)).collect()}
    assert checks["fact_keys_resolve"] == 1
    assert checks["keys_dense"] >= 1
    assert checks["members_unique"] == 1
    assert checks["roundtrip"] >= 1
    assert checks["row_counts"] == 0
