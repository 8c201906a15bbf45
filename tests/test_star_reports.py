"""Reports over one small star, against answers written out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from tillstar.plans import analytics

D, T = dt.date, dt.datetime
JAN, FEB, MAR = D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)
FRIDAY, MONTH_END, MIDNIGHT, MONDAY = T(2024, 1, 5, 10, 30), T(2024, 1, 31, 23, 59), T(2024, 2, 1), T(2024, 3, 4, 10, 15)

TABLES = {
    "stores": ("store_id long, store_name string, store_region string, store_manager string", [(1, "North", "N", "Ann"), (2, "North", "N", None), (3, "South", None, "Bo")]),
    "products": (
        "product_id long, sku string, category string, unit_price double, cost_price double",
        [(1, "A", "tea", 10.0, 6.0), (2, "A", "tea", 12.0, 6.0), (3, "B", "tea", 5.0, None), (4, None, "tea", 1.0, 1.0)],
    ),
    "customers": ("customer_id long, customer_email string, customer_loyalty_tier string", [(1, "a", "Gold"), (2, "a", "Bronze"), (3, "b", "Gold"), (4, None, "Silver")]),
    "transactions": (
        "transaction_id long, transaction_date timestamp_ntz, transaction_type string, payment_method string, cashier_name string, transaction_amount double",
        [
            (1, FRIDAY, "Sale", "Card", "X", 20.0), (2, MONTH_END, "Sale", "Cash", "X", 12.0), (3, MIDNIGHT, "Refund", "Card", "Y", -10.0),
            (4, None, "Sale", "Card", "Y", 5.0), (5, MONDAY, "Sale", "Card", "X", None),
        ],
    ),
    "sales": (
        "sale_id long, customer_id long, store_id long, product_id long, transaction_id long, qty double, line_amount double, stock_on_hand double, reorder_threshold double",
        [
            (1, 1, 1, 1, 1, 2.0, 20.0, 5.0, 5.0), (2, 2, 1, 2, 2, 1.0, 12.0, 9.0, 5.0), (3, 1, 3, 1, 3, -1.0, -10.0, 3.0, 4.0),
            (4, 3, 3, 3, 4, 1.0, 5.0, 1.0, 9.0), (5, 3, 2, 3, 5, 2.0, None, 2.0, 2.0), (6, 4, 1, 4, 5, 1.0, 1.0, None, 1.0),
        ],
    ),
}

BY_CATEGORY = [(JAN, "N", 2, 32.0), (FEB, None, 1, -10.0), (MAR, "N", 2, 1.0), (None, None, 1, 5.0)]

#: report: (tables that it reads, its rows)
ANSWERS = {
    "monthly_region_category_rollup": (
        "sales stores products transactions",
        [(0, m, r, "tea", n, x) for m, r, n, x in BY_CATEGORY] + [(1, m, r, None, n, x) for m, r, n, x in BY_CATEGORY]
        + [(2, m, None, None, n, x) for m, _, n, x in BY_CATEGORY] + [(3, None, None, None, 6, 28.0)],
    ),
    "refund_rate_by_store": ("sales stores transactions", [("North", 4, 0, 0.0, 0.0), ("South", 2, 1, 0.5, -10.0)]),
    "top_products_per_category": ("sales products", [("tea", 1, "A", 3, 22.0), ("tea", 2, "B", 2, 5.0)]),
    "customer_purchase_summary": ("sales customers stores transactions", [("a", FRIDAY, MIDNIGHT, 3, 3, 2, 22.0), ("b", MONDAY, MONDAY, 2, 2, 2, 5.0)]),
    "cashier_activity": ("sales stores transactions", [("North", "X", 3, 4, 33.0, 0), ("South", "Y", 2, 2, -5.0, 1)]),
    "payment_mix_by_month": ("transactions", [(JAN, "Card", 1, 0.5), (JAN, "Cash", 1, 0.5), (FEB, "Card", 1, 1.0), (MAR, "Card", 1, 1.0)]),
    "product_margin": ("sales products", [("A", 2.0, 22.0, 10.0, pytest.approx(10 / 22, abs=1e-6)), ("B", 3.0, 5.0, None, None)]),
    "sku_price_history": ("sales products transactions", [("A", 10.0, FRIDAY, MIDNIGHT, 2), ("A", 12.0, MONTH_END, MONTH_END, 1)]),
    "weekly_store_sku_units": (
        "sales stores products transactions",
        [("North", "A", JAN, 1, 2.0, 20.0), ("North", "A", D(2024, 1, 29), 1, 1.0, 12.0), ("South", "A", D(2024, 1, 29), 1, -1.0, -10.0), ("North", "B", D(2024, 3, 4), 1, 2.0, None)],
    ),
    "hourly_sales_profile": ("transactions", [(5, 10, 1, 20.0), (3, 23, 1, 12.0), (1, 10, 1, 0.0)]),
    "monthly_new_members": (
        "sales transactions",
        [("customer", JAN, 2), ("customer", MAR, 2), ("store", JAN, 1), ("store", FEB, 1), ("store", MAR, 1), ("product", JAN, 2), ("product", MAR, 2)],
    ),
    "low_stock_latest": ("sales stores products transactions", [("South", "A", MIDNIGHT, 3.0, 4.0), ("North", "B", MONDAY, 2.0, 2.0)]),
    "customer_tier_changes": ("customers", [("a", ["Bronze", "Gold"], 2)]),
    "store_manager_changes": ("sales stores transactions", [("North", "Ann", FRIDAY, MONDAY, 3), ("North", None, MONDAY, MONDAY, 1)]),
    "customer_cohort_retention": ("sales customers transactions", [(JAN, 0, 1, 1), (JAN, 1, 1, 1), (MAR, 0, 1, 1)]),
    "cross_store_customers": ("sales customers stores", [("a", 2, "North", pytest.approx(2 / 3)), ("b", 2, "North", 0.5)]),
    "dearer_prices_same_sku": ("products", [(1, 2), (2, None), (3, None), (4, None)]),
}


@pytest.fixture(scope="module")
def star(spark):
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}


@pytest.mark.parametrize("report", ANSWERS)
def test_report_over_a_small_star(star, report):
    tables, want = ANSWERS[report]
    got = [tuple(r) for r in getattr(analytics, report)(*(star[t] for t in tables.split())).collect()]
    order = lambda row: [str(v) for v in row[:4]]
    assert sorted(got, key=order) == sorted(want, key=order)


def test_equal_revenue_ranks_by_sku(spark):
    products = spark.createDataFrame([(i, s, "mug") for i, s in enumerate("DCBA")], "product_id long, sku string, category string")
    sales = spark.createDataFrame([(0, 3.0), (1, 3.0), (2, 4.0), (3, None)], "product_id long, line_amount double")
    got = analytics.top_products_per_category(sales, products, k=3).collect()
    assert [(r["rank"], r.sku, r.net_revenue) for r in sorted(got, key=lambda r: r["rank"])] == [(1, "B", 4.0), (2, "C", 3.0), (3, "D", 3.0)]


def test_dearer_prices_of_a_sku_with_many_members(spark):
    members = [(i, "hot" if i % 3 else f"s{i % 7}", None if i % 50 == 0 else float(i * 37 % 90)) for i in range(300)] + [(300, None, 5.0), (301, None, 6.0)]
    got = analytics.dearer_prices_same_sku(spark.createDataFrame(members, "product_id long, sku string, unit_price double"), block=16).collect()
    want = {(i, None) for i, _, _ in members}
    for i, sku, price in members:
        dearer = {(i, j) for j, other, p in members if sku and sku == other and None not in (price, p) and p > price}
        want = want - {(i, None)} | dearer if dearer else want
    assert len(got) == len(want) and {tuple(r) for r in got} == want
