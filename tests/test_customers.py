"""Reports on customers and their baskets over small stars. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tillstar.operators.edits import one_edit_apart
from tillstar.operators.ordered import rolling_totals
from tillstar.operators.pairs import count_pairs
from tillstar.plans.analytics import price_in_force_at_sale
from tillstar.plans.baskets import products_bought_together
from tillstar.plans.clean import clean_extract
from tillstar.plans.customers import count_customers, customer_rolling_spend, customers_any_period, monthly_customers
from tillstar.plans.identity import customer_master_records, misspelt_customer_names
from tillstar.plans.star import build_star
from tillstar.schema import CUSTOMER_ATTRS, RAW_COLUMNS


def test_pairs_equal_a_plain_count_for_any_block_size(spark):
    rng = random.Random(1)
    groups = {g: rng.sample([f"é{i}" if i % 3 else f"A{i}" for i in range(60)], rng.choice([1, 2, 5, 40])) for g in range(30)}
    want = {}
    for items in groups.values():
        for pair in itertools.combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "basket long, sku string")
    for block in (3, 256):
        got = count_pairs(members, "basket", "sku", block).collect()
        assert {(r.item_a, r.item_b): r.groups for r in got} == want and len(got) == len(want)


def test_a_basket_of_five_thousand_skus(spark):
    members = spark.range(5000).select(F.lit(1).alias("basket"), F.concat(F.lit("s"), "id").alias("sku"))
    found = count_pairs(members, "basket", "sku").agg(F.count(F.lit(1)), F.sum("groups"), F.count_if(F.col("item_a") < F.col("item_b"))).first()
    assert tuple(found) == (5000 * 4999 // 2,) * 3


def test_lift_leaves_refunds_and_unnamed_lines_out(spark):
    sales = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 4), (3, 1), (3, 2), (4, 2)], "transaction_id long, product_id long")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "product_id long, sku string")
    transactions = spark.createDataFrame([(1, "Sale"), (2, "Sale"), (3, "Refund"), (4, "Sale")], "transaction_id long, transaction_type string")
    assert list(map(tuple, products_bought_together(sales, products, transactions).collect())) == [("a", "b", 1, 2, 2, 0.75)]


def test_overcharge_against_the_lowest_price_in_force(spark):
    at = lambda day: dt.datetime(2024, 1, day, 12)
    sales = spark.createDataFrame([(1, 1, 1, 2.0), (2, 1, 2, 1.0), (3, 2, 1, -1.0), (4, 3, 1, 1.0), (5, 4, 1, 1.0), (6, 1, 3, 1.0), (7, 5, 1, None)], "sale_id long, product_id long, transaction_id long, qty double")
    products = spark.createDataFrame([(1, "a", 9.0), (2, "a", 12.0), (3, "b", 5.0), (4, None, 5.0), (5, "a", None)], "product_id long, sku string, unit_price double")
    transactions = spark.createDataFrame([(1, at(5)), (2, at(20)), (3, None)], "transaction_id long, transaction_date timestamp_ntz")
    prices = [("a", 8.0, dt.date(2024, 1, 1), dt.date(2024, 1, 19)), ("a", 9.0, dt.date(2024, 1, 5), None)]
    listed = spark.createDataFrame(prices, "sku string, unit_price double, valid_from date, valid_to date")
    got = {r[0]: tuple(r[1:]) for r in price_in_force_at_sale(sales, products, transactions, listed).collect()}
    assert got == {1: ("a", 9.0, 2, 8.0, 2.0), 2: ("a", 9.0, 1, 9.0, 0.0), 3: ("a", 12.0, 2, 8.0, -4.0), 4: ("b", 5.0, 0, None, None), 7: ("a", None, 2, 8.0, None)}


def test_rolling_totals_equal_a_plain_window_for_a_busy_key(spark):
    rng = random.Random(3)
    rows = {(k, rng.randrange(-50, 3000)): rng.randrange(9) for k in ["busy"] * 900 + ["a", "b"] * 10}
    df = spark.createDataFrame([(*at, v) for at, v in rows.items()], "key string, at long, v long")
    got = {(r.key, r.at): r.v for r in rolling_totals(df, "key", "at", ["v"], 100).collect()}
    assert got == {(k, t): sum(v for (j, s), v in rows.items() if j == k and t - 100 < s <= t) for k, t in rows}


def test_spend_over_28_days_with_ties_and_edges(spark):
    moments = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 29, 10), dt.datetime(2024, 1, 29, 9, 59), None]
    transactions = spark.createDataFrame(list(enumerate(moments)), "transaction_id long, transaction_date timestamp_ntz")
    customers = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, " "), (4, None)], "customer_id long, customer_email string")
    rows = [(1, 1, 0, 0.1), (2, 2, 0, 0.2), (3, 1, 1, None), (4, 1, 2, -5.0), (5, 1, 3, 9.0), (6, 3, 0, 9.0), (7, 4, 0, 9.0), (8, 1, 2, 1e40)]
    sales = spark.createDataFrame(rows, "sale_id long, customer_id long, transaction_id long, line_amount double")
    spend = lambda s: {r.sale_id: (r.lines_28d, r.spend_28d) for r in customer_rolling_spend(s, customers, transactions).collect()}
    assert spend(sales.where("sale_id < 8")) == {1: (2, 0.3), 2: (2, 0.3), 4: (3, -4.7), 3: (2, -5.0)}
    assert spend(sales)[3] == (3, 1e40) and spend(sales)[1] == (2, 0.3)


def test_customers_of_any_months_and_regions(spark):
    rng = random.Random(4)
    bought = {(i, rng.randrange(40), rng.randrange(3), rng.randrange(5)) for i in range(300)}
    sales = spark.createDataFrame(list(bought), "sale_id long, customer_id long, store_id long, transaction_id long")
    customers = spark.createDataFrame([(i, f"c{i // 2}@x") for i in range(40)], "customer_id long, customer_email string")
    regions = ["north", None, "south"]
    stores = spark.createDataFrame(list(enumerate(regions)), "store_id long, store_region string")
    months = [dt.datetime(2024, 1 + 2 * i, 3) for i in range(5)]
    transactions = spark.createDataFrame(list(enumerate(months)), "transaction_id long, transaction_date timestamp_ntz")
    bitmaps = monthly_customers(sales, customers, stores, transactions).persist()
    first = [m.date().replace(day=1) for m in months]
    emails = lambda ms, rs: len({c // 2 for _, c, s, t in bought if t in ms and s in rs})
    for ms, rs in (([0, 3], [0]), ([1, 2, 4], [0, 2]), ([2], [2])):
        assert count_customers(bitmaps, [first[m] for m in ms], [regions[r] for r in rs]).first().customers == emails(ms, rs)
    assert count_customers(bitmaps).first().customers == 20 and count_customers(bitmaps, []).first().customers == 0
    want = {}
    for f, t in itertools.combinations_with_replacement(range(5), 2):
        want[True, None, first[f], first[t]] = emails(range(f, t + 1), range(3))
        want.update({(False, regions[r], first[f], first[t]): n for r in range(3) if (n := emails(range(f, t + 1), [r]))})
    assert {tuple(r)[:4]: r.customers for r in customers_any_period(bitmaps).select("all_regions", "store_region", "from_month", "to_month", "customers").collect()} == want
    bitmaps.unpersist()


def test_one_edit_apart_equals_brute_force(spark):
    rng = random.Random(5)
    texts = {"".join(rng.choices("abé", k=rng.randrange(6))) for _ in range(250)}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    got = one_edit_apart(spark.createDataFrame([(t,) for t in texts], "name string"), "name").collect()
    want = {(a, b) for a, b in itertools.combinations(sorted(texts), 2) if near(a, b) or near(b, a)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_misspelt_names_and_their_persons(spark):
    members = [(1, "Mary", "Jones", "m@x"), (2, "Marry", "Jones", "m@x"), (3, "Mary", "Jones", "o@x"), (4, "Mary", "Bones", None), (5, "unknown", "Jones", None), (6, "unknowm", "Jones", None), (7, "Mary", " ", None)]
    customers = spark.createDataFrame([(*m, None) for m in members], "customer_id long, customer_first_name string, customer_last_name string, customer_email string, customer_phone string")
    assert sorted(map(tuple, misspelt_customer_names(customers).collect())) == [("marry jones", "mary jones", 1, 2, True), ("mary bones", "mary jones", 1, 2, False)]


def test_master_record_tells_delivered_values_from_defaults(spark):
    email = {"customer_email": "a@x"}
    rows = [
        {**email, "transaction_date": "2024-01-01", "customer_loyalty_tier": "Gold", "customer_first_name": "ann", "customer_city": "Rome"},
        {**email, "transaction_date": "2024-02-01", "customer_loyalty_tier": "Bronze", "customer_phone": "1", "customer_city": " "},
        {**email, "transaction_date": "2024-03-01", "customer_phone": "2", "customer_last_name": "UNKNOWN"},
        {**email, "customer_loyalty_tier": "Silver", "customer_first_name": "Zoe", "customer_province": "P"},
        {"transaction_date": "2024-03-01"},
        {"customer_email": "b@x", "transaction_date": "2024-01-01", "customer_loyalty_tier": "Gold"},
        {"customer_email": "b@x", "transaction_date": "2024-02-01"},
    ]
    staged = spark.createDataFrame([(i, *(r.get(c) for c in RAW_COLUMNS)) for i, r in enumerate(rows)], ", ".join(["src_pos long", *(f"{c} string" for c in RAW_COLUMNS)]))
    star = build_star(clean_extract(staged))
    got = customer_master_records(star.lines, staged, star.sales, star.customers.frame).orderBy("person_id").collect()
    assert [tuple(r[c] for c in ["n_members", *CUSTOMER_ATTRS]) for r in got] == [
        (4, "Ann", "Unknown", "a@x", "2", "Rome", "P", "Bronze", None),
        (1, "unknown", "unknown", None, None, None, None, "Bronze", None),
        (2, "unknown", "unknown", "b@x", None, None, None, "Gold", None),
    ]
