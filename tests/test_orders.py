"""Order proposals and the forecast's backtest on small inputs, against answers written out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from tillstar.plans.analytics import low_stock_latest
from tillstar.plans.forecast import weekly_units_forecast_backtest
from tillstar.plans.orders import supplier_order_proposals

STORES = [(1, "North")], "store_id long, store_name string"


def star(spark, lines, products):
    """Sales, stores, products and transactions from lines of (product, day or None, qty, stock, threshold)."""
    sales = spark.createDataFrame(
        [(i, 1, p, i, q, stock, least) for i, (p, _, q, stock, least) in enumerate(lines)],
        "sale_id long, store_id long, product_id long, transaction_id long, qty double, stock_on_hand double, reorder_threshold double",
    )
    transactions = spark.createDataFrame([(i, day) for i, (_, day, *_) in enumerate(lines)], "transaction_id long, transaction_date timestamp_ntz")
    return sales, spark.createDataFrame(*STORES), spark.createDataFrame(products, "product_id long, sku string, supplier string, cost_price double"), transactions


def test_orders_cover_four_weeks(spark):
    day = lambda d, h=9: dt.datetime(2024, 3, 1, h) + dt.timedelta(days=d - 1)
    products = [(1, "A", "Old Mill", 2.0), (2, "A", " ", None), (3, "B", None, None), (4, "C", "New Mill", 1.0), (5, "D", "New Mill", 3.0)]
    lines = [
        (1, day(1), 100.0, 50.0, 5.0),  # 28 days before the last reading: too old to count
        (1, day(2), 2.5, 50.0, 5.0), (2, day(29, 8), 4.0, 3.0, 5.0), (1, day(29, 20), None, None, 5.0), (1, None, 9.0, 1.0, 5.0),
        (3, day(5), -3.0, 0.0, 2.0),
        (4, day(5), 1.0, 9.0, 2.0),
        (5, day(4), 7.0, 2.0, 2.0), (5, day(6), 1.0, None, None),  # sold after the last reading
    ]
    sales, stores, products, transactions = star(spark, lines, products)
    low = low_stock_latest(sales, stores, products, transactions)
    got = {r.sku: tuple(r)[2:] for r in supplier_order_proposals(low, sales, stores, products, transactions).collect()}
    assert got == {"A": ("Old Mill", 6.5, 9, 2.0, 18.0), "B": (None, 0.0, 2, None, None), "D": ("New Mill", 7.0, 7, 3.0, 21.0)}


def test_backtest_holds_out_whole_weeks(spark):
    monday = dt.datetime(2024, 1, 1)
    at = lambda week, weekday=0: monday + dt.timedelta(days=7 * week + weekday)
    line = lambda p, when, q: (p, when, q, None, None)
    # Weeks 2 to 5 are held out; week 6 isn't over.
    lines = [line(1, at(0), 4.0), line(1, at(1, 6), 8.0), line(1, at(2), 6.0), line(1, at(5, 6), 2.0), line(2, at(4), 3.0), line(1, at(6, 2), 50.0), line(3, at(6), 1.0)]
    products = [(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)]
    forecast = (8 + 4 * 0.5) / 1.5
    actual = [6.0, 0.0, 0.0, 2.0]
    got = weekly_units_forecast_backtest(*star(spark, lines, products), smoothing=0.5).collect()
    assert [tuple(r) for r in got] == [(
        "North", 2, 11.0, pytest.approx(4 * forecast), pytest.approx(sum(abs(forecast - a) for a in actual) + 3),
        pytest.approx(sum((forecast - a) ** 2 for a in actual) + 9), sum((8 - a) ** 2 for a in actual) + 9,
    )]
    changed = [(p, when, q * 5 if at(2) <= when < at(6) else q, *rest) for p, when, q, *rest in lines]
    again = weekly_units_forecast_backtest(*star(spark, changed, products), smoothing=0.5).collect()
    assert again[0].forecast_units == got[0].forecast_units and again[0].actual_units == 55.0
    assert weekly_units_forecast_backtest(*star(spark, [line(1, None, 1.0)], products)).count() == 0
