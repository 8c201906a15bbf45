"""Basket reports on small inputs, against answers written out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.baskets import allocate_basket_discounts, basket_total_reconciliation, repair_missing_measures
from tillstar.plans.identity import customer_lifetime_value

SALES = "sale_id long, transaction_id long, line_amount double"


def test_totals_against_lines(spark):
    sales = spark.createDataFrame([(1, 1, 0.1), (2, 1, 0.2), (3, 2, 5.0), (4, 2, None), (5, 3, 1.0), (6, 4, -2.5), (7, 5, None)], SALES)
    transactions = spark.createDataFrame([(1, 0.3), (2, 5.0), (3, None), (4, 2.5), (5, None)], "transaction_id long, transaction_amount double")
    got = {r[0]: tuple(r[1:]) for r in basket_total_reconciliation(sales, transactions).collect()}
    assert got == {
        1: (0.3, 2, 0.3, 0.0, "matches"), 2: (5.0, 2, 5.0, 0.0, "unreadable_line"), 3: (None, 1, 1.0, None, "no_total"),
        4: (2.5, 1, -2.5, 5.0, "differs"), 5: (None, 1, 0.0, None, "no_total"),
    }


def test_discounts_are_shared_by_amount(spark):
    sales = spark.createDataFrame([(1, 1, 30.0), (2, 1, -10.0), (3, 1, None), (4, 2, None), (5, 2, 0.0), (6, 3, 7.0)], SALES)
    transactions = spark.createDataFrame([(1, 8.0), (2, 3.0), (3, None)], "transaction_id long, transaction_discount double")
    got = {r.sale_id: r.line_discount for r in allocate_basket_discounts(sales, transactions).collect()}
    assert got == {1: 6.0, 2: 2.0, 3: 0.0, 4: 1.5, 5: 1.5, 6: 0.0}


def test_one_missing_measure_is_derived(spark):
    rows = [(1, None, 2.0, 6.0), (2, 3.0, None, 6.0), (3, 3.0, 2.0, None), (4, None, 0.0, 6.0), (5, 0.0, None, 6.0), (6, None, None, 6.0), (7, 3.0, 2.0, 7.0), (8, 0.0, 2.0, None)]
    sales = spark.createDataFrame([(i, i, q, a) for i, q, _, a in rows], "sale_id long, product_id long, qty double, line_amount double")
    products = spark.createDataFrame([(i, p) for i, _, p, _ in rows], "product_id long, unit_price double")
    got = {r[0]: tuple(r[1:]) for r in repair_missing_measures(sales, products).collect()}
    assert got == {
        1: (3.0, 2.0, 6.0, "qty"), 2: (3.0, 2.0, 6.0, "unit_price"), 3: (3.0, 2.0, 6.0, "line_amount"), 4: (None, 0.0, 6.0, None),
        5: (0.0, None, 6.0, None), 6: (None, None, 6.0, None), 7: (3.0, 2.0, 7.0, None), 8: (0.0, 2.0, 0.0, "line_amount"),
    }


def test_value_of_persons_with_several_members(spark):
    day = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    sales = spark.createDataFrame([(1, 1, 10.1), (2, 1, -0.2), (3, 2, None), (2, 2, 1.0)], "customer_id long, transaction_id long, line_amount double")
    customers = spark.createDataFrame([(1, "a", None), (2, "a", "5"), (3, None, None)], "customer_id long, customer_email string, customer_phone string")
    transactions = spark.createDataFrame([(1, day[0]), (2, day[1])], "transaction_id long, transaction_date timestamp_ntz")
    got = {r[0]: tuple(r[1:]) for r in customer_lifetime_value(sales, customers, transactions).collect()}
    assert got == {1: (2, *day, 2, 3, 10.9), 3: (1, day[1], day[1], 1, 1, 0.0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_laws_over_whole_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    tables = jobs.published(spark, tables_dir).tables
    lines = tables["sales"].count()
    assert jobs.run_repair_missing_measures(spark, tables_dir).count() == lines
    assert jobs.run_basket_total_reconciliation(spark, tables_dir).agg(F.sum("n_lines")).first()[0] == lines
    parts = jobs.run_allocate_basket_discounts(spark, tables_dir)
    given = tables["transactions"].agg(F.sum("transaction_discount")).first()[0]
    assert parts.count() == lines and parts.agg(F.sum("line_discount")).first()[0] == pytest.approx(given)
    members, counted = jobs.run_customer_lifetime_value(spark, tables_dir).agg(F.sum("n_members"), F.sum("n_lines")).first()
    assert (members, counted) == (tables["customers"].count(), lines)
