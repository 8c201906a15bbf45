"""Reports and requests on small inputs, against answers written out by hand. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillstar.functions.numbers import exact_sum
from tillstar.plans.analytics import refund_original_sale, region_category_revenue

D = dt.datetime


def test_refund_before_at_and_after_a_sale_of_its_day(spark):
    lines = [  # sale_id, email, sku, type, date
        (1, "a", "K", "Sale", D(2024, 1, 1, 12)), (2, "a", "K", "Sale", D(2024, 1, 5, 15)),
        (3, "a", "K", "Refund", D(2024, 1, 5, 9)), (4, "a", "K", "Refund", D(2024, 1, 5, 15)), (5, "a", "K", "Refund", D(2024, 1, 5, 18)), (6, "a", "K", "Refund", D(2024, 1, 9)),
        (7, "b", "K", "Sale", D(2024, 1, 5, 15)), (8, "b", "K", "Refund", D(2024, 1, 5, 9)), (9, None, "K", "Refund", D(2024, 1, 5)), (10, "b", None, "Refund", D(2024, 1, 6)),
    ]
    sales = spark.createDataFrame([(i, i, i, i) for i, *_ in lines], "sale_id long, customer_id long, product_id long, transaction_id long")
    customers = spark.createDataFrame([(i, e) for i, e, *_ in lines], "customer_id long, customer_email string")
    products = spark.createDataFrame([(i, s) for i, _, s, *_ in lines], "product_id long, sku string")
    transactions = spark.createDataFrame([(i, t, d) for i, _, _, t, d in lines], "transaction_id long, transaction_type string, transaction_date timestamp_ntz")
    got = {r[0]: (r[1], r[2]) for r in refund_original_sale(sales, customers, products, transactions).collect()}
    assert got == {3: (1, 4), 4: (2, 0), 5: (2, 0), 6: (2, 4), 8: (None, None), 9: (None, None), 10: (None, None)}


def test_huge_amounts_count_and_stop_nothing(spark):
    sales = spark.createDataFrame([(1, 1, 1.1), (1, 1, 2.2), (2, 1, 1e17), (2, 1, 1.0), (3, 1, 1e300), (3, 1, None), (4, 1, None)], "store_id long, product_id long, line_amount double")
    stores = spark.createDataFrame([(i, f"r{i}") for i in range(1, 5)], "store_id long, store_region string")
    products = spark.createDataFrame([(1, "c")], "product_id long, category string")
    got = {r.store_region: r.net_revenue for r in region_category_revenue(sales, stores, products).collect()}
    assert got == {"r1": 3.3, "r2": 1e17 + 1, "r3": 1e300, "r4": None}
    assert spark.range(10).select(exact_sum(F.lit(0.1))).first()[0] == 1.0


@pytest.mark.parametrize("files", [1, 3])
def test_delivery_reports_do_not_depend_on_files(spark, small_dir, scratch, files):
    from tabular import rows
    from tillstar import jobs
    from tillstar.streaming.new_customers import stream_new_customers_per_file
    from tillstar.streaming.running_totals import stream_running_store_totals

    spark.read.parquet(f"{small_dir}/pos_extract.parquet").repartition(files, "line_no").write.parquet(f"{scratch}/lines")
    log = spark.read.parquet(f"{small_dir}/extract_files.parquet")
    for stream, whole in ((stream_running_store_totals, jobs.run_stream_running_store_totals), (stream_new_customers_per_file, jobs.run_stream_new_customers_per_file)):
        got, want = stream(spark, f"{scratch}/lines", log, f"{scratch}/{stream.__name__}").toPandas(), whole(spark, small_dir).toPandas()
        assert rows(got, list(want.columns)) == rows(want, list(want.columns))
