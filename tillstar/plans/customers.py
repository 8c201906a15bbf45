"""Customers over time: spend in the weeks before each purchase, and distinct customers of any period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import joined_parts
from tillstar.operators.keys import with_dense_key
from tillstar.operators.ordered import rolling_totals

DAY_SECONDS = 86_400


def _customer_lines(sales: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Dated sales lines of customers with an email."""
    known = customers.where("trim(customer_email) != ''").select("customer_id", "customer_email")
    dated = transactions.where("transaction_date IS NOT NULL").select("transaction_id", "transaction_date")
    return sales.join(known, "customer_id").join(dated, "transaction_id")


def customer_rolling_spend(sales: DataFrame, customers: DataFrame, transactions: DataFrame, days: int = 28) -> DataFrame:
    """Per line: the lines and spend of its customer (by email) less than ``days`` days before it, and at its time.

    Lines are first added up per customer and second; the rolling totals run over these.
    """
    at = F.col("transaction_date")
    second = F.unix_date(F.to_date(at)).cast("long") * DAY_SECONDS + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    lines = _customer_lines(sales.select("sale_id", "customer_id", "transaction_id", "line_amount"), customers, transactions).withColumn("_second", second)
    exact = F.col("line_amount").try_cast("decimal(28,2)")
    # Amounts too large for exact sums are added apart, and count only while there are any.
    large = F.when(exact.isNull(), F.col("line_amount"))
    moments = lines.groupBy("customer_email", "_second").agg(
        F.count(F.lit(1)).alias("lines_28d"), F.coalesce(F.sum(exact), F.lit(0)).cast("decimal(38,2)").alias("_exact"),
        F.coalesce(F.sum(large), F.lit(0.0)).alias("_large"), F.count(large).alias("_n_large"),
    )
    sums = rolling_totals(moments, "customer_email", "_second", ["lines_28d", "_exact", "_large", "_n_large"], days * DAY_SECONDS)
    spend = joined_parts(F.col("_exact"), F.when(F.col("_n_large") > 0, F.col("_large")))
    sums = sums.select("customer_email", "_second", "lines_28d", spend.alias("spend_28d"))
    return lines.join(sums, ["customer_email", "_second"]).select("sale_id", "customer_email", "transaction_date", "lines_28d", "spend_28d")


def monthly_customers(sales: DataFrame, customers: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """(store_region, month, bucket, customers): which emails bought in each region and month, as bitmaps.

    Emails are numbered, and each bitmap holds 32,768 of them. Bitmaps of any months and
    regions merge exactly, so distinct customers are counted without reading lines again.
    """
    lines = _customer_lines(sales.select("customer_id", "store_id", "transaction_id"), customers, transactions)
    month = F.trunc(F.to_date("transaction_date"), "month")
    seen = lines.join(stores.select("store_id", "store_region"), "store_id").select("store_region", month.alias("month"), "customer_email").distinct()
    numbers, _ = with_dense_key(seen.select("customer_email").distinct(), "customer_email", "_number")
    return seen.join(numbers, "customer_email").groupBy("store_region", "month", F.bitmap_bucket_number("_number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("customers")
    )


def count_customers(bitmaps: DataFrame, months: Iterable | None = None, regions: Iterable | None = None) -> DataFrame:
    """One row with the number of distinct customers in the given months and regions, all if none are given."""
    if months is not None:
        bitmaps = bitmaps.where(F.col("month").isin(list(months)))
    if regions is not None:
        bitmaps = bitmaps.where(F.col("store_region").isin(list(regions)))
    merged = bitmaps.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return merged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customers"))


def customers_any_period(bitmaps: DataFrame) -> DataFrame:
    """Distinct customers of every period of months, per region and for the whole chain.

    ``bitmaps`` comes from :func:`monthly_customers`. They are shuffled once, by region and
    bucket; merging them for all periods then needs no further exchange of bitmaps.
    """
    chain = bitmaps.groupBy("month", "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    parts = bitmaps.withColumn("all_regions", F.lit(False)).unionByName(
        chain.select(F.lit(None).cast("string").alias("store_region"), "month", "bucket", "customers", F.lit(True).alias("all_regions"))
    )
    months = bitmaps.select("month").distinct()
    # Each month with the first and last months of the periods around it: bounded by the length of the history, not by the sales.
    around = months.agg(F.collect_list("month").alias("all")).select(F.explode("all").alias("month"), "all").select(
        "month", F.filter("all", lambda m: m <= F.col("month")).alias("starts"), F.filter("all", lambda m: m >= F.col("month")).alias("ends")
    )
    within = parts.repartition("all_regions", "store_region", "bucket").join(F.broadcast(around), "month")
    within = within.withColumn("from_month", F.explode("starts")).withColumn("to_month", F.explode("ends"))
    keys = ["all_regions", "store_region", "from_month", "to_month"]
    merged = within.groupBy(*keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return merged.groupBy(*keys).agg(F.sum("n").alias("customers"))
