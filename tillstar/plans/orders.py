"""Order proposals from low stock and recent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.analytics import _lines


def supplier_order_proposals(
    low_stock: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame, transactions: DataFrame, days: int = 28
) -> DataFrame:
    """What to order for each store and SKU that is low on stock, and from whom.

    ``low_stock`` has ``store_name``, ``sku``, ``as_of``, ``stock_on_hand`` and
    ``reorder_threshold``, one row per pair. An order covers what was sold in the ``days``
    up to ``as_of`` and fills the stock up to the threshold. Supplier and cost price are
    the latest known ones of the pair. Lines are summed by day before they are joined, so
    a busy pair sends one row per day.
    """
    lines = _lines(
        sales.select("sale_id", "store_id", "product_id", "transaction_id", "qty"),
        stores=stores.select("store_id", "store_name"),
        products=products.select("product_id", "sku", "supplier", "cost_price"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where("store_name IS NOT NULL AND sku IS NOT NULL AND transaction_date IS NOT NULL")
    when = F.struct("transaction_date", "sale_id")
    latest = lambda value, known: F.max(F.when(known, F.struct(when.alias("at"), F.col(value).alias("value"))))
    pair = ["store_name", "sku"]
    daily = lines.groupBy(*pair, F.to_date("transaction_date").alias("day")).agg(
        F.sum("qty").alias("units"),
        latest("supplier", F.col("supplier").rlike(r"\S")).alias("supplier"),
        latest("cost_price", F.col("cost_price").isNotNull()).alias("cost_price"),
    )
    last = F.to_date("as_of")
    recent = F.col("day").between(F.date_sub(last, days - 1), last)
    needs = low_stock.join(daily, pair, "left").groupBy(*pair, "stock_on_hand", "reorder_threshold").agg(
        F.max("supplier")["value"].alias("supplier"),
        F.greatest(F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0.0)), F.lit(0.0)).alias("units_28d"),
        F.max("cost_price")["value"].alias("cost_price"),
    )
    order = F.ceil(F.col("reorder_threshold") + F.col("units_28d") - F.col("stock_on_hand"))
    return needs.withColumn("order_units", order).select(
        *pair, "supplier", "units_28d", "order_units", "cost_price", (F.col("order_units") * F.col("cost_price")).alias("order_value")
    )
