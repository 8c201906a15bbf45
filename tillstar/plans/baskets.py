"""Reports that set the lines of a basket against its total, its discount and each other's measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.pairs import count_pairs
from tillstar.plans.analytics import money_sum
from tillstar.session import materialize


def basket_total_reconciliation(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each transaction's recorded total against the sum of its lines.

    ``status`` is the first that applies: ``no_total`` (none recorded),
    ``unreadable_line`` (a line's amount is missing), ``matches`` or ``differs``.
    Discounts take no part.
    """
    lines = sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("line_amount", zero_when_empty=True).alias("lines_amount"),
        F.count_if(F.col("line_amount").isNull()).alias("_unreadable"),
    )
    recorded = transactions.select("transaction_id", F.col("transaction_amount").alias("recorded_amount"))
    # Rounded, because the difference of two doubles is not exact at two decimals.
    difference = F.round(F.col("recorded_amount") - F.col("lines_amount"), 2)
    status = (
        F.when(F.col("recorded_amount").isNull(), "no_total")
        .when(F.col("_unreadable") > 0, "unreadable_line")
        .when(F.col("difference") == 0, "matches")
        .otherwise("differs")
    )
    return (
        lines.join(recorded, "transaction_id")
        .withColumn("difference", difference)
        .select("transaction_id", "recorded_amount", "n_lines", "lines_amount", "difference", status.alias("status"))
    )


def allocate_basket_discounts(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """The part of its transaction's discount that falls on each line.

    Parts are in proportion to the lines' absolute amounts, a missing amount counting
    as 0; lines that are all 0 share equally. Totals per transaction are aggregated
    map-side and joined back, so that a basket with very many lines, such as the one of
    lines without any basket details, is not gathered in one task.
    """
    weight = F.coalesce(F.abs("line_amount"), F.lit(0.0))
    totals = sales.groupBy("transaction_id").agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_lines"))
    baskets = totals.join(transactions.select("transaction_id", F.coalesce("transaction_discount", F.lit(0.0)).alias("_discount")), "transaction_id")
    share = F.when(F.col("_weight") > 0, weight / F.col("_weight")).otherwise(1 / F.col("_lines"))
    return (
        sales.select("sale_id", "transaction_id", "line_amount")
        .join(baskets, "transaction_id")
        .select("sale_id", "transaction_id", (F.col("_discount") * share).alias("line_discount"))
    )


def repair_missing_measures(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, unit price and amount of each line, the one that is missing derived from the other two.

    ``repaired`` names the derived column. Present values never change; a division by
    zero derives nothing.
    """
    lines = sales.select("sale_id", "product_id", "qty", "line_amount").join(products.select("product_id", "unit_price"), "product_id")
    qty, price, amount = F.col("qty"), F.col("unit_price"), F.col("line_amount")
    found = {
        "qty": F.when(qty.isNull() & (price != 0), amount / price),
        "unit_price": F.when(price.isNull() & (qty != 0), amount / qty),
        "line_amount": F.when(amount.isNull(), qty * price),
    }
    repaired = F.coalesce(*(F.when(value.isNotNull(), F.lit(name)) for name, value in found.items()))
    return lines.select("sale_id", *(F.coalesce(F.col(name), value).alias(name) for name, value in found.items()), repaired.alias("repaired"))


def products_bought_together(sales: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each two SKUs sold in the same basket: how many baskets have both, and each of them, and the lift.

    ``lift`` is how much more often they meet than by chance. Refunds and lines without a
    SKU are left out; a SKU counts once per basket. ``sku_a`` is the smaller of the two.
    """
    sold = transactions.where("transaction_type = 'Sale'").select("transaction_id")
    named = products.where("sku IS NOT NULL").select("product_id", "sku")
    lines = sales.select("transaction_id", "product_id").join(named, "product_id").join(sold, "transaction_id")
    baskets = materialize(lines.select("transaction_id", "sku").distinct())
    n = baskets.select(F.count_distinct("transaction_id")).scalar()
    pairs = count_pairs(baskets, "transaction_id", "sku").select(
        F.col("item_a").alias("sku_a"), F.col("item_b").alias("sku_b"), F.col("groups").alias("baskets_together")
    )
    counts = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("sku").alias(f"sku_{side}"), F.col("_n").alias(f"baskets_{side}")), f"sku_{side}")
    lift = F.col("baskets_together") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("sku_a", "sku_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))
