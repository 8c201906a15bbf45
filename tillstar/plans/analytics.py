"""Reports over the published star.

Every function takes the star's tables as DataFrames and returns a lazy
DataFrame. Money is summed exactly as two-decimal amounts and returned as a
double. Dimensions are joined by key; the small ones are broadcast by the
planner from their Parquet size, the large ones shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numbers import exact_sum
from tillstar.operators.intervals import periods_on_day
from tillstar.operators.ordered import with_preceding
from tillstar.operators.quantiles import with_prefix_sum

def money_sum(c: Column | str, zero_when_empty: bool = False) -> Column:
    """Exact sum of two-decimal amounts, as a double; nulls ignored. See ``functions.numbers.exact_sum``."""
    total = exact_sum(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(total, F.lit(0.0)) if zero_when_empty else total


def _is_refund(transactions_type: str = "transaction_type") -> Column:
    return F.col(transactions_type) == F.lit("Refund")


def _lines(sales: DataFrame, stores=None, products=None, customers=None, transactions=None) -> DataFrame:
    """Sales lines joined to the requested dimensions by key."""
    out = sales
    for dim, key in ((stores, "store_id"), (products, "product_id"), (customers, "customer_id"), (transactions, "transaction_id")):
        if dim is not None:
            out = out.join(dim, key, "left")
    return out


def region_category_revenue(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and net revenue per (store_region, category), largest revenue first."""
    lines = _lines(sales.select("store_id", "product_id", "line_amount"), stores=stores.select("store_id", "store_region"),
                   products=products.select("product_id", "category"))
    return (
        lines.groupBy("store_region", "category")
        .agg(F.count(F.lit(1)).alias("n_lines"), money_sum("line_amount").alias("net_revenue"))
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("store_region").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def daily_store_revenue(sales: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Lines, units and net revenue per store name and calendar day."""
    lines = _lines(
        sales.select("store_id", "transaction_id", "qty", "line_amount"),
        stores=stores.select("store_id", "store_name"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    )
    return lines.groupBy("store_name", F.to_date("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("units"),
        money_sum("line_amount").alias("net_revenue"),
    )


def monthly_region_category_rollup(sales: DataFrame, stores: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Net revenue by month, region and category with subtotals (levels 0-3) and a grand total."""
    lines = _lines(
        sales.select("store_id", "product_id", "transaction_id", "line_amount"),
        stores=stores.select("store_id", "store_region"),
        products=products.select("product_id", "category"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).withColumn("sale_month", F.trunc(F.to_date("transaction_date"), "month"))
    rolled = lines.rollup("sale_month", "store_region", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("line_amount").alias("net_revenue"),
    )
    # grouping_id bits: category 1, region 2, month 4; a rollup only drops trailing columns.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "sale_month", "store_region", "category", "n_lines", "net_revenue")


def refund_rate_by_store(sales: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of refund lines and refunded value per store name."""
    lines = _lines(
        sales.select("store_id", "transaction_id", "line_amount"),
        stores=stores.select("store_id", "store_name"),
        transactions=transactions.select("transaction_id", "transaction_type"),
    )
    refund = _is_refund()
    return (
        lines.groupBy("store_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(refund).alias("refund_lines"),
            money_sum(F.when(refund, F.col("line_amount")), zero_when_empty=True).alias("refund_amount"),
        )
        .select("store_name", "n_lines", "refund_lines", (F.col("refund_lines") / F.col("n_lines")).alias("refund_share"), "refund_amount")
    )


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` SKUs with the highest net revenue in each category (price members merged)."""
    lines = _lines(sales.select("product_id", "line_amount"), products=products.select("product_id", "category", "sku"))
    per_sku = (
        lines.where(F.col("sku").isNotNull())
        .groupBy("category", "sku")
        .agg(F.count(F.lit(1)).alias("n_lines"), money_sum("line_amount", zero_when_empty=True).alias("net_revenue"))
    )
    # A rank filter over a window lets Spark keep only the top rows per category before the sort.
    w = Window.partitionBy("category").orderBy(F.col("net_revenue").desc(), F.col("sku").asc())
    return (
        per_sku.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "sku", "n_lines", "net_revenue")
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many transactions have each number of sales lines."""
    per_basket = sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("basket_lines"))
    return per_basket.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("transactions"))


def customer_purchase_summary(sales: DataFrame, customers: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per customer email: first and last purchase, lines, baskets, stores and net spend."""
    lines = _lines(
        sales.select("customer_id", "store_id", "transaction_id", "line_amount"),
        customers=customers.select("customer_id", "customer_email").where(F.col("customer_email").isNotNull()),
        stores=stores.select("store_id", "store_name"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("customer_email").isNotNull())
    return lines.groupBy("customer_email").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.count_distinct("store_name").alias("stores_visited"),
        money_sum("line_amount", zero_when_empty=True).alias("net_spend"),
    )


def cashier_activity(sales: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per store name and cashier: transactions, lines, net revenue and refund lines."""
    lines = _lines(
        sales.select("store_id", "transaction_id", "line_amount"),
        stores=stores.select("store_id", "store_name"),
        transactions=transactions.select("transaction_id", "cashier_name", "transaction_type"),
    )
    return lines.groupBy("store_name", "cashier_name").agg(
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("line_amount", zero_when_empty=True).alias("net_revenue"),
        F.count_if(_is_refund()).alias("refund_lines"),
    )


def payment_mix_by_month(transactions: DataFrame) -> DataFrame:
    """Monthly count and share of transactions per payment method."""
    per_method = (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("sale_month"), "payment_method")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )
    # The grouped table has one row per month and method, so the per-month window is small.
    month_total = F.sum("n_transactions").over(Window.partitionBy("sale_month"))
    return per_method.withColumn("share", F.col("n_transactions") / month_total)


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and gross margin per SKU, costing each line at its member's cost price."""
    lines = _lines(
        sales.select("product_id", "qty", "line_amount"),
        products=products.select("product_id", "sku", "cost_price"),
    ).where(F.col("sku").isNotNull())
    usable = F.col("qty").isNotNull() & F.col("line_amount").isNotNull() & F.col("cost_price").isNotNull()
    amount = F.col("line_amount")
    cost = F.col("qty") * F.col("cost_price")
    out = lines.groupBy("sku").agg(
        F.sum("qty").alias("units"),
        money_sum("line_amount").alias("revenue"),
        exact_sum(F.when(usable, amount - cost), 6).alias("_margin"),
        exact_sum(F.when(usable, amount), 6).alias("_base"),
    )
    margin = F.col("_margin").cast("double")
    share = F.when(F.col("_base") != 0, (F.col("_margin") / F.col("_base")).cast("double"))
    return out.select("sku", "units", "revenue", margin.alias("margin"), share.alias("margin_share"))


def sku_price_history(sales: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """For SKUs sold at two or more unit prices: first and last sighting and lines per price."""
    lines = _lines(
        sales.select("product_id", "transaction_id"),
        products=products.select("product_id", "sku", "unit_price"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull())
    per_price = lines.groupBy("sku", "unit_price").agg(
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    prices = F.count(F.lit(1)).over(Window.partitionBy("sku"))
    return per_price.withColumn("_prices", prices).where(F.col("_prices") >= 2).drop("_prices")


def price_in_force_at_sale(sales: DataFrame, products: DataFrame, transactions: DataFrame, price_list: DataFrame) -> DataFrame:
    """Each dated line's price against the lowest listed price of its SKU in force that day.

    ``price_list`` has ``sku``, ``unit_price``, ``valid_from`` and ``valid_to`` (both days
    included; null: no end), and periods may overlap. The list is searched once per SKU and
    day, not per line. ``overcharge`` is what the line cost more than at the listed price.
    """
    lines = _lines(
        sales.select("sale_id", "product_id", "transaction_id", "qty"),
        products=products.select("product_id", "sku", F.col("unit_price").alias("charged_price")),
        transactions=transactions.select("transaction_id", F.to_date("transaction_date").alias("_day")),
    ).where("sku IS NOT NULL AND _day IS NOT NULL")
    listed = periods_on_day(lines.select("sku", "_day").distinct(), price_list, "sku", "_day", "valid_from", "valid_to")
    lowest = listed.groupBy("sku", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("unit_price").alias("list_price"))
    return lines.join(lowest, ["sku", "_day"], "left").select(
        "sale_id", "sku", "charged_price", F.coalesce("_n", F.lit(0)).cast("long").alias("prices_in_force"), "list_price",
        (F.col("qty") * (F.col("charged_price") - F.col("list_price"))).alias("overcharge"),
    )


def weekly_store_sku_units(sales: DataFrame, stores: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Weekly (Monday-start) units, revenue and lines per store name and SKU."""
    lines = _lines(
        sales.select("store_id", "product_id", "transaction_id", "qty", "line_amount"),
        stores=stores.select("store_id", "store_name"),
        products=products.select("product_id", "sku"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("transaction_date").isNotNull() & F.col("store_name").isNotNull() & F.col("sku").isNotNull())
    return lines.groupBy("store_name", "sku", F.trunc(F.to_date("transaction_date"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("units"),
        money_sum("line_amount").alias("net_revenue"),
    )


def hourly_sales_profile(transactions: DataFrame) -> DataFrame:
    """Transactions and gross amount by weekday (1 = Monday) and hour, for timed transactions."""
    d = F.col("transaction_date")
    midnight = (F.hour(d) == 0) & (F.minute(d) == 0) & (F.second(d) == 0)
    timed = transactions.where(d.isNotNull() & ~midnight)
    return timed.groupBy(
        (F.weekday(F.to_date(d)) + 1).cast("int").alias("weekday"),
        F.hour(d).cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        money_sum(F.abs(F.col("transaction_amount")), zero_when_empty=True).alias("gross_amount"),
    )


def refund_original_sale(sales: DataFrame, customers: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each refund line matched to the latest earlier-or-same-time sale of its SKU to its email.

    An as-of match, never a pairwise join. Within one (email, SKU) and calendar
    day, sales and refunds form one ordered stream (time, sales before refunds at
    the same time, then sale_id) and each refund takes the last sale before it.
    The last sale of earlier days comes from a per-(email, SKU, day) ``max_by``
    table, which is combined map-side and has at most one row per day, so a busy
    (email, SKU) pair is spread over its days instead of sorting in one task.
    """
    lines = _lines(
        sales.select("sale_id", "customer_id", "product_id", "transaction_id"),
        customers=customers.select("customer_id", "customer_email"),
        products=products.select("product_id", "sku"),
        transactions=transactions.select("transaction_id", "transaction_date", "transaction_type"),
    )
    keyed = lines.where(
        F.col("customer_email").isNotNull() & F.col("sku").isNotNull() & F.col("transaction_date").isNotNull()
    ).select(
        "sale_id",
        "customer_email",
        "sku",
        "transaction_date",
        F.to_date("transaction_date").alias("_day"),
        F.when(_is_refund(), 1).otherwise(0).alias("_is_refund"),
    )
    key = ["customer_email", "sku"]
    sale = F.struct(F.col("transaction_date").alias("d"), F.col("sale_id").alias("id"))
    daily = keyed.where(F.col("_is_refund") == 0).groupBy(*key, "_day").agg(F.max_by(sale, sale).alias("_last"))
    # The carry for a refund day is the last sale of any earlier day, so its mark stands before the day's own sales.
    # One row per (email, SKU, day): the window runs over days, not lines.
    refund_days = keyed.where(F.col("_is_refund") == 1).select(*key, "_day").distinct()
    marks = refund_days.select(*key, "_day", F.lit(None).cast(daily.schema["_last"].dataType).alias("_last"), F.lit(0).alias("_m"))
    days = daily.select(*key, "_day", "_last", F.lit(1).alias("_m")).unionByName(marks)
    upto = Window.partitionBy(*key).orderBy("_day", "_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.withColumn("_carry", F.last("_last", ignorenulls=True).over(upto))
        .where(F.col("_m") == 0)
        .select(*key, "_day", "_carry")
    )
    in_day = Window.partitionBy(*key, "_day").orderBy("transaction_date", "_is_refund", "sale_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_day = F.last(F.when(F.col("_is_refund") == 0, sale), ignorenulls=True).over(in_day)
    matched = (
        keyed.withColumn("_prev", same_day)
        .where(F.col("_is_refund") == 1)
        .join(carried, [*key, "_day"], "left")
        .select(F.col("sale_id").alias("refund_sale_id"), "transaction_date", F.coalesce("_prev", "_carry").alias("_prev"))
    )
    refunds = lines.where(_is_refund()).select(F.col("sale_id").alias("refund_sale_id"))
    out = refunds.join(matched, "refund_sale_id", "left")
    return out.select(
        "refund_sale_id",
        F.col("_prev.id").alias("original_sale_id"),
        F.date_diff(F.to_date("transaction_date"), F.to_date(F.col("_prev.d"))).cast("int").alias("days_between"),
    )


def monthly_new_members(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customer, store and product members by the month of their first dated sale."""
    lines = _lines(
        sales.select("customer_id", "store_id", "product_id", "transaction_id"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("transaction_date").isNotNull())
    parts = []
    for name, key in (("customer", "customer_id"), ("store", "store_id"), ("product", "product_id")):
        first = lines.groupBy(key).agg(F.min("transaction_date").alias("_first"))
        parts.append(
            first.groupBy(F.trunc(F.to_date("_first"), "month").alias("first_month"))
            .agg(F.count(F.lit(1)).alias("new_members"))
            .select(F.lit(name).alias("dimension"), "first_month", "new_members")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def low_stock_latest(sales: DataFrame, stores: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Store and SKU pairs whose latest stock reading is at or below the reorder threshold.

    The latest line per pair is a ``max_by`` aggregate, combined map-side, so a
    popular pair never sorts all its lines in one task.
    """
    lines = _lines(
        sales.select("sale_id", "store_id", "product_id", "transaction_id", "stock_on_hand", "reorder_threshold"),
        stores=stores.select("store_id", "store_name"),
        products=products.select("product_id", "sku"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(
        F.col("store_name").isNotNull()
        & F.col("sku").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("stock_on_hand").isNotNull()
    )
    latest = lines.groupBy("store_name", "sku").agg(
        F.max_by(
            F.struct("transaction_date", "stock_on_hand", "reorder_threshold"),
            F.struct("transaction_date", "sale_id"),
        ).alias("_l")
    )
    return latest.where(
        F.col("_l.reorder_threshold").isNotNull() & (F.col("_l.stock_on_hand") <= F.col("_l.reorder_threshold"))
    ).select(
        "store_name",
        "sku",
        F.col("_l.transaction_date").alias("as_of"),
        F.col("_l.stock_on_hand").alias("stock_on_hand"),
        F.col("_l.reorder_threshold").alias("reorder_threshold"),
    )


def customer_tier_changes(customers: DataFrame) -> DataFrame:
    """Emails whose members carry two or more distinct loyalty tiers, with the tiers seen."""
    per_tier = (
        customers.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email", "customer_loyalty_tier")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # One row per (email, tier) before collecting, so each list holds distinct tiers only.
    return (
        per_tier.groupBy("customer_email")
        .agg(F.sort_array(F.collect_list("customer_loyalty_tier")).alias("tiers"), F.sum("_n").alias("n_members"))
        .where(F.size("tiers") >= 2)
    )


def store_manager_changes(sales: DataFrame, stores: DataFrame, transactions: DataFrame) -> DataFrame:
    """For store names seen under two or more managers (null counts): first and last sighting of each."""
    lines = _lines(
        sales.select("store_id", "transaction_id"),
        stores=stores.select("store_id", "store_name", "store_manager"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("store_name").isNotNull())
    per_manager = lines.groupBy("store_name", "store_manager").agg(
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    managers = F.count(F.lit(1)).over(Window.partitionBy("store_name"))
    return per_manager.withColumn("_m", managers).where(F.col("_m") >= 2).drop("_m")


def customer_cohort_retention(sales: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Active customers (emails) per first-purchase month cohort and months since."""
    lines = _lines(
        sales.select("customer_id", "transaction_id"),
        customers=customers.select("customer_id", "customer_email"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where(F.col("customer_email").isNotNull() & F.col("transaction_date").isNotNull())
    active = lines.select("customer_email", F.trunc(F.to_date("transaction_date"), "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_email").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_email")
    since = (F.months_between("month", "cohort_month")).cast("int").alias("months_since")
    counts = joined.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month")


def cross_store_customers(sales: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Emails that bought at two or more store names, with their main store and its share."""
    lines = _lines(
        sales.select("customer_id", "store_id"),
        customers=customers.select("customer_id", "customer_email"),
        stores=stores.select("store_id", "store_name"),
    ).where(F.col("customer_email").isNotNull() & F.col("store_name").isNotNull())
    per_store = lines.groupBy("customer_email", "store_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_store.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.min_by(F.struct("store_name", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("store_name"))).alias("_main"),
        F.sum("n").alias("_lines"),
    )
    return out.where(F.col("n_stores") >= 2).select(
        "customer_email",
        "n_stores",
        F.col("_main.store_name").alias("main_store"),
        (F.col("_main.n") / F.col("_lines")).alias("main_share"),
    )


def reorder_alerts(sales: DataFrame) -> DataFrame:
    """Lines whose stock is between 0 and the reorder threshold, marked 'out' or 'low'."""
    s = F.col("stock_on_hand")
    return sales.where(s.between(F.lit(0), F.col("reorder_threshold")) & F.col("qty").isNotNull()).select(
        "sale_id", F.when(s == 0, F.lit("out")).otherwise(F.lit("low")).alias("stock_state")
    )


def dearer_prices_same_sku(products: DataFrame, block: int = 256) -> DataFrame:
    """For each product member, the members of the same SKU at a higher unit price (or null).

    A SKU's members are dealt into blocks of about ``block``, and each block is searched on
    its own, so a SKU with very many members is spread over tasks.
    """
    priced = products.select("product_id", "sku", "unit_price").where("sku IS NOT NULL AND unit_price IS NOT NULL")
    skus = priced.groupBy("sku").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"), F.max("unit_price").alias("_top"))
    members = priced.join(skus, "sku")
    cheaper = members.where(F.col("unit_price") < F.col("_top")).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    others = members.select(
        "sku", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int").alias("_block"), F.col("product_id").alias("dearer_id"), F.col("unit_price").alias("_dearer")
    )
    pairs = cheaper.join(others, ["sku", "_block"]).where(F.col("_dearer") > F.col("unit_price")).select("product_id", "dearer_id")
    without = products.select("product_id").join(cheaper.select("product_id"), "product_id", "left_anti")
    return pairs.unionByName(without.withColumn("dearer_id", F.lit(None).cast(pairs.schema["dearer_id"].dataType)))


def customers_without_refund(customers: DataFrame, sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customer members never on a line of a refund transaction."""
    refunds = transactions.where(_is_refund()).select("transaction_id")
    refunders = sales.select("customer_id", "transaction_id").join(refunds, "transaction_id", "left_semi")
    return customers.select("customer_id").join(refunders, "customer_id", "left_anti")


def tier_buyers_and_returns(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per loyalty tier with more than one line: distinct buying members and returned lines."""
    lines = _lines(sales.select("customer_id", "line_amount"), customers=customers.select("customer_id", "customer_loyalty_tier"))
    return (
        lines.groupBy("customer_loyalty_tier")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count_if(F.col("line_amount") < 0).alias("returned_lines"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )


def product_stock_movement(sales: DataFrame, chunk: int | None = None) -> DataFrame:
    """Per line: amount rank within its product, previous stock reading and qty over the last three lines.

    The rank needs only the distinct amounts of each product: it is a prefix sum
    of line counts over a (product, amount) count table, computed across
    range partitions, and joined back. The previous reading and the
    rolling sum need the two lines before each line of the product in sale order;
    those come from chunked row windows, so a product with a large share of the
    lines is spread over many tasks.
    """
    amounts = sales.groupBy("product_id", "line_amount").agg(F.count(F.lit(1)).alias("_n"))
    # Lines before each (product, amount) in (product, amount descending, nulls last) order.
    before = with_prefix_sum(amounts, [F.col("product_id"), F.col("line_amount").desc_nulls_last()], "_n", "_before")
    starts = before.groupBy(F.col("product_id").alias("_p")).agg(F.min("_before").alias("_start"))
    ranks = before.join(starts, F.col("product_id") == F.col("_p")).select(
        "product_id",
        F.col("line_amount").alias("_amount"),
        (F.col("_before") - F.col("_start") + 1).cast("long").alias("amount_rank"),
    )
    lines = sales.select("sale_id", "product_id", "line_amount", "stock_on_hand", "qty")
    kwargs = {} if chunk is None else {"chunk": chunk}
    moved = with_preceding(lines, "product_id", "sale_id", ["stock_on_hand", "qty"], 2, **kwargs)
    qtys = F.concat(F.array(F.col("qty")), F.transform("_before", lambda b: b["qty"]))
    moved = moved.select(
        "sale_id",
        "product_id",
        "line_amount",
        F.get(F.col("_before"), 0)["stock_on_hand"].alias("previous_stock"),
        F.aggregate(
            qtys,
            F.lit(None).cast("double"),
            lambda acc, q: F.when(q.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + q),
        ).alias("recent_qty"),
    )
    joined = moved.join(
        ranks,
        (moved["product_id"] == ranks["product_id"]) & moved["line_amount"].eqNullSafe(ranks["_amount"]),
        "left",
    )
    return joined.select("sale_id", "amount_rank", "previous_stock", "recent_qty")


def largest_lines_second_page(sales: DataFrame, page: int = 2, page_size: int = 10) -> DataFrame:
    """One page of the largest lines by amount (nulls last, ties by sale_id)."""
    ordered = sales.select("sale_id", "line_amount").orderBy(F.col("line_amount").desc_nulls_last(), F.col("sale_id").asc())
    return ordered.limit(page * page_size).offset((page - 1) * page_size)


def store_customer_set_ops(sales: DataFrame) -> DataFrame:
    """Customers of store 1 or 2 with a returned line, less bulk buyers (qty > 45) at store 3."""
    at_1_or_2 = sales.where(F.col("store_id").isin(1, 2)).select("customer_id")
    returned = sales.where(F.col("line_amount") < 0).select("customer_id")
    bulk_at_3 = sales.where((F.col("store_id") == 3) & (F.col("qty") > 45)).select("customer_id")
    return at_1_or_2.intersect(returned).subtract(bulk_at_3)


def transaction_scalar_functions(transactions: DataFrame) -> DataFrame:
    """Per transaction: a three-letter payment code, the sale year and the gross amount."""
    return transactions.select(
        "transaction_id",
        F.upper(F.substring("payment_method", 1, 3)).alias("method_code"),
        F.year("transaction_date").cast("long").alias("sale_year"),
        F.abs("transaction_amount").alias("gross_amount"),
    )


def busy_stores_above_average(sales: DataFrame) -> DataFrame:
    """Store keys with more lines than the average store key."""
    counts = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_lines"))
    average = counts.select(F.avg("n_lines")).scalar()
    return counts.where(F.col("n_lines") > average)


def table_preview(table: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a published table by its key; the filter reaches the scan."""
    return table.where(F.col(key).between(1, n)).orderBy(key)


def result_as_text(table: DataFrame) -> DataFrame:
    """Every value as display text; nulls stay null, doubles print in shortest round-trip form."""
    return table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
