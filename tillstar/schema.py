"""Column lists and output schemas of the retail sales star.

The raw extract is a flat file of point-of-sale lines with 29 text columns.
Cleaning types them; the star splits them into four dimensions, each a set of
distinct attribute tuples, and one fact table of sales lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Position of a line in the extract; every key depends on it.
POS = "src_pos"

# The 29 text columns of a delivered extract, in their usual header order.
RAW_COLUMNS = [
    "transaction_date",
    "payment_method",
    "cashier_name",
    "transaction_amount",
    "transaction_discount",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_city",
    "customer_province",
    "customer_loyalty_tier",
    "customer_since",
    "store_name",
    "store_city",
    "store_province",
    "store_region",
    "store_manager",
    "sku",
    "product_name",
    "category",
    "sub_category",
    "unit_price",
    "cost_price",
    "supplier",
    "qty",
    "line_amount",
    "stock_on_hand",
    "reorder_threshold",
]

# Columns parsed as dates and as numbers by cleaning.
DATE_COLUMNS = ["transaction_date", "customer_since"]
MEASURE_COLUMNS = [
    "transaction_amount",
    "transaction_discount",
    "unit_price",
    "cost_price",
    "qty",
    "line_amount",
    "stock_on_hand",
    "reorder_threshold",
]

# Attribute tuples that make up each dimension member, in published order.
CUSTOMER_ATTRS = [
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_city",
    "customer_province",
    "customer_loyalty_tier",
    "customer_since",
]
STORE_ATTRS = ["store_name", "store_city", "store_province", "store_region", "store_manager"]
PRODUCT_ATTRS = [
    "sku",
    "product_name",
    "category",
    "sub_category",
    "unit_price",
    "cost_price",
    "supplier",
]
TRANSACTION_ATTRS = [
    "transaction_date",
    "payment_method",
    "cashier_name",
    "transaction_amount",
    "transaction_discount",
    "transaction_type",
]
SALE_MEASURES = ["qty", "line_amount", "stock_on_hand", "reorder_threshold"]

# (published table name, key column, attribute columns) for the four dimensions.
DIMENSIONS = [
    ("customers", "customer_id", CUSTOMER_ATTRS),
    ("stores", "store_id", STORE_ATTRS),
    ("products", "product_id", PRODUCT_ATTRS),
    ("transactions", "transaction_id", TRANSACTION_ATTRS),
]
FACT_TABLE = "sales"
FACT_KEY = "sale_id"
STAR_TABLES = [name for name, _, _ in DIMENSIONS] + [FACT_TABLE]


def cleaned_type(column: str) -> T.DataType:
    """Spark type of a column after cleaning."""
    if column in DATE_COLUMNS:
        return T.TimestampNTZType()
    if column in MEASURE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


CLEANED_COLUMNS = [POS] + RAW_COLUMNS + ["transaction_type"]

CLEANED_SCHEMA = T.StructType(
    [T.StructField(POS, T.LongType(), False)]
    + [T.StructField(c, cleaned_type(c), True) for c in RAW_COLUMNS]
    + [T.StructField("transaction_type", T.StringType(), True)]
)


def dimension_schema(key: str, attrs: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.LongType(), False)]
        + [T.StructField(a, cleaned_type(a), True) for a in attrs]
    )


# Fact foreign keys in published order: transaction, customer, store, product.
FACT_FOREIGN_KEYS = ["transaction_id", "customer_id", "store_id", "product_id"]
FACT_COLUMNS = [FACT_KEY] + FACT_FOREIGN_KEYS + SALE_MEASURES
