"""The star schema: four dimensions of distinct attribute tuples around a sales fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.digests import digest
from tillstar.operators.dimension import Dimension, attach_key, build_dimension
from tillstar.operators.keys import with_dense_key
from tillstar.plans.clean import LINE
from tillstar.schema import (
    CUSTOMER_ATTRS,
    FACT_COLUMNS,
    FACT_KEY,
    POS,
    PRODUCT_ATTRS,
    SALE_MEASURES,
    STORE_ATTRS,
    TRANSACTION_ATTRS,
)
from tillstar.session import side_by_side, stored

ROW = "_row"


@dataclass
class Star:
    """The five published tables, plus the cleaned lines they came from and the keys of those that were kept."""

    customers: Dimension
    stores: Dimension
    products: Dimension
    transactions: Dimension
    sales: DataFrame
    rows: DataFrame
    keys: DataFrame
    line_count: int

    @property
    def lines(self) -> DataFrame:
        """The kept lines with their ``sale_id``."""
        return self.keys.join(self.rows, ROW).drop(ROW)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers.frame,
            "stores": self.stores.frame,
            "products": self.products.frame,
            "transactions": self.transactions.frame,
            "sales": self.sales,
        }


def key_lines(cleaned: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(all cleaned lines with a row number, the keys of those that are kept, how many these are).

    The lines are written once, as they come; every dimension and the fact read this copy.
    With a ``LINE`` digest only the first of each repeat is kept. Kept lines have ``sale_id``
    = 1..N in position order. Finding and numbering them moves row numbers, never whole lines.
    """
    rows = stored(cleaned.withColumn(ROW, F.monotonically_increasing_id() + 1), "cleaned")
    kept = rows.select(POS, ROW)
    if LINE in cleaned.columns:
        # Two numbers, because the least of a struct would sort all lines by their digests, twice.
        place = F.coalesce(POS, F.lit(-(1 << 63)))  # lines without a position come first
        kept = rows.groupBy(LINE).agg(F.min(place).alias(POS), F.min_by(ROW, place).alias(ROW)).drop(LINE)
    keys, n = with_dense_key(kept, POS, FACT_KEY)
    return rows.drop(LINE), keys.select(FACT_KEY, ROW), n


def customer_dimension(lines: DataFrame, total_lines: int = 0) -> Dimension:
    return build_dimension(lines, CUSTOMER_ATTRS, "customer_id", POS, total_lines)


def store_dimension(lines: DataFrame, total_lines: int = 0) -> Dimension:
    return build_dimension(lines, STORE_ATTRS, "store_id", POS, total_lines)


def product_dimension(lines: DataFrame, total_lines: int = 0) -> Dimension:
    return build_dimension(lines, PRODUCT_ATTRS, "product_id", POS, total_lines)


def transaction_dimension(lines: DataFrame, total_lines: int = 0) -> Dimension:
    return build_dimension(lines, TRANSACTION_ATTRS, "transaction_id", POS, total_lines)


def _member(dim: Dimension) -> str:
    return f"_{dim.key}_member"


def with_member_digests(lines: DataFrame, dims: list[Dimension], keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns of lines, with a digest of their attributes for each dimension."""
    return lines.select(*keep, *(digest(lines, d.attrs).alias(_member(d)) for d in dims))


def by_digest(dim: Dimension) -> Dimension:
    """The dimension with a digest of each member in place of its attributes."""
    known = dim.member_lines.select(dim.key, digest(dim.member_lines, dim.attrs).alias(_member(dim)), "_lines")
    return Dimension(known.drop("_lines"), dim.key, [_member(dim)], dim.rows, known, dim.total_lines)


def attach_member_keys(lines: DataFrame, dims: list[Dimension], row_key: str) -> DataFrame:
    """Replace each digest of :func:`with_member_digests` by the member's key; broadcastable lookups run first.

    Shuffles thus move a few numbers per line, not the attributes.
    """
    for dim in sorted(dims, key=lambda d: d.rows):
        lines = attach_key(lines, by_digest(dim), row_key)
    return lines


def sales_fact(rows: DataFrame, keys: DataFrame, dims: list[Dimension]) -> DataFrame:
    """One row per kept line with the key of each matching member and four measures.

    Each dimension is the distinct projection of these lines, so every lookup matches exactly once.
    Dimensions that are broadcast are looked up where the lines are. Each larger one is looked
    up by row number and digest alone, so that no digest is shuffled for another's lookup.
    """
    large = [d for d in dims if not by_digest(d).fits_broadcast(rows.sparkSession)]
    small = [d for d in dims if by_digest(d).fits_broadcast(rows.sparkSession)]
    fact = attach_member_keys(with_member_digests(rows, small, [ROW, *SALE_MEASURES]), small, ROW).join(keys, ROW)
    for dim in large:
        fact = fact.join(attach_member_keys(with_member_digests(rows, [dim], [ROW]), [dim], ROW), ROW)
    return fact.select(*FACT_COLUMNS)


def build_star(cleaned: DataFrame) -> Star:
    """Build the four dimensions and the fact from cleaned lines, with or without repeats (see :func:`key_lines`)."""
    rows, keys, n = key_lines(cleaned)
    builders = [transaction_dimension, customer_dimension, store_dimension, product_dimension]
    transactions, customers, stores, products = side_by_side(lambda build: build(rows, n), builders)
    sales = sales_fact(rows, keys, [transactions, customers, stores, products])
    return Star(customers, stores, products, transactions, sales, rows, keys, n)


def star_lines(star: Star) -> DataFrame:
    """Cleaned lines without the key, as cleaning produced them."""
    return star.lines.drop(FACT_KEY)
