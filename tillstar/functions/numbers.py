"""Plain decimal numbers: the one numeric form the load accepts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import strip_edges

# Optional sign, digits with optional point and fraction (or a point and digits),
# optional exponent. Rejects '1,200', 'R12', '1d', '0x1p3', 'inf' and 'NaN', all of
# which a bare cast would accept or misread.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_plain_number(c: Column) -> Column:
    """True when the value, trimmed, is a plain decimal number; null for null."""
    return strip_edges(c).rlike(PLAIN_NUMBER)


def parse_number(c: Column, trimmed: bool = False) -> Column:
    """Double for a plain decimal number (after trimming, unless already ``trimmed``), else null."""
    s = c if trimmed else strip_edges(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def exact_parts(c: Column, digits: int = 2) -> tuple[Column, Column]:
    """Sums of the amounts that fit a decimal of 28 digits, and of the larger ones, as floating point."""
    exact = c.try_cast(f"decimal(28,{digits})")
    return F.sum(exact), F.sum(F.when(exact.isNull(), c))


def joined_parts(exact: Column, large: Column) -> Column:
    return F.coalesce(exact.cast("double") + large, exact.cast("double"), large)


def exact_sum(c: Column, digits: int = 2) -> Column:
    """Sum of amounts rounded to ``digits`` decimals, as a double that doesn't depend on their order.

    Amounts of over 28 digits, such as a barcode typed into the wrong field many times
    over, are added in floating point. No amount is left out or stops the query.
    """
    return joined_parts(*exact_parts(c, digits))
