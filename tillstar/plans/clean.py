"""Cleaning: drop exact repeats, then normalise, parse and classify every kept line."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_mixed_date
from tillstar.functions.digests import digest
from tillstar.functions.numbers import parse_number
from tillstar.functions.text import strip_edges, title_case
from tillstar.operators.dedupe import first_of_repeats
from tillstar.schema import CLEANED_COLUMNS, DATE_COLUMNS, MEASURE_COLUMNS, POS, RAW_COLUMNS

#: Digest of a line's raw columns, by which repeats are found.
LINE = "_line"


def dedupe_raw_lines(staged: DataFrame) -> DataFrame:
    """First position and copy count of each distinct raw 29-column tuple.

    Repeats are judged on raw text (case and padding count), after null tokens
    are nulls; position and delivery take no part.
    """
    return first_of_repeats(staged.select(POS, *RAW_COLUMNS), RAW_COLUMNS, POS)


def count_raw_repeats(staged: DataFrame) -> DataFrame:
    """First position and copy count of each distinct raw line, without the line: only digests are shuffled."""
    return first_of_repeats(staged.select(POS, digest(staged, RAW_COLUMNS).alias(LINE)), [LINE], POS).drop(LINE)


def clean_values(c: str, col: Column | None = None) -> Column:
    """Cleaning rule of one raw column, applied to a staged value."""
    v = strip_edges(F.col(c) if col is None else col)
    if c == "customer_email":
        return F.lower(v)
    if c in ("customer_first_name", "customer_last_name"):
        return F.coalesce(title_case(v), F.lit("unknown"))
    if c in DATE_COLUMNS:
        return parse_mixed_date(v)
    if c == "transaction_discount":
        return F.coalesce(parse_number(v, trimmed=True), F.lit(0.0))
    if c in MEASURE_COLUMNS:
        return parse_number(v, trimmed=True)
    if c == "customer_loyalty_tier":
        return F.coalesce(v, F.lit("Bronze"))
    return v


@cache
def _cleaned_column(c: str) -> Column:
    """The raw column ``c`` cleaned, under its name. It takes thousands of calls to Spark's JVM, so it is put together once."""
    return clean_values(c).alias(c)


def transaction_type(amount: Column) -> Column:
    """'Refund' for a negative amount, else 'Sale' (zero and missing included)."""
    return F.when(amount < 0, F.lit("Refund")).otherwise(F.lit("Sale"))


def clean_staged_values(lines: DataFrame, pos: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the value rules to staged lines without removing repeats; ``keep`` columns pass through."""
    cleaned = lines.select(pos.alias(POS), *[F.col(k) for k in keep], *map(_cleaned_column, RAW_COLUMNS))
    return cleaned.withColumn("transaction_type", transaction_type(F.col("transaction_amount")))


def clean_extract(staged: DataFrame) -> DataFrame:
    """Kept lines (first of each raw repeat), cleaned: the 30 cleaned columns plus position.

    Text is trimmed, emails lower-cased, names title-cased and defaulted, dates and
    measures parsed (bad values become null, the line stays), discount and tier
    defaulted, and each line classified as a sale or a refund.
    """
    kept = dedupe_raw_lines(staged)
    return clean_staged_values(kept, F.col(f"first_{POS}")).select(*CLEANED_COLUMNS)


def clean_all_lines(staged: DataFrame) -> DataFrame:
    """Every line cleaned as by :func:`clean_extract`, repeats included, with the digest that tells them (``LINE``)."""
    return clean_staged_values(staged.withColumn(LINE, digest(staged, RAW_COLUMNS)), F.col(POS), keep=(LINE,)).select(*CLEANED_COLUMNS, LINE)
