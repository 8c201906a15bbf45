"""Validation of a published star against the cleaned lines it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.digests import digest, digest_of_nulls
from tillstar.operators.keys import with_dense_key
from tillstar.plans.star import ROW, Star
from tillstar.schema import DIMENSIONS, FACT_KEY, POS, SALE_MEASURES

CHECKS = ["keys_dense", "fact_keys_resolve", "row_counts", "roundtrip", "members_unique"]
#: Digest of all values of a cleaned line.
WHOLE = "_whole"


def key_failures(table: DataFrame, key: str) -> int:
    """Keys that are null, repeated or outside 1..N."""
    n, distinct, nulls = table.agg(
        F.count(F.lit(1)), F.count_distinct(key), F.count_if(F.col(key).isNull())
    ).first()
    repeated = (n - nulls) - distinct
    outside = table.where((F.col(key) < 1) | (F.col(key) > F.lit(n))).count()
    return int(repeated + nulls + outside)


def dangling_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> int:
    """Fact foreign keys that are null or not found in their dimension."""
    total = 0
    for name, key, _ in DIMENSIONS:
        used = sales.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
        total += used.join(dims[name].select(key), key, "left_anti").agg(F.sum("_lines")).first()[0] or 0
    return int(total)


def _whole(parts: DataFrame) -> Column:
    return digest(parts, [*SALE_MEASURES, *(f"_{key}" for _, key, _ in DIMENSIONS)]).alias(WHOLE)


def line_digests(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of cleaned lines, with a digest of all 30 values."""
    parts = lines.select(*keep, *SALE_MEASURES, *(digest(lines, attrs).alias(f"_{key}") for _, key, attrs in DIMENSIONS))
    return parts.select(*keep, _whole(parts))


def kept_digests(star: Star) -> DataFrame:
    """Position and digest of each line kept in ``star``. Only these are shuffled, not whole lines."""
    return line_digests(star.rows, [POS, ROW]).join(star.keys.select(ROW), ROW).drop(ROW)


def roundtrip_failures(sales: DataFrame, dims: dict[str, DataFrame], ranked: DataFrame) -> int:
    """Rows where the star joined back, in sale_id order, differs from the cleaned lines in position order.

    ``ranked`` has the place (``_k``), position and digest of each cleaned line. Members
    are joined as digests too; a missing one reads as nulls.
    """
    parts = sales
    for name, key, attrs in DIMENSIONS:
        parts = parts.join(dims[name].select(key, digest(dims[name], attrs).alias(f"_{key}")), key, "left")
        parts = parts.withColumn(f"_{key}", F.coalesce(f"_{key}", digest_of_nulls(attrs))).drop(key)
    rebuilt = parts.select(F.col(FACT_KEY).alias("_k"), _whole(parts).alias("_rebuilt"))
    joined = ranked.join(rebuilt, "_k", "full_outer")
    return int(joined.where(F.col(POS).isNull() | ~F.col(WHOLE).eqNullSafe(F.col("_rebuilt"))).count())


def member_repeats(dims: dict[str, DataFrame]) -> int:
    """Dimension rows whose attribute tuple occurs more than once in the dimension."""
    total = 0
    for name, _, attrs in DIMENSIONS:
        n, d = dims[name].agg(F.count(F.lit(1)), F.count_distinct(digest(dims[name], attrs))).first()
        total += int(n - d)
    return total


def star_roundtrip_check(spark: SparkSession, tables: dict[str, DataFrame], cleaned: DataFrame) -> DataFrame:
    """One row per check with its failure count and whether it passed.

    ``cleaned`` has the cleaned lines, or their :func:`kept_digests`.
    """
    sales = tables["sales"]
    dims = {name: tables[name] for name, _, _ in DIMENSIONS}
    digests = cleaned if WHOLE in cleaned.columns else line_digests(cleaned, [POS])
    ranked, lines = with_dense_key(digests, POS, "_k")
    results = {
        "keys_dense": sum(key_failures(tables[name], key) for name, key, _ in DIMENSIONS) + key_failures(sales, FACT_KEY),
        "fact_keys_resolve": dangling_keys(sales, dims),
        "row_counts": abs(sales.count() - lines),
        "roundtrip": roundtrip_failures(sales, dims, ranked),
        "members_unique": member_repeats(dims),
    }
    rows = [(name, int(results[name]), results[name] == 0) for name in CHECKS]
    return spark.createDataFrame(rows, "check_name string, failures long, passed boolean")
