"""Publishing the star as Parquet tables and reading it back as SQL views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import FACT_TABLE, STAR_TABLES
from tillstar.session import CODEC, side_by_side

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, if_exists: str = "replace") -> int:
    """Write one table; ``if_exists`` is replace, append or fail. Returns rows written.

    Write errors propagate to the caller.
    """
    mode = WRITE_MODES[if_exists]
    seen = Observation(f"rows_{abs(hash(path))}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", CODEC).parquet(path)
    return int(seen.get["rows"])


def publish_tables(
    tables: dict[str, DataFrame], warehouse: str, if_exists: str = "replace", on_written: Callable[[str, int], None] | None = None
) -> dict[str, int]:
    """Write the star's tables under ``warehouse``, dimensions first, side by side, and the fact after them.

    Returns the rows written per table. ``on_written`` is called with each table's name
    and rows, in order, as soon as it and those before it are written.
    """
    dimensions = [t for t in STAR_TABLES if t in tables and t != FACT_TABLE]
    fact = [t for t in (FACT_TABLE,) if t in tables]
    written = {}
    for group in (dimensions, fact, [t for t in tables if t not in STAR_TABLES]):
        rows = side_by_side(lambda name: write_table(tables[name], f"{warehouse.rstrip('/')}/{name}", if_exists), group)
        for name, n in zip(group, rows):
            written[name] = n
            if on_written:
                on_written(name, n)
    return written


def read_star(spark: SparkSession, warehouse: str, register: bool = True) -> dict[str, DataFrame]:
    """Read the published tables; optionally register each as a temp view by its name."""
    frames = {name: spark.read.parquet(f"{warehouse.rstrip('/')}/{name}") for name in STAR_TABLES}
    if register:
        for name, frame in frames.items():
            frame.createOrReplaceTempView(name)
    return frames


# The two large tables of the star and the key most reports join them on.
CO_LOCATED = {"sales": "transaction_id", "transactions": "transaction_id"}


def publish_catalog_tables(
    tables: dict[str, DataFrame], database: str | None = None, if_exists: str = "replace", buckets: int | None = None
) -> None:
    """Save the star's tables as catalog tables, dimensions first and the fact last.

    With ``buckets``, sales and transactions are bucketed and sorted by
    ``transaction_id`` into the same number of buckets, so joining them reads
    matching buckets side by side without a shuffle.
    """
    order = [t for t in STAR_TABLES if t in tables]
    for name in order:
        full = f"{database}.{name}" if database else name
        writer = tables[name].write.mode(WRITE_MODES[if_exists])
        if buckets and name in CO_LOCATED:
            writer = writer.bucketBy(buckets, CO_LOCATED[name]).sortBy(CO_LOCATED[name])
        writer.saveAsTable(full)
