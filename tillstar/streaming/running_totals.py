"""After each delivery: running line count and net revenue per store.

A micro-batch only adds its own distinct lines to a table, each with the earliest
delivery that carries it; it reads no earlier state. The totals are derived from that
table when they are read. So they don't depend on how the lines are spread over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.numbers import exact_parts, joined_parts, parse_number
from tillstar.functions.nulls import null_tokens_to_null
from tillstar.functions.text import strip_edges
from tillstar.schema import RAW_COLUMNS
from tillstar.streaming.sources import run_to_end, stream_parquet
from tillstar.streaming.state import commit_batch, read_table, write_batch

#: Place of a delivery: those missing from the log come last.
PLACE = T.StructType().add("missing", T.BooleanType()).add("arrived_at", T.TimestampNTZType()).add("file_id", T.LongType())
LINES = T.StructType().add("line", T.BinaryType()).add("store_name", T.StringType()).add("amount", T.DoubleType()).add("place", PLACE)


def delivery_place() -> Column:
    """Place of a line's delivery in arrival order, after a left join with the delivery log."""
    at = F.col("arrived_at").cast("timestamp_ntz")
    return F.struct(at.isNull().alias("missing"), at.alias("arrived_at"), F.col("file_id").cast("long").alias("file_id"))


def running_totals_batch(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's distinct raw lines, known by a digest of all their columns."""
    staged = lines.select("file_id", *[null_tokens_to_null(F.col(c)).alias(c) for c in RAW_COLUMNS])
    placed = staged.join(deliveries.select("file_id", "arrived_at"), "file_id", "left")
    firsts = placed.select(
        F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)).alias("line"),
        strip_edges(F.col("store_name")).alias("store_name"),
        parse_number(F.col("line_amount")).cast("double").alias("amount"),
        delivery_place().alias("place"),
    ).groupBy("line", "store_name", "amount").agg(F.min("place").alias("place"))
    write_batch(firsts, root, "lines", batch_id)
    commit_batch(spark, root, batch_id)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per store up to each delivery in which it has a line not seen before."""
    firsts = read_table(spark, root, "lines", LINES).groupBy("line", "store_name", "amount").agg(F.min("place").alias("place"))
    exact, large = exact_parts(F.col("amount"))
    added = firsts.groupBy("place", "store_name").agg(F.count(F.lit(1)).alias("n"), exact.alias("exact"), large.alias("large"))
    # One row per store and delivery.
    upto = Window.partitionBy("store_name").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    revenue = joined_parts(F.sum("exact").over(upto), F.sum("large").over(upto))
    return added.select(
        "place.file_id", "store_name", F.sum("n").over(upto).alias("total_lines"), F.coalesce(revenue, F.lit(0.0)).alias("total_revenue")
    )


def stream_running_store_totals(spark: SparkSession, lines_path: str, deliveries: DataFrame, root: str) -> DataFrame:
    """Run the stream over extract lines under ``lines_path`` to the end; return the running totals."""
    stream = stream_parquet(spark, lines_path).select("file_id", *RAW_COLUMNS)
    writer = stream.writeStream.foreachBatch(lambda df, bid: running_totals_batch(spark, df, deliveries, root, bid))
    run_to_end(writer, f"{root.rstrip('/')}/_checkpoint")
    return running_totals(spark, root)
