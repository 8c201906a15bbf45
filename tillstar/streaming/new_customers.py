"""For each delivery in arrival order: customer emails seen for the first time.

A micro-batch only adds its own emails, each with the earliest delivery that has it; the
report is derived from them when it is read, whatever files the lines came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.nulls import null_tokens_to_null
from tillstar.functions.text import strip_edges
from tillstar.operators.quantiles import with_prefix_sum
from tillstar.streaming.running_totals import PLACE, delivery_place
from tillstar.streaming.sources import run_to_end, stream_parquet
from tillstar.streaming.state import commit_batch, read_table, write_batch

EMAILS = T.StructType().add("customer_email", T.StringType()).add("place", PLACE)


def clean_email(c):
    return F.lower(strip_edges(null_tokens_to_null(c)))


def new_emails_batch(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's emails; a null one stands for each delivery, so that none is missing from the report."""
    emails = lines.select("file_id", clean_email(F.col("customer_email")).alias("customer_email")).distinct()
    placed = emails.join(deliveries.select("file_id", "arrived_at"), "file_id", "left").withColumn("place", delivery_place())
    firsts = placed.where("customer_email IS NOT NULL").groupBy("customer_email").agg(F.min("place").alias("place"))
    files = placed.select(F.lit(None).cast("string").alias("customer_email"), "place").distinct()
    write_batch(firsts.unionByName(files), root, "emails", batch_id)
    commit_batch(spark, root, batch_id)


def new_emails_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """New and total emails after each delivery."""
    rows = read_table(spark, root, "emails", EMAILS)
    firsts = rows.where("customer_email IS NOT NULL").groupBy("customer_email").agg(F.min("place").alias("place"))
    marks = firsts.select("place", F.lit(1).alias("n")).unionAll(rows.where("customer_email IS NULL").select("place", F.lit(0)))
    per_file = marks.groupBy("place").agg(F.sum("n").alias("new_emails"))
    before = with_prefix_sum(per_file, ["place"], "new_emails", "before")
    return before.select("place.file_id", "new_emails", (F.col("before") + F.col("new_emails")).cast("long").alias("seen_emails"))


def stream_new_customers_per_file(spark: SparkSession, lines_path: str, deliveries: DataFrame, root: str) -> DataFrame:
    """Run the stream over extract lines under ``lines_path`` to the end; return the per-delivery report."""
    stream = stream_parquet(spark, lines_path).select("file_id", "customer_email")
    writer = stream.writeStream.foreachBatch(lambda df, bid: new_emails_batch(spark, df, deliveries, root, bid))
    run_to_end(writer, f"{root.rstrip('/')}/_checkpoint")
    return new_emails_per_delivery(spark, root)
