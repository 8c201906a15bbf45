"""What deliveries do to each other: corrections that replace earlier files, restated months, and date orders."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import TIME_SUFFIX, layout_shape, parse_mixed_date
from tillstar.functions.digests import digest
from tillstar.functions.numbers import exact_parts, joined_parts
from tillstar.functions.text import strip_edges
from tillstar.plans.clean import LINE, clean_values
from tillstar.plans.refresh import full_refresh
from tillstar.schema import POS, RAW_COLUMNS
from tillstar.session import materialize
from tillstar.sources.deliveries import validate_headers
from tillstar.sources.extract import stage_lines
from tillstar.streaming.state import current_version, publish_version

# Layouts made of two numbers and a year, which can be read with the day or the month first.
DAY_FIRST = ["d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d/M/yy"]
MONTH_FIRST = ["M/d/yyyy", "M-d-yyyy", "M.d.yyyy", "M/d/yy"]


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """(file_name, current_file_id, previous_file_id, replaced) per name with an accepted delivery.

    The accepted delivery that arrived last is current (ties: the greatest id); it replaces
    all earlier ones, the last of which is the previous. Rejected ones take no part.
    """
    accepted = validate_headers(deliveries).where("accepted").select("file_id", "file_name").join(deliveries.select("file_id", "arrived_at"), "file_id")
    newest = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    ranked = accepted.select(
        "file_name", F.col("file_id").alias("current_file_id"), F.lead("file_id").over(newest).alias("previous_file_id"),
        (F.count(F.lit(1)).over(Window.partitionBy("file_name")) - 1).alias("replaced"), F.row_number().over(newest).alias("_rank"),
    )
    return ranked.where("_rank = 1").drop("_rank")


def corrections_report(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file name: lines of its current delivery, and distinct contents added to and removed from the previous one."""
    role = lambda file_id, now: F.struct(F.col(file_id).alias("file_id"), F.lit(now).alias("_now"))
    roles = current.select("file_name", F.explode(F.array(role("current_file_id", True), role("previous_file_id", False))).alias("_r"))
    roles = roles.select("file_name", "_r.*").where("file_id IS NOT NULL")
    staged = stage_lines(lines, keep=("file_id",))
    contents = staged.select("file_id", digest(staged, RAW_COLUMNS).alias(LINE)).join(roles, "file_id").groupBy("file_name", LINE).agg(
        F.count_if("_now").alias("_new"), F.count_if(~F.col("_now")).alias("_old")
    )
    only = lambda one, other: F.count_if((F.col(one) > 0) & (F.col(other) == 0))
    changes = contents.groupBy("file_name").agg(
        F.sum("_new").alias("n_lines"), only("_new", "_old").alias("lines_added"), only("_old", "_new").alias("lines_removed")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lines", "lines_added", "lines_removed")]
    return current.join(changes, "file_name", "left").select("file_name", "current_file_id", "replaced", *counts)


def corrected_warehouse(deliveries: DataFrame, lines: DataFrame, root: str) -> str:
    """Publish the star of the current deliveries' lines under ``root``; return its folder.

    Each star is written beside the earlier ones, with the ids of the deliveries that
    support it, and readers move to it once it is complete. If the current deliveries are
    those of the published star, nothing is written: applying them again changes nothing.
    """
    spark = lines.sparkSession
    support = current_deliveries(deliveries).select(F.col("current_file_id").alias("file_id"))
    published = current_version(spark, root)
    if published is not None:
        before = spark.read.parquet(f"{published}/deliveries")
        if support.exceptAll(before).isEmpty() and before.exceptAll(support).isEmpty():
            return published
    target = f"{root.rstrip('/')}/stars/{uuid.uuid4().hex[:12]}"
    full_refresh(lines.join(support, "file_id", "left_semi"), f"{target}/staging", f"{target}/star")
    support.write.parquet(f"{target}/deliveries")
    publish_version(spark, root, target)
    return target


def apply_corrected_deliveries(deliveries: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Republish the star under ``root`` from the current deliveries alone; return the report of corrections."""
    corrected_warehouse(deliveries, lines, root)
    return corrections_report(current_deliveries(deliveries), lines)


def month_close_restatement(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines and net revenue of each sales month as known at the end of each month of delivery.

    A line became known when the first delivery with its contents arrived, so delivering
    it again changes nothing. Lines that no logged delivery contains, and undated ones, are
    left out. There is a row for each month of delivery that brought new lines.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    # Repeats are found by a digest of the line, beside the two values that are needed of it.
    needed = staged.select(
        "file_id", digest(staged, RAW_COLUMNS).alias(LINE), month(clean_values("transaction_date")).alias("sale_month"), clean_values("line_amount").alias("_amount")
    )
    arrived = needed.join(deliveries.select("file_id", "arrived_at"), "file_id")
    known = arrived.groupBy(LINE, "sale_month", "_amount").agg(F.min("arrived_at").alias("_known"))
    lines = known.select("sale_month", month(F.col("_known")).alias("known_month"), "_amount")
    exact, large = exact_parts(F.col("_amount"))
    months = lines.where("sale_month IS NOT NULL").groupBy("sale_month", "known_month").agg(
        F.count(F.lit(1)).alias("new_lines"), exact.alias("_exact"), large.alias("_large")
    )
    # A row per pair of months, however many lines there are.
    so_far = Window.partitionBy("sale_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    total = joined_parts(F.sum("_exact").over(so_far), F.sum("_large").over(so_far))
    return months.select(
        "sale_month", "known_month", "new_lines", F.sum("new_lines").over(so_far).alias("n_lines"), F.coalesce(total, F.lit(0.0)).alias("net_revenue")
    )


def read_both_ways(staged: DataFrame) -> DataFrame:
    """Each line's transaction date with the day first, with the month first, and in any other layout."""
    text = strip_edges(F.col("transaction_date"))
    two_way = text.rlike("|".join(layout_shape(f + TIME_SUFFIX) for f in DAY_FIRST))
    read = lambda applies, formats: F.when(applies, parse_mixed_date(text, formats))
    return staged.select(
        POS, "file_id", read(two_way, DAY_FIRST).alias("_day_first"), read(two_way, MONTH_FIRST).alias("_month_first"), read(~two_way, None).alias("_other")
    )


def date_order_evidence(dates: DataFrame) -> DataFrame:
    """Per delivery: dates that are real in one order only, the order most of them have, and whether they disagree.

    ``dates`` comes from :func:`read_both_ways`. Without evidence, or with equally much for
    both orders, the day comes first.
    """
    only = lambda one, other: F.count_if(F.col(one).isNotNull() & F.col(other).isNull())
    found = dates.groupBy("file_id").agg(
        only("_day_first", "_month_first").alias("day_first_lines"), only("_month_first", "_day_first").alias("month_first_lines")
    )
    return found.withColumns({
        "date_order": F.when(F.col("month_first_lines") > F.col("day_first_lines"), "month_first").otherwise("day_first"),
        "conflict": F.least("day_first_lines", "month_first_lines") > 0,
    })


def _in_order(first: str, second: str) -> Column:
    return F.coalesce(first, second, "_other")


def delivery_date_order(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every line with its delivery's date order and its date read in that order, the evidence per delivery)."""
    dates = materialize(read_both_ways(staged))
    evidence = materialize(date_order_evidence(dates))
    month_first = F.col("date_order") == "month_first"
    date = F.when(month_first, _in_order("_month_first", "_day_first")).otherwise(_in_order("_day_first", "_month_first"))
    lines = dates.join(evidence.select("file_id", "date_order"), "file_id")
    return lines.select(POS, "file_id", "date_order", date.alias("transaction_date")), evidence
