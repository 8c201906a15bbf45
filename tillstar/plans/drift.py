"""Compare each delivery's measures with all earlier deliveries, from small summaries instead of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numbers import parse_number
from tillstar.schema import MEASURE_COLUMNS

# Size of a quantile sketch. Its shares are off by about 0.002, also after any number of merges.
SKETCH_SIZE = 1600
# Quantiles that stand for a distribution when two are compared: shares are off by 1/GRID at most.
GRID = 200


def delivery_summaries(staged: DataFrame) -> DataFrame:
    """(file_id, column_name, n, missing, sketch) of each delivery's raw measures.

    ``n`` counts the values that read as numbers, ``missing`` the lines without one. The
    sketches merge, so later deliveries are compared without reading these lines again.
    """
    measure = lambda c: F.struct(F.lit(c).alias("column_name"), parse_number(F.col(c)).alias("value"))
    values = staged.select("file_id", F.explode(F.array(*(measure(c) for c in MEASURE_COLUMNS))).alias("_m")).select("file_id", "_m.*")
    return values.groupBy("file_id", "column_name").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def _greatest_difference(one: Column, other: Column) -> Column:
    """Greatest difference between the shares of two sketches' values at or below the same number.

    The quantiles of both are walked in order. Each adds 1/GRID to its side's share, and
    the sides are compared wherever the next value is a greater one.
    """
    grid = F.array(*(F.lit(i / GRID) for i in range(1, GRID + 1)))
    steps = lambda sketch, step: F.transform(F.kll_sketch_get_quantile_double(sketch, grid), lambda v: F.struct(v.alias("value"), F.lit(step).alias("step")))
    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))

    def walk(s: Column, x: Column) -> Column:
        most = F.when(x["value"] > s["value"], F.greatest(s["most"], F.abs(s["ahead"]))).otherwise(s["most"])
        return F.struct(x["value"].alias("value"), (s["ahead"] + x["step"]).alias("ahead"), most.alias("most"))

    return F.aggregate(F.sort_array(F.concat(steps(one, 1), steps(other, -1))), start, walk, lambda s: s["most"] / GRID)


def delivery_drift_report(summaries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Median of each delivery's measures, and how far their distribution is from that of all earlier deliveries.

    ``drift`` is the greatest difference between the two shares of values at or below the
    same number: 0 for equal distributions, 1 for separate ones. Deliveries come in order
    of arrival; those missing from the log come last. Later deliveries never change a row.
    """
    placed = summaries.join(deliveries.select("file_id", "arrived_at"), "file_id", "left")
    # One small row per delivery and measure, whatever the number of lines.
    earlier = Window.partitionBy("column_name").orderBy(F.col("arrived_at").asc_nulls_last(), "file_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("n") > 0, F.col("sketch"))
    rows = placed.withColumns({
        "earlier_n": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "_before": F.kll_merge_agg_double(filled).over(earlier)
    })
    comparable = rows.where("n > 0 AND earlier_n > 0")
    drifts = comparable.select("file_id", "column_name", _greatest_difference(F.col("sketch"), F.col("_before")).alias("drift"))
    medians = rows.where("n > 0").select("file_id", "column_name", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"))
    out = rows.select("file_id", "column_name", "n", "missing", "earlier_n")
    return out.join(medians, ["file_id", "column_name"], "left").join(drifts, ["file_id", "column_name"], "left")
