"""Next-week unit forecasts per store and SKU from the weekly sales series, and how far they miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.analytics import _lines, weekly_store_sku_units
from tillstar.session import stored

# Exponential smoothing weight of the latest week.
SMOOTHING = 0.3


def weekly_units_forecast(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    transactions: DataFrame,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Forecast units for the week after the latest week in the data, per store name and SKU.

    The forecast is an exponentially weighted mean of the weekly unit totals since the
    first week in the data, weeks without sales counting as zero:
    sum(w_k * units_k) / sum(w_k) with w_k = (1 - smoothing) ** k for k weeks back.
    Missing weeks add nothing to the numerator, so the forecast is one aggregate
    over the observed weeks. Every series with a sale has a forecast.
    """
    return forecast_from_weeks(weekly_store_sku_units(sales, stores, products, transactions), smoothing)


def forecast_from_weeks(weekly: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """The forecast from weekly totals: ``store_name``, ``sku``, ``week_start`` and ``units``."""
    last_week = weekly.select(F.max("week_start")).scalar()
    first_week = weekly.select(F.min("week_start")).scalar()
    age = (F.date_diff(F.lit(last_week), F.col("week_start")) / 7).cast("int")
    decay = 1.0 - smoothing
    weeks = F.date_diff(F.lit(last_week), F.lit(first_week)) / 7 + 1
    norm = (1 - F.pow(F.lit(decay), weeks)) / smoothing
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return weekly.withColumn("_age", age).groupBy("store_name", "sku").agg(
        F.date_add(F.lit(last_week), 7).alias("forecast_week"),
        (F.sum(units * F.pow(F.lit(decay), F.col("_age"))) / F.first(norm)).alias("forecast_units"),
        (F.sum(F.when(F.col("_age") < 4, units).otherwise(0.0)) / 4).alias("trailing_4w_mean"),
        F.count(F.lit(1)).cast("long").alias("weeks_with_sales"),
        F.sum(F.when(F.col("_age") == 0, units).otherwise(0.0)).alias("last_week_units"),
    )


def weekly_units_forecast_backtest(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    transactions: DataFrame,
    held_out: int = 4,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Hold out the last ``held_out`` whole weeks and report per store how far the forecast misses them.

    Weeks run from Monday to Sunday; a last week that isn't over yet is left out. Each series
    is forecast from the earlier weeks alone, and the forecast stands for each held-out
    week. A series that is new in them has forecast 0. ``naive_squared_error`` is the
    error of repeating the week before the held-out ones.
    """
    lines = _lines(
        sales.select("store_id", "product_id", "transaction_id", "qty"),
        stores=stores.select("store_id", "store_name"),
        products=products.select("product_id", "sku"),
        transactions=transactions.select("transaction_id", "transaction_date"),
    ).where("store_name IS NOT NULL AND sku IS NOT NULL AND transaction_date IS NOT NULL")
    day = F.to_date("transaction_date")
    weekly = stored(
        lines.groupBy("store_name", "sku", F.trunc(day, "week").alias("week_start")).agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"), F.max(day).alias("last_day")
        ),
        "weekly-units",
    )
    last_day = F.lit(weekly.agg(F.max("last_day")).first()[0]).cast("date")
    after = F.trunc(F.date_add(last_day, 1), "week")
    week = lambda back: F.date_sub(after, 7 * back)
    units = lambda back: F.sum(F.when(F.col("week_start") == week(back), F.col("units")).otherwise(0.0))
    actual = [f"_week_{i}" for i in range(1, held_out + 1)]
    series = weekly.where(F.col("week_start") < after).groupBy("store_name", "sku").agg(
        *(units(i).alias(c) for i, c in enumerate(actual, 1)), units(held_out + 1).alias("_before")
    )
    forecast = forecast_from_weeks(weekly.where(F.col("week_start") < week(held_out)), smoothing)
    series = series.join(forecast.select("store_name", "sku", "forecast_units"), ["store_name", "sku"], "left")
    guess = F.coalesce("forecast_units", F.lit(0.0))
    total = lambda of: F.sum(sum((of(F.col(c)) for c in actual), F.lit(0.0)))
    return series.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("n_series"),
        total(lambda a: a).alias("actual_units"),
        total(lambda a: guess).alias("forecast_units"),
        total(lambda a: F.abs(guess - a)).alias("abs_error"),
        total(lambda a: (guess - a) * (guess - a)).alias("squared_error"),
        total(lambda a: (F.col("_before") - a) * (F.col("_before") - a)).alias("naive_squared_error"),
    )
