"""Forecast of the orders of each store and day, from the sales before a given day.

A store's forecast is its daily average of the last 52 weeks, times the weight of
the weekday, times the season: how much the same weeks of earlier years stood
above or below the 52 weeks before the same day of those years.  Weekday and
season come from all stores together, since one store's days hold few orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import work_root

YEAR_DAYS = 364  # whole weeks, so that weekdays stay in step
EARLIER_YEARS = 3
SEASON_HALF_DAYS = 10  # a season's average covers three whole weeks
LEAST_DAYS = 28  # a new store's average covers at least this many days


def daily_orders(wh, first_day: dt.date) -> DataFrame:
    """Distinct orders per store name and day, from sales before ``first_day``."""
    times = wh.read("dim_time").where(F.col("transaction_date") < F.lit(first_day)).select("time_id", "transaction_date")
    return (wh.read("fact_sales").select("time_id", "store_id", "order_id").join(times, "time_id")
            .join(wh.read("dim_store"), "store_id").groupBy("store_name", F.col("transaction_date").alias("day"))
            .agg(F.count_distinct("order_id").alias("orders")))


def _weekday_weights(per_day: DataFrame) -> DataFrame:
    """``weekday, weight``: a weekday's orders against those of an average day, in the last 52 weeks."""
    counts = per_day.where(F.col("ahead") >= -YEAR_DAYS).groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("orders").alias("orders"))
    return counts.select("weekday", (7 * F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("weight"))


def _seasons(per_day: DataFrame, days: int) -> DataFrame:
    """``offset, season``: orders around each day of the forecast in earlier years, against the 52 weeks before them."""
    years = per_day.select("orders", "ahead", F.explode(F.sequence(F.lit(1), F.lit(EARLIER_YEARS))).alias("year"))
    moved = years.withColumn("ahead", F.col("ahead") + YEAR_DAYS * F.col("year"))
    # Only years with sales from their first week on can serve as a measure.
    before = moved.where(F.col("ahead").between(-YEAR_DAYS, -1)).groupBy("year").agg(
        (F.sum("orders") / YEAR_DAYS).alias("usual"), F.min("ahead").alias("first")).where(F.col("first") < 7 - YEAR_DAYS)
    around = F.explode(F.sequence(F.col("ahead") - SEASON_HALF_DAYS, F.col("ahead") + SEASON_HALF_DAYS))
    return (moved.select("year", "orders", around.alias("offset")).where(F.col("offset").between(0, days - 1))
            .groupBy("year", "offset").agg((F.sum("orders") / (2 * SEASON_HALF_DAYS + 1)).alias("level"))
            .join(before, "year").groupBy("offset").agg(F.avg(F.col("level") / F.col("usual")).alias("season")))


def store_demand_forecast(wh, first_day: dt.date, days: int = 84) -> DataFrame:
    """``store_name, forecast_date, expected_orders`` for ``days`` days from ``first_day`` on.

    Only sales before ``first_day`` count.  Stores that have any get a row for each
    day; those without sales in the last 52 weeks expect none.  Without earlier years,
    all seasons are alike.
    """
    if not 0 < days <= YEAR_DAYS - SEASON_HALF_DAYS:
        raise ValueError(f"days must be from 1 to {YEAR_DAYS - SEASON_HALF_DAYS}")
    work_root(wh.spark)
    orders = daily_orders(wh, first_day).withColumn("ahead", F.date_diff("day", F.lit(first_day))).checkpoint()
    per_day = orders.groupBy("day", "ahead").agg(F.sum("orders").alias("orders"))
    open_days = F.greatest(F.lit(LEAST_DAYS), F.least(F.lit(YEAR_DAYS), -F.min("ahead")))
    stores = orders.groupBy("store_name").agg(
        (F.coalesce(F.sum(F.when(F.col("ahead") >= -YEAR_DAYS, F.col("orders"))), F.lit(0)) / open_days).alias("usual"))
    return (stores.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"))
            .withColumn("forecast_date", F.date_add(F.lit(first_day), F.col("offset")))
            .withColumn("weekday", F.weekday("forecast_date"))
            .join(_weekday_weights(per_day), "weekday", "left").join(_seasons(per_day, days), "offset", "left")
            .select("store_name", "forecast_date", (F.col("usual") * F.coalesce("weight", F.lit(0.0))
                                                    * F.coalesce("season", F.lit(1.0))).alias("expected_orders")))
