"""Quarterly revenue per store, kept by adding what each load changes.

``revenue_changes`` gets the changes of a load before its sales reach the fact,
so that a load that stops is neither lost nor counted twice: a rerun finds the
loads recorded and leaves them.  ``quarterly_revenue`` adds the changes up, and
equals the fact's own sums after every load.  Neither reads more of the fact than
the months that a load touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_SUM, SALE_KEY

QUARTER = ("store_name", "year", "quarter")


def _quarters(sales: DataFrame, wh) -> DataFrame:
    """Sales rows (``sale_month``, ``store_id``) with the name of their store and the quarter of their order."""
    month = F.col("sale_month") % 100
    return sales.withColumns({
        "year": F.floor(F.col("sale_month") / 100).cast("int"), "quarter": F.ceil(month / 3).cast("int"),
    }).join(wh.read("dim_store"), "store_id")


def _sum(amount: str | Column) -> Column:
    return F.sum(amount).cast(MONEY_SUM)


def record_changes(wh, loadable: DataFrame, months: DataFrame) -> None:
    """Record what the loads of one step change, before the step reaches the fact.

    ``loadable`` has the step's priced lines.  ``months`` names the months of its
    orders.  A sale's amount before a load is that of its last load before in the
    step, else the stored one.
    """
    sales = loadable.groupBy("load_id", *SALE_KEY).agg(
        F.min_by("total_sale", "ingest_seq").alias("amount"), F.min_by("store_id", "ingest_seq").alias("new_store"))
    touched = [r[0] for r in months.select("sale_month").distinct().collect()]
    stored = wh.fact_stored(touched).select(*SALE_KEY, F.col("total_sale").alias("stored"), "store_id")
    in_order = Window.partitionBy(*SALE_KEY).orderBy("load_id")
    known = sales.join(stored, SALE_KEY, "left").select(
        "load_id", "order_id", "amount", F.coalesce("store_id", F.first("new_store").over(in_order)).alias("store_id"),
        F.coalesce(F.lag("amount").over(in_order), "stored").alias("before"))
    changed = _quarters(known.where("before IS NULL OR before <> amount").join(
        months.withColumnRenamed("time_id", "order_id"), "order_id"), wh)
    rows = changed.groupBy("load_id", *QUARTER).agg(
        F.count_if(F.col("before").isNull()).alias("new_sales"),
        F.count_if(F.col("before").isNotNull()).alias("corrected_sales"),
        _sum(F.col("amount") - F.coalesce("before", F.lit(0))).alias("revenue_change"))
    marks = loadable.select("load_id").distinct()
    recorded = wh.read("revenue_changes").where("store_name IS NULL").select("load_id")
    wh.append("revenue_changes", rows.unionByName(marks, allowMissingColumns=True)
              .join(recorded, "load_id", "left_anti").coalesce(1))


def revenue_changes(wh) -> DataFrame:
    """What each load changed: new and corrected sales, and the revenue that they add."""
    return wh.read("revenue_changes").where("store_name IS NOT NULL")


def refresh_totals(wh) -> None:
    """Write ``quarterly_revenue`` anew from the recorded changes, a few rows for each load."""
    wh.replace("quarterly_revenue", _totals(revenue_changes(wh)).where("sales > 0").coalesce(1))


def _totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*QUARTER).agg(F.sum("new_sales").alias("sales"), _sum("revenue_change").alias("revenue"))


def book_difference(wh, load_id: int) -> None:
    """After a correction of the fact, book under ``load_id`` what the recorded changes lack or have too much.

    Does nothing for a warehouse that keeps no revenue changes, or has them right.
    """
    if wh.read("revenue_changes").isEmpty():
        return
    actual = _quarters(wh.fact_stored(), wh).groupBy(*QUARTER).agg(
        F.count(F.lit(1)).alias("actual_sales"), _sum("total_sale").alias("actual"))
    zero = F.lit(0)
    more = actual.join(_totals(revenue_changes(wh)), [*QUARTER], "full_outer").select(
        F.lit(load_id).alias("load_id"), *QUARTER,
        (F.coalesce("actual_sales", zero) - F.coalesce("sales", zero)).alias("new_sales"),
        F.lit(0).cast("long").alias("corrected_sales"),
        (F.coalesce("actual", zero) - F.coalesce("revenue", zero)).cast(MONEY_SUM).alias("revenue_change"))
    wh.append("revenue_changes", more.where("new_sales <> 0 OR revenue_change <> 0").coalesce(1))
    refresh_totals(wh)
