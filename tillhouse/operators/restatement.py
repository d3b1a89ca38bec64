"""Quarterly revenue as it stood when the quarter closed, beside what it became.

A fact "as of the close" of a quarter comes from the lines staged before the first
instant after it.  Instead of one warehouse for each quarter, every order is
looked at as of the quarters it can belong to, which is one for nearly all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.enrich import classify_lines
from tillhouse.schemas import MONEY_SUM, SALE_KEY


def quarter_number(ts: str) -> Column:
    """Quarters since the year 0."""
    return (F.year(ts) * 4 + F.quarter(ts) - 1).cast("int")


def quarter_restatement(staged: DataFrame, products: DataFrame, customers: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue per store name and quarter at its close and now, with the sales that came or changed since.

    Loads apply in order: a sale has the amount of its latest load, and an order
    the time of its first line.  ``late_sales`` were not known at the close,
    ``changed_sales`` had another amount.  Staging times are read as UTC, the
    session's time zone.
    """
    lines = classify_lines(staged, products, customers).where("status = 'loadable'").select(
        *SALE_KEY, "load_id", "ingest_seq", "store_id", "total_sale", quarter_number("sale_ts").alias("sale_quarter"),
        quarter_number("staged_at").alias("staged_quarter"))
    first_line = F.struct("load_id", "ingest_seq")

    # The first line of each order among those staged in each quarter, then among all staged so far.
    staged_in = lines.groupBy("order_id", "staged_quarter").agg(
        F.min(F.struct("load_id", "ingest_seq", "sale_quarter")).alias("line"))
    so_far = Window.partitionBy("order_id").orderBy("staged_quarter")
    versions = staged_in.select(
        "order_id", "staged_quarter", F.min("line").over(so_far)["sale_quarter"].alias("quarter"),
        F.lead("staged_quarter").over(so_far).alias("until"))
    is_last = F.col("until").isNull()
    # Lines staged in a quarter count at its close and at all later ones.
    at_close = (F.col("quarter") >= F.col("staged_quarter")) & (is_last | (F.col("quarter") < F.col("until")))
    views = versions.where(is_last | at_close).groupBy("order_id", "quarter").agg(
        F.bool_or(is_last).alias("is_final"), F.bool_or(at_close).alias("is_closed"))

    latest = F.struct((-F.col("load_id")).alias("l"), F.col("ingest_seq").alias("s"))
    sales = lines.join(views, "order_id").groupBy(*SALE_KEY, "quarter").agg(
        F.first("is_final").alias("is_final"), F.first("is_closed").alias("is_closed"),
        F.min_by("store_id", first_line).alias("store_id"), F.min_by("total_sale", latest).alias("final"),
        F.min_by("total_sale", F.when(F.col("staged_quarter") <= F.col("quarter"), latest)).alias("closed"))
    is_final = F.col("is_final")
    # Ids first, names after: few rows are left to join.
    per_store = sales.groupBy("store_id", "quarter").agg(
        F.sum(F.when(F.col("is_closed"), F.col("closed"))).alias("closed"), F.sum(F.when(is_final, F.col("final"))).alias("final"),
        F.count_if(is_final).alias("sales"), F.count_if(is_final & F.col("closed").isNull()).alias("late_sales"),
        F.count_if(is_final & (F.col("closed") != F.col("final"))).alias("changed_sales"))
    total = per_store.join(dim_store, "store_id").groupBy("store_name", F.col("quarter").alias("number")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(f"{c}_revenue") for c in ("closed", "final")),
        *(F.sum(c).alias(c) for c in ("sales", "late_sales", "changed_sales")))
    return total.where("sales > 0").select(
        "store_name", F.floor(F.col("number") / 4).cast("int").alias("year"), (F.col("number") % 4 + 1).alias("quarter"),
        "closed_revenue", "final_revenue", "late_sales", "changed_sales")
