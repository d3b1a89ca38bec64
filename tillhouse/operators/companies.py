"""Supplier ids and names that mean the same company, over any number of shared names and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import work_root


def supplier_companies(products: DataFrame) -> DataFrame:
    """``supplier_id, company_id``: the lowest supplier id that shared names and ids lead to.

    Each round gives a supplier, and the company it was in so far, the lowest company
    among its neighbours, then takes over that company's own company.  So long
    chains shorten by a factor each round.  Rounds are cut off by checkpoints.
    """
    work_root(products.sparkSession)
    named = products.select("supplier_id", "supplier_name").distinct()
    # A name links its ids through the lowest of them, not pair by pair.
    to_first = named.join(named.groupBy("supplier_name").agg(F.min("supplier_id").alias("other")), "supplier_name").select(
        "supplier_id", "other").distinct()
    links = to_first.unionByName(to_first.select(F.col("other").alias("supplier_id"), F.col("supplier_id").alias("other"))
                                 ).distinct().checkpoint()
    companies = links.select("supplier_id", F.col("supplier_id").alias("company_id")).distinct().checkpoint()
    while True:
        own = companies.select(F.col("supplier_id").alias("other"), F.col("company_id").alias("offer"))
        near = links.join(own, "other").groupBy("supplier_id").agg(F.min("offer").alias("offer"))
        offers = near.unionByName(companies.join(near, "supplier_id").select(F.col("company_id").alias("supplier_id"), "offer"))
        lowered = (companies.join(offers.groupBy("supplier_id").agg(F.min("offer").alias("offer")), "supplier_id")
                   .select("supplier_id", F.least("company_id", "offer").alias("company_id")))
        above = lowered.select(F.col("supplier_id").alias("company_id"), F.col("company_id").alias("next"))
        after = lowered.join(above, "company_id").select("supplier_id", F.col("next").alias("company_id")).checkpoint()
        if after.join(companies, ["supplier_id", "company_id"], "left_anti").isEmpty():
            return after
        companies = after


def company_revenue(products: DataFrame, companies: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per company: its ids, its names and the revenue of all its ids."""
    revenue = fact.groupBy("supplier_id").agg(F.sum("total_sale").alias("revenue")).join(companies, "supplier_id").groupBy(
        "company_id").agg(F.sum("revenue").alias("revenue"))
    return (products.select("supplier_id", "supplier_name").distinct().join(companies, "supplier_id").groupBy("company_id")
            .agg(F.array_sort(F.collect_set("supplier_id")).alias("supplier_ids"),
                 F.array_sort(F.collect_set("supplier_name")).alias("supplier_names"))
            .join(revenue, "company_id", "left")
            .select("company_id", "supplier_ids", "supplier_names",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue")))
