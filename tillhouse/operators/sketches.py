"""Bounded-memory estimates over the sales fact.

* Distinct customers per store name and month: a DataSketches HLL sketch per
  (store id, month), unioned across store ids that share a name.
* Sale-amount quantiles per store name: Spark's ``percentile_approx`` with a
  relative rank accuracy of 1/10,000.
* Most frequent products: the frequent-items sketch behind ``approx_top_k``.

Each sketch aggregates partially on the map side and merges bounded
summaries, so a store or product holding a third of all rows costs no more
memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 10_000


def approx_distinct_customers(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``fact`` has its storage month (yyyymm) in ``sale_month``."""
    per_id = (fact.groupBy("store_id", F.floor(F.col("sale_month") / 100).cast("int").alias("year"),
                           (F.col("sale_month") % 100).cast("int").alias("month"))
              .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sk")))
    return (per_id.join(dim_store, "store_id")
            .groupBy("store_name", "year", "month")
            .agg(F.hll_union_agg("sk").alias("sk"))
            .select("store_name", "year", "month",
                    F.hll_sketch_estimate("sk").cast("bigint").alias("approx_customers")))


def approx_sale_quantiles(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_sale", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = (fact.select("store_id", "total_sale").join(dim_store, "store_id")
           .groupBy("store_name").agg(q.alias("q")))
    return per.select("store_name", *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    top = fact.select(F.expr(f"approx_top_k(product_id, {int(k)}, {TOP_K_TRACKED})").alias("t"))
    return (top.select(F.explode("t").alias("e"))
               .select(F.col("e.item").cast("bigint").alias("product_id"),
                       F.col("e.count").cast("bigint").alias("est_rows")))
