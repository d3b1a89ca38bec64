"""Dimension builders and the insert-if-absent rule.

Dimensions are type-0: a stored row never changes; a later load only adds
keys not yet present.  Supplier and store names come from the accepted
product with the lowest product id carrying that supplier or store id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import calendar_attributes


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "price")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "gender")


def _named_by_lowest_product(products: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return (products.groupBy(id_col)
            .agg(F.min_by(name_col, "product_id").alias(name_col)))


def dim_supplier(products: DataFrame) -> DataFrame:
    return _named_by_lowest_product(products, "supplier_id", "supplier_name")


def dim_store(products: DataFrame) -> DataFrame:
    return _named_by_lowest_product(products, "store_id", "store_name")


def order_times(enriched: DataFrame) -> DataFrame:
    """Each order's sale time: that of its first arrived loadable line.

    The first arrived line of an order is also the first line of its sale
    key, so this equals the rule over deduplicated rows; ``min_by`` is
    aggregated partially, which keeps a huge order from landing on one task.
    """
    return (enriched.groupBy("order_id")
            .agg(F.min_by("sale_ts", "ingest_seq").alias("sale_ts")))


def dim_time(order_time: DataFrame) -> DataFrame:
    """One row per order: time_id = order_id plus calendar attributes."""
    return order_time.select(F.col("order_id").alias("time_id"),
                             *calendar_attributes(F.col("sale_ts")))


def name_conflicts(products: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Ids named in more than one way, each name's product count, and the kept name."""
    chosen = _named_by_lowest_product(products, id_col, name_col).withColumnRenamed(
        name_col, "_chosen")
    per_name = products.groupBy(id_col, name_col).agg(F.count(F.lit(1)).alias("product_count"))
    w = Window.partitionBy(id_col)
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(w))
            .filter(F.col("_names") >= 2)
            .join(chosen, id_col)
            .select(id_col, name_col, "product_count",
                    F.col(name_col).eqNullSafe(F.col("_chosen")).alias("chosen")))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``existing``.

    The stored keys are first cut down to the incoming ones, so that a small
    batch never makes a large table move.
    """
    known = existing.select(key).join(incoming.select(key), key, "left_semi")
    return incoming.join(known, key, "left_anti")
