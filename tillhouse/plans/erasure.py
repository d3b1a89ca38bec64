"""Removing the personal data of customers, while sales and reports stay complete."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.fact import FACT_COLUMNS
from tillhouse.plans.warehouse import SCHEMAS, Warehouse
from tillhouse.session import new_run_dir, remove_folder

ERASED = "erased"
PERSONAL = tuple(name for name, schema in SCHEMAS.items() if "customer_id" in schema.names)


def stored_customer_ids(wh: Warehouse) -> DataFrame:
    """Every ``customer_id`` that any table of the warehouse holds."""
    return reduce(DataFrame.union, [wh.read(name).select("customer_id") for name in (*PERSONAL, "fact_sales")]).where(
        "customer_id IS NOT NULL").distinct()


def erase_customers(wh: Warehouse, persons: DataFrame, root: str) -> Warehouse:
    """Write the warehouse anew under ``root``, without the personal data of ``persons`` (``customer_id``).

    Each person gets a new id, the same in every table, in an order drawn at random
    above all ids in use; name and gender become "erased".  The list that leads from old
    ids to new ones is removed at the end.  All other rows and values stay, so reports
    that show no customers stay the same, and loading the staged lines again changes
    nothing.  The new folder has no earlier versions of its tables.  ``wh`` itself still
    holds the data: delete its folder once the new one is in use.  After a stop, start
    again with a new ``root``.
    """
    folder = new_run_dir(wh.spark, "new-ids")
    in_use = stored_customer_ids(wh)
    highest = max(in_use.agg(F.max("customer_id")).first()[0] or 0, 0)
    (persons.select("customer_id").distinct().join(in_use, "customer_id", "left_semi").orderBy(F.rand())
     .select("customer_id", (F.lit(highest + 1) + F.monotonically_increasing_id()).alias("new_id")).write.parquet(folder))
    try:
        new_ids = wh.spark.read.schema("customer_id bigint, new_id bigint").parquet(folder)

        def erased(rows: DataFrame) -> DataFrame:
            if "customer_id" not in rows.columns:
                return rows
            gone = F.col("new_id").isNotNull()
            changed = {"customer_id": F.coalesce("new_id", "customer_id")} | {
                c: F.when(gone, ERASED).otherwise(F.col(c)) for c in ("customer_name", "gender")}
            return rows.join(new_ids, "customer_id", "left").select(
                *[changed.get(c, F.col(c)).alias(c) for c in rows.columns])

        new = Warehouse.create(wh.spark, root)
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda name: new.append(name, erased(wh.read(name))), [n for n in SCHEMAS if n != "fact_log"]))
        # The list of persons is short beside the sales: it goes to them, and they stay by month.
        new.write_fact(erased(wh.fact_stored()), replaces=False, by_month=True)
    finally:
        remove_folder(wh.spark, folder)
    return new


def sales_with_erasure(wh: Warehouse) -> DataFrame:
    """The fact, and whether the customer of each row was erased."""
    persons = wh.read("dim_customer").select("customer_id", (
        F.col("customer_name").eqNullSafe(ERASED) & F.col("gender").eqNullSafe(ERASED)).alias("erased"))
    return wh.fact().join(persons, "customer_id", "left").select(
        *FACT_COLUMNS, F.coalesce("erased", F.lit(False)).alias("erased"))
