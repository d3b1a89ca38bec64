"""Differences between two builds of the warehouse, row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import SALE_KEY

KEYS = {"dim_product": ["product_id"], "dim_customer": ["customer_id"], "dim_supplier": ["supplier_id"],
        "dim_store": ["store_id"], "dim_time": ["time_id"], "fact_sales": SALE_KEY}


def table_differences(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``row_key, difference, changed_columns`` of every key that only one table has, or with other values.

    Both tables have the same columns and no key twice.  Text compares exactly and nulls are equal.
    """
    values = [c for c in old.columns if c not in key]
    sides = [table.select(*key, F.struct(*values).alias(side)) for table, side in ((old, "old"), (new, "new"))]
    changed = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]),
                       lambda c: c.isNotNull())
    difference = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
                  .when(F.size(changed) > 0, "changed"))
    return (sides[0].join(sides[1], key, "full").withColumn("difference", difference).where("difference IS NOT NULL")
            .select(F.array(*key).alias("row_key"), "difference",
                    F.when(F.col("difference") == "changed", changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def compare_warehouses(old, new) -> DataFrame:
    """Every difference between the six tables of two warehouses, with the table's name."""
    return reduce(DataFrame.unionByName, [
        table_differences(old.read(name), new.read(name), key).select(F.lit(name).alias("table_name"), "*")
        for name, key in KEYS.items()])
