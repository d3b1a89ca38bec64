"""Check the tables of a warehouse against all rules of its schema.

Parquet tables don't enforce rules when they are written, so this is where broken
ones show.  Each table is read once for the rules on its columns and references,
and once, reduced to its keys, for repeated keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import too_long
from tillhouse.operators.ingest import CUSTOMER_TEXT_LIMITS, PRODUCT_TEXT_LIMITS
from tillhouse.operators.quality import FOREIGN_KEYS
from tillhouse.schemas import SALE_KEY

KEYS = {"dim_product": ["product_id"], "dim_customer": ["customer_id"], "dim_supplier": ["supplier_id"],
        "dim_store": ["store_id"], "dim_time": ["time_id"], "fact_sales": SALE_KEY}
TEXT_LIMITS = PRODUCT_TEXT_LIMITS | CUSTOMER_TEXT_LIMITS
RANGES = {"half_of_year": (1, 2), "month": (1, 12), "quarter": (1, 4)}


def column_rules(table: DataFrame) -> list[tuple[str, str, Column]]:
    """Column, rule and condition of breaking it, for the rules that look at one row."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in table.columns]
    rules += [(c, "max_length", too_long(F.col(c), n)) for c, n in TEXT_LIMITS.items() if c in table.columns]
    rules += [(c, "allowed_range", ~F.col(c).between(*r)) for c, r in RANGES.items() if c in table.columns]
    return rules


def broken_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each rule that a row of a table breaks: ``table_name, column_name, rule, row``.

    ``tables`` holds the dimensions and the fact by name; ``row`` is the whole
    row as JSON.  Null breaks no rule but ``not_null``.  All rows with a repeated key
    break ``unique_key``; a key of several columns is named with all of them.
    """
    return reduce(DataFrame.unionByName, [_broken(name, table, tables) for name, table in tables.items()])


def _broken(name: str, table: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    key = KEYS[name]
    rules = column_rules(table)
    checked = table
    repeated = table.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    checked = checked.join(repeated.select(*key, F.lit(True).alias("repeated")), key, "left")
    rules.append((", ".join(key), "unique_key", F.col("repeated").isNotNull()))
    for column, dimension in FOREIGN_KEYS if name == "fact_sales" else ():
        # A repeated key in the dimension must not repeat the sale.
        known = tables[dimension].select(column).distinct().withColumn(f"has_{column}", F.lit(True))
        checked = checked.join(known, column, "left")
        rules.append((column, "foreign_key", F.col(column).isNotNull() & F.col(f"has_{column}").isNull()))
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, broken in rules]))
    # Few rows break a rule: only those become text, after the joins.
    broken = checked.withColumn("found", found).where(F.size("found") > 0)
    row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
    return broken.select(F.lit(name).alias("table_name"), F.inline("found"), row.alias("row"))


def rule_summary(broken: DataFrame) -> DataFrame:
    """How many rows break each rule; rules that all rows keep are absent."""
    return broken.groupBy("table_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("broken_rows"))
