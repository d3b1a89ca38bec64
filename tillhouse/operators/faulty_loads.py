"""Weekly loads whose lines look faulty beside those of the other loads.

Four signs are counted per load: lines that come again within it, sale times
that are unreadable or far from the time of staging, quantities far above the
usual, and products or customers that the master data lacks.  Each occurs in a
few lines of every load.  A load is suspect if one of them is much more frequent
in it than over all loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parse_sale_time
from tillhouse.session import work_root

SIGNS = ("repeated", "untimely", "oversized", "unknown")
CONTENT = ("load_id", "order_id", "transaction_date", "product_id", "customer_id", "quantity")

# A quantity above this many times the 90th percentile is oversized.
OVERSIZED = 10
# A sale time is far off if it lies after staging, or this many days before it.
LATE_DAYS = 14
# How far a sign's share must exceed its share over all loads: by this part of the
# load's lines, and by this many standard errors of a load of that size.
LEAST_EXCESS = 0.1
STANDARD_ERRORS = 4


def load_signs(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``load_id, line_count`` and how many of the load's lines show each sign."""
    usual = lines.agg(F.percentile_approx(F.abs("quantity"), 0.9)).first()[0] or 0
    sale = F.to_date(parse_sale_time(F.col("transaction_date")))
    age = F.date_diff(F.to_date("staged_at"), sale)
    shown = {"repeated": F.col("copies") - 1,
             "untimely": F.when(age.between(0, LATE_DAYS), 0).otherwise(F.col("copies")),
             "oversized": F.when(F.abs("quantity") > OVERSIZED * usual, F.col("copies")).otherwise(0),
             "unknown": F.when(F.col("has_product") & F.col("has_customer"), 0).otherwise(F.col("copies"))}
    return (lines.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("copies"), F.min("staged_at").alias("staged_at"))
            .join(products.select("product_id", F.lit(True).alias("has_product")), "product_id", "left")
            .join(customers.select("customer_id", F.lit(True).alias("has_customer")), "customer_id", "left")
            .groupBy("load_id").agg(F.sum("copies").alias("line_count"),
                                    *[F.sum(count).alias(sign) for sign, count in shown.items()]))


def suspect_loads(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``load_id, line_count, suspect`` for every load, and the number of lines with each sign.

    Most loads must be sound: they set what is usual.  In a load of under ten lines
    chance alone can look like a fault, or hide one.
    """
    work_root(lines.sparkSession)
    loads = load_signs(lines, products, customers).checkpoint()
    total = loads.agg(F.sum("line_count").alias("n"), *[F.sum(s).alias(s) for s in SIGNS]).first()

    def frequent(sign: str) -> F.Column:
        share = (total[sign] or 0) / (total.n or 1)
        error = F.sqrt(F.lit(share * (1 - share)) / F.col("line_count"))
        return F.col(sign) / F.col("line_count") > share + F.greatest(F.lit(LEAST_EXCESS), STANDARD_ERRORS * error)

    return loads.select("load_id", "line_count",
                        reduce(lambda a, b: a | b, [frequent(s) for s in SIGNS]).alias("suspect"), *SIGNS)
