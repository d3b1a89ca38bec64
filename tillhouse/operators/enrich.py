"""Enriching staged lines with master data, rejecting and deduplicating them.

Every staged line gets exactly one status:

* ``rejected`` (quarantined before deduplication) with reason
  ``missing_order`` (null order id), else ``bad_date`` (the sale time text is
  not valid), else ``amount_overflow`` (both keys match and
  ``|quantity x price| >= 100,000,000``, too large for decimal(10,2));
* ``unmatched`` when it passes those checks but its product or its customer
  has no accepted master row (each key is tested on its own);
* ``loadable`` otherwise: priced with ``total_sale = quantity x price``.

The join against master data is a plain equi-join; Spark picks a broadcast
hash join while a master table is under the broadcast threshold and a
sort-merge join (with adaptive skew splitting for the best-selling product)
beyond it.  A sale key (order, product, customer) keeps the loadable line that
arrived first (lowest ``ingest_seq``); later lines never add to or replace it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parse_sale_time
from tillhouse.schemas import ENRICHED, PAYLOAD, SALE_KEY

# Largest absolute amount a decimal(10,2) holds is just under this bound.
AMOUNT_LIMIT = 100_000_000
# More than any two values of ingest_seq differ by.
LOAD_STEP = Decimal(10) ** 20
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]


def classify_lines(lines: DataFrame, products: DataFrame, customers: DataFrame,
                   parse_time: Callable[[Column], Column] = parse_sale_time) -> DataFrame:
    """Staged lines with sale_ts, master columns, total_sale, status and reason."""
    prod = products.select("product_id", "product_name", "price", "supplier_id",
                           "supplier_name", "store_id", "store_name",
                           F.lit(True).alias("_has_product"))
    cust = customers.select("customer_id", "customer_name", F.lit(True).alias("_has_customer"))
    parsed = lines.select(*PAYLOAD, *[c for c in lines.columns if c not in PAYLOAD],
                          parse_time(F.col("transaction_date")).alias("sale_ts"))
    # Customers first: the three names of a product needn't move with the lines to a second join.
    joined = parsed.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    missing_product = F.col("_has_product").isNull()
    missing_customer = F.col("_has_customer").isNull()
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("price")
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing_order"))
              .when(F.col("sale_ts").isNull(), F.lit("bad_date"))
              .when(~missing_product & ~missing_customer
                    & (F.abs(amount) >= F.lit(AMOUNT_LIMIT)), F.lit("amount_overflow")))
    status = (F.when(reason.isNotNull(), F.lit("rejected"))
              .when(missing_product | missing_customer, F.lit("unmatched"))
              .otherwise(F.lit("loadable")))
    return (joined
            .withColumn("missing_product", missing_product)
            .withColumn("missing_customer", missing_customer)
            .withColumn("reason", reason)
            .withColumn("status", status)
            .withColumn("total_sale", F.when(F.col("status") == "loadable",
                                             amount.try_cast("decimal(10,2)"))))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: six payload columns and the reason."""
    return classified.filter(F.col("status") == "rejected").select(*PAYLOAD, "reason")


def unmatched_lines(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("status") == "unmatched")
            .select(*PAYLOAD, "missing_product", "missing_customer"))


def enriched_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "loadable").select(*ENRICHED_COLUMNS)


def enrich(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Loadable lines joined to their product and customer and priced."""
    return enriched_lines(classify_lines(lines, products, customers))


def first_per_key(df: DataFrame, key: list[str], order=None) -> DataFrame:
    """The row with the lowest ``order`` of every key, all columns unchanged.

    ``order`` is a column name or expression (default ``ingest_seq``).  A
    grouped ``min_by`` aggregates partially on the map side, so repeated lines
    collapse before the shuffle and no key's rows are gathered in one place.
    """
    order = F.col("ingest_seq") if order is None else (
        F.col(order) if isinstance(order, str) else order)
    rest = [c for c in df.columns if c not in key]
    first = df.groupBy(*key).agg(F.min_by(F.struct(*rest), order).alias("_row"))
    return first.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in rest]) \
                .select(*df.columns)


def first_values(df: DataFrame, key: list[str], columns: list[str], order) -> DataFrame:
    """``columns`` of the row with the lowest ``order`` of every key.

    For a unique ``order`` this is :func:`first_per_key` on fewer columns.  Each
    number has its own ``min_by``, which Spark can aggregate by hashing alone.
    """
    return df.groupBy(*key).agg(*[F.min_by(c, order).alias(c) for c in columns])


def load_order(load: Column) -> Column:
    """A number that orders lines by ``load``, then by arrival.

    A struct would order them too, but Spark must sort all rows to aggregate by one;
    by a number it aggregates with hashing alone.
    """
    return load * F.lit(LOAD_STEP) + F.coalesce("ingest_seq", F.lit(-1 << 63))


def dedup_sales(enriched: DataFrame) -> DataFrame:
    """One enriched row per sale key: the first arrived."""
    return first_per_key(enriched, SALE_KEY)


def repeated_sale_keys(lines: DataFrame) -> DataFrame:
    """Sale keys staged more than once (lines with an order id, any date or match)."""
    return (lines.filter(F.col("order_id").isNotNull())
            .groupBy(*SALE_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("ingest_seq").alias("first_ingest_seq"))
            .filter(F.col("row_count") >= 2))


def sale_key_conflicts(enriched: DataFrame) -> DataFrame:
    """Sale keys whose loadable lines disagree on quantity: kept and latest value."""
    return (enriched.groupBy(*SALE_KEY)
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.min("quantity").alias("_qmin"), F.max("quantity").alias("_qmax"),
                 F.min_by("quantity", "ingest_seq").alias("kept_quantity"),
                 F.max_by("quantity", "ingest_seq").alias("last_quantity"))
            .filter((F.col("line_count") >= 2) & (F.col("_qmin") != F.col("_qmax")))
            .select(*SALE_KEY, "line_count", "kept_quantity", "last_quantity"))


def mixed_date_orders(kept: DataFrame) -> DataFrame:
    """Orders whose kept rows carry different sale times, with the time the order gets."""
    return (kept.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("sale_ts").alias("distinct_times"),
                 F.min("sale_ts").alias("earliest"), F.max("sale_ts").alias("latest"),
                 F.min_by("sale_ts", "ingest_seq").alias("kept_time"))
            .filter(F.col("distinct_times") >= 2))
