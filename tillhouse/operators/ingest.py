"""Typing and checking the master-data feeds.

Product rows are accepted when their three ids are present, their three names
are present, non-blank and within length (150, 50 and 30 characters), and
their price text is a price (see :mod:`tillhouse.functions.prices`).  Other
rows are set aside with one reason, checked in this order: ``missing_field``,
``bad_price``, ``too_long``.  A product id occurring twice in a feed is a load
error, not a reject.

Customer rows are valid when the id is present and name and gender are
non-blank and within 30 and 10 characters; invalid rows are rejects
(``missing_field`` or ``too_long``) and never claim an id.  Among valid rows of
one id, the first in feed order (lowest ``ingest_seq``) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import is_blank, parse_price, too_long

# Length limits of the master schema, in characters.
PRODUCT_TEXT_LIMITS = {"product_name": 150, "supplier_name": 50, "store_name": 30}
CUSTOMER_TEXT_LIMITS = {"customer_name": 30, "gender": 10}
PRODUCT_IDS = ("product_id", "supplier_id", "store_id")
PRODUCT_COLUMNS = ["product_id", "product_name", "price", "supplier_id", "supplier_name",
                   "store_id", "store_name"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender"]


class DuplicateKeyError(ValueError):
    """A feed that must have unique keys repeats one."""


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def product_reject_reason(feed: DataFrame) -> Column:
    """Why a product feed row is set aside, or null when it is accepted."""
    missing = _any([F.col(c).isNull() for c in PRODUCT_IDS]
                   + [is_blank(F.col(c)) for c in PRODUCT_TEXT_LIMITS])
    bad_price = parse_price(F.col("price")).isNull()
    long_text = _any([too_long(F.col(c), n) for c, n in PRODUCT_TEXT_LIMITS.items()])
    return (F.when(missing, F.lit("missing_field"))
            .when(bad_price, F.lit("bad_price"))
            .when(long_text, F.lit("too_long")))


def classify_products(feed: DataFrame) -> DataFrame:
    """Feed rows plus ``price_value`` (decimal) and ``reason`` (null if accepted)."""
    return (feed.withColumn("price_value", parse_price(F.col("price")))
                .withColumn("reason", product_reject_reason(feed)))


def accepted_products(feed: DataFrame) -> DataFrame:
    """The master product table: accepted rows, price as decimal(10,2)."""
    rows = classify_products(feed).filter(F.col("reason").isNull())
    return rows.select(
        "product_id", "product_name", F.col("price_value").alias("price"), "supplier_id",
        "supplier_name", "store_id", "store_name")


def product_rejects(feed: DataFrame) -> DataFrame:
    """Rows the product load sets aside, exactly as given, with the reason."""
    keep = [c for c in feed.columns]
    rows = classify_products(feed).filter(F.col("reason").isNotNull())
    return rows.select(*keep, "reason")


def repeated_keys(df: DataFrame, key: list[str] | str) -> DataFrame:
    """Key values occurring more than once, with their row count."""
    key = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
              .filter(F.col("row_count") > 1))


def require_unique(df: DataFrame, key: list[str] | str, what: str) -> None:
    """Fail when a key repeats.  Brings back at most one row to the driver."""
    found = repeated_keys(df, key).limit(1).collect()
    if found:
        raise DuplicateKeyError(f"{what}: key {found[0].asDict()} occurs more than once")


def customer_reject_reason(feed: DataFrame) -> Column:
    missing = (F.col("customer_id").isNull() | is_blank(F.col("customer_name"))
               | is_blank(F.col("gender")))
    long_text = _any([too_long(F.col(c), n) for c, n in CUSTOMER_TEXT_LIMITS.items()])
    return F.when(missing, F.lit("missing_field")).when(long_text, F.lit("too_long"))


def classify_customers(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", customer_reject_reason(feed))


def accepted_customers(feed: DataFrame) -> DataFrame:
    """First valid row (lowest ingest_seq) of every customer id."""
    valid = classify_customers(feed).filter(F.col("reason").isNull())
    first = valid.groupBy("customer_id").agg(
        F.min_by(F.struct("customer_name", "gender"), "ingest_seq").alias("c"))
    return first.select("customer_id", "c.customer_name", "c.gender")


def customer_rejects(feed: DataFrame) -> DataFrame:
    rows = classify_customers(feed).filter(F.col("reason").isNotNull())
    return rows.select("ingest_seq", "customer_id", "customer_name", "gender", "reason")


def customer_outcomes(feed: DataFrame) -> DataFrame:
    """Counts of loaded, rejected and duplicate customer feed rows.

    One shuffle by customer id (partially aggregated on the map side), then a
    global sum; rows with a null id are all rejects.
    """
    valid = F.col("reason").isNull()
    per_id = (classify_customers(feed).groupBy("customer_id")
              .agg(F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_rejected")))
    return per_id.agg(
        F.count_if(F.col("n_valid") > 0).alias("loaded"),
        F.coalesce(F.sum("n_rejected"), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.greatest(F.col("n_valid") - 1, F.lit(0))), F.lit(0)).alias("duplicate"))


# ---------------------------------------------------------------- refreshes

def refresh_reasons(refresh_feed: DataFrame) -> DataFrame:
    """Refresh rows, one per (product_id, refresh_id), with price and reason."""
    one = refresh_feed.dropDuplicates(["product_id", "refresh_id"])
    return classify_products(one)


def accepted_refresh_rows(refresh_feed: DataFrame) -> DataFrame:
    rows = refresh_reasons(refresh_feed).filter(F.col("reason").isNull())
    return rows.select("product_id", "refresh_id", "product_name",
                       F.col("price_value").alias("price"), "supplier_id", "supplier_name",
                       "store_id", "store_name")


def refresh_rejects(refresh_feed: DataFrame) -> DataFrame:
    rows = refresh_reasons(refresh_feed).filter(F.col("reason").isNotNull())
    return rows.select(*refresh_feed.columns, "reason")


def refresh_products(products: DataFrame, refresh_feed: DataFrame) -> DataFrame:
    """Apply refreshes in refresh_id order: the latest accepted row of a product wins.

    Every accepted refresh row replaces the whole current row, so applying
    them in order equals taking each product's accepted row with the highest
    refresh_id; products never refreshed keep their row.
    """
    fields = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    latest = (accepted_refresh_rows(refresh_feed).groupBy("product_id")
              .agg(F.max_by(F.struct(*fields), "refresh_id").alias("r"))
              .select("product_id", *[F.col(f"r.{c}").alias(c) for c in fields]))
    kept = products.join(latest.select("product_id"), "product_id", "left_anti")
    return kept.select(*PRODUCT_COLUMNS).unionByName(latest.select(*PRODUCT_COLUMNS))


def first_refresh_rows(refresh_feed: DataFrame) -> DataFrame:
    """Each product's accepted refresh row with the lowest refresh_id."""
    fields = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    return (accepted_refresh_rows(refresh_feed).groupBy("product_id")
            .agg(F.min_by(F.struct(*fields), "refresh_id").alias("r"))
            .select("product_id", *[F.col(f"r.{c}").alias(c) for c in fields]))


def product_history(products: DataFrame, refresh_feed: DataFrame) -> DataFrame:
    """Every version of every product, from ``valid_from`` until before ``valid_to``.

    The master's row is valid from 0 and an accepted refresh row from its
    ``refresh_id``, unless it repeats the version before.  The last version has
    no end.  A product has at most one row per refresh, so its window is short.
    """
    values = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    rows = products.select(*PRODUCT_COLUMNS, F.lit(0).alias("valid_from")).unionByName(
        accepted_refresh_rows(refresh_feed).withColumnRenamed("refresh_id", "valid_from"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    before = F.lag(F.struct(*values)).over(in_order)
    versions = rows.withColumn("same", before.eqNullSafe(F.struct(*values))).where(~F.col("same")).drop("same")
    return versions.withColumn("valid_to", F.lead("valid_from").over(in_order))


def delivery_key_repeats(deliveries: DataFrame) -> DataFrame:
    """Product ids on two or more lines of one delivery, with the number of lines."""
    return repeated_keys(deliveries.where(F.col("product_id").isNotNull()), ["delivery_id", "product_id"])


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products present before and after whose price differs."""
    old = before.select("product_id", F.col("price").alias("old_price"))
    new = after.select("product_id", F.col("price").alias("new_price"))
    return (old.join(new, "product_id")
               .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
               .select("product_id", "old_price", "new_price"))
