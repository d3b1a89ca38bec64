"""The sales fact and its merge rule.

A fact row is one sale key with the supplier and store of its product,
``time_id = order_id`` and the quantity and amount of the kept line.  The
stored table is partitioned by ``sale_month``: yyyymm of the order's row in the
time dimension.  That row never changes, so a key never moves partition; a
merge finds the months it touches from its own orders and reads and writes only
those, and reports on one year read only that year's files.

Merging a batch into a stored fact: a new key is inserted with all its
columns; an existing key keeps supplier_id, store_id, time_id (and its
partition) and takes the batch's quantity and total_sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import FACT_SALES, SALE_KEY

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
PARTITION_COLUMN = "sale_month"
KEPT_FROM_EXISTING = ("supplier_id", "time_id", "store_id", PARTITION_COLUMN)
TAKEN_FROM_INCOMING = ("quantity", "total_sale")


def fact_rows(kept: DataFrame) -> DataFrame:
    """Fact columns of deduplicated enriched rows."""
    return kept.select(
        "order_id", "product_id", "customer_id", "supplier_id",
        F.col("order_id").alias("time_id"), "store_id", "quantity", "total_sale")


def month_key(ts) -> F.Column:
    """yyyymm of a timestamp, the fact's storage partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def batch_months(order_time: DataFrame) -> DataFrame:
    """Partition month of each order from its time in this batch (no stored rows yet)."""
    return order_time.select(F.col("order_id").alias("time_id"),
                             month_key(F.col("sale_ts")).alias(PARTITION_COLUMN))


def order_months(order_time: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Partition month of each order of a batch: its stored time row, else its batch time.

    ``order_time`` has (order_id, sale_ts) for the batch's orders; the stored
    time dimension is first cut down to those orders with a semi-join, so a
    weekly batch never shuffles the whole dimension.
    """
    batch = order_time.select(F.col("order_id").alias("time_id"),
                              month_key(F.col("sale_ts")).alias("_batch"))
    stored = (dim_time.join(batch.select("time_id"), "time_id", "left_semi")
              .select("time_id", (F.col("year") * 100 + F.col("month")).cast("int")
                      .alias("_stored")))
    return (batch.join(stored, "time_id", "left")
            .select("time_id", F.coalesce("_stored", "_batch").alias(PARTITION_COLUMN)))


def merge_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full merge of incoming fact rows into existing ones, with an ``action`` column.

    ``action`` is ``insert`` (new key), ``update`` (key in both) or ``keep``.
    Both inputs carry the fact columns and ``sale_month``.
    """
    e = existing.select(*SALE_KEY, *[F.col(c).alias(f"e_{c}") for c in
                                     KEPT_FROM_EXISTING + TAKEN_FROM_INCOMING],
                        F.lit(True).alias("_in_e"))
    i = incoming.select(*SALE_KEY, *[F.col(c).alias(f"i_{c}") for c in
                                     KEPT_FROM_EXISTING + TAKEN_FROM_INCOMING],
                        F.lit(True).alias("_in_i"))
    m = e.join(i, SALE_KEY, "full_outer")
    in_e = F.col("_in_e").isNotNull()
    in_i = F.col("_in_i").isNotNull()
    cols = [F.col(c) for c in SALE_KEY]
    for c in KEPT_FROM_EXISTING:
        cols.append(F.when(in_e, F.col(f"e_{c}")).otherwise(F.col(f"i_{c}")).alias(c))
    for c in TAKEN_FROM_INCOMING:
        cols.append(F.when(in_i, F.col(f"i_{c}")).otherwise(F.col(f"e_{c}")).alias(c))
    action = (F.when(~in_e, F.lit("insert")).when(in_i, F.lit("update"))
              .otherwise(F.lit("keep")))
    out = m.select(*cols, action.alias("action"))
    return out.select(*FACT_COLUMNS, PARTITION_COLUMN, "action")


def new_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming fact rows whose key is not stored yet (insert-only loads)."""
    return incoming.join(existing.select(*SALE_KEY), SALE_KEY, "left_anti")
