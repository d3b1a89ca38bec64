"""Corrections of a loaded warehouse: take a load back out, and bring rejected lines in.

Both touch only the orders and sale keys that they are about, and both can be run
again after a stop: every step leaves what is already right as it is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parse_any_sale_time
from tillhouse.operators import dimensions as dims
from tillhouse.operators.enrich import classify_lines, first_values, load_order
from tillhouse.operators.fact import (
    FACT_COLUMNS, PARTITION_COLUMN, batch_months, month_key, order_months,
)
from tillhouse.plans.warehouse import Warehouse, merge_into_fact
from tillhouse.plans.revenue import book_difference
from tillhouse.schemas import PAYLOAD, SALE_KEY
from tillhouse.session import work_root

AMOUNTS = ("quantity", "total_sale")


def withdraw_load(wh: Warehouse, load_id: int, staged: DataFrame, products: DataFrame,
                  customers: DataFrame) -> None:
    """Take one load out of a warehouse that weekly loads built, as if it had never arrived.

    ``staged`` holds the lines of all loads.  Sale keys that only this load
    brought go; keys that it changed last get the values of their latest other
    load back.  Orders that it brought first get their time from the first other
    load, which may move their sales to another month.  Its quarantined lines go
    too.  The load is recorded as withdrawn, so that it is not applied again.
    """
    gone = staged.where(F.col("load_id") == load_id)
    if gone.isEmpty():
        return
    withdrawn = wh.read("withdrawn_loads")
    if withdrawn.where(F.col("load_id") == load_id).isEmpty():
        wh.append("withdrawn_loads", wh.spark.createDataFrame([(load_id,)], "load_id int").select(
            "load_id", F.current_timestamp().alias("withdrawn_at")).coalesce(1))
    # Lines that count are those of the other applied loads.
    applied = wh.applied_loads().select("load_id").distinct().join(
        wh.read("withdrawn_loads").select("load_id"), "load_id", "left_anti")
    # Kept and counted, so that Spark knows how few they are and leaves the other lines where they lie.
    orders = gone.select("order_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    orders.count()
    lines = staged.join(orders, "order_id", "left_semi").join(
        applied.withColumn("applied", F.lit(True)), "load_id", "left").where(
        F.col("applied") | (F.col("load_id") == load_id))
    loadable = (classify_lines(lines, products, customers).where("status = 'loadable'")
                .select(*SALE_KEY, "ingest_seq", "load_id", "sale_ts", *AMOUNTS).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        other = F.col("load_id") != load_id
        times = _corrected_times(loadable, load_id).persist()
        # One value per calendar month comes back to the driver.
        months = [r[0] for r in loadable.select(month_key(F.col("sale_ts"))).distinct().collect()]
        if not times.isEmpty():
            kept = wh.read("dim_time").join(times.select(F.col("order_id").alias("time_id")), "time_id", "left_anti")
            wh.replace("dim_time", kept.unionByName(dims.dim_time(times.where("sale_ts IS NOT NULL"))))
        if months:
            latest = F.when(other, load_order(-F.col("load_id")))
            touched = loadable.join(loadable.where(~other).select(*SALE_KEY).distinct(), SALE_KEY, "left_semi")
            amounts = first_values(touched, SALE_KEY, list(AMOUNTS), latest)
            wh.write_fact(_corrected_sales(wh.fact_stored(months), amounts, times), replaces=True, emptied=months)
            book_difference(wh, load_id)
        times.unpersist()
    finally:
        loadable.unpersist()
        orders.unpersist()
    quarantine = wh.read("quarantine")
    if not quarantine.join(gone, "ingest_seq", "left_semi").isEmpty():
        wh.replace("quarantine", quarantine.join(gone.select("ingest_seq"), "ingest_seq", "left_anti")
                   .select(*quarantine.columns))


def _corrected_times(loadable: DataFrame, load_id: int) -> DataFrame:
    """``order_id, sale_ts`` of the orders that a load brought first, from their other lines; null if they have none."""
    place = load_order(F.col("load_id"))
    return (loadable.groupBy("order_id")
            .agg(F.min_by("load_id", place).alias("first_load"),
                 F.min_by("sale_ts", F.when(F.col("load_id") != load_id, place)).alias("sale_ts"))
            .where(F.col("first_load") == load_id).select("order_id", "sale_ts"))


def _corrected_sales(stored: DataFrame, amounts: DataFrame, times: DataFrame) -> DataFrame:
    """Stored fact rows with the given amounts (null: the row goes), in the months of the given times."""
    new = amounts.select(*SALE_KEY, *[F.col(c).alias(f"new_{c}") for c in AMOUNTS], F.lit(True).alias("touched"))
    months = batch_months(times).withColumnRenamed(PARTITION_COLUMN, "new_month")
    changed = {c: F.coalesce(f"new_{c}", c) for c in AMOUNTS} | {
        PARTITION_COLUMN: F.coalesce("new_month", PARTITION_COLUMN)}
    return (stored.join(new, SALE_KEY, "left").where("touched IS NULL OR new_total_sale IS NOT NULL")
            .join(months, "time_id", "left")
            .select(*[changed.get(c, F.col(c)).alias(c) for c in (*FACT_COLUMNS, PARTITION_COLUMN)]))


def recover_rejected_sales(wh: Warehouse, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Load the quarantined lines whose sale time is readable in another common form.

    Returns the fact rows that this adds, each with its own ``sale_ts``.  A sale
    key that the fact has already stays as it is; of several lines the first
    arrived counts.  Orders new to the warehouse get a time row.  Lines with a
    readable time leave the quarantine, or stay with the reason that now keeps
    them out.  The rows added are kept in the table ``recovered_sales``.
    """
    work_root(wh.spark)
    quarantine = wh.read("quarantine")
    waiting = quarantine.where((F.col("reason") == "bad_date") & parse_any_sale_time(F.col("transaction_date")).isNotNull())
    lines = classify_lines(waiting.select(*PAYLOAD), products, customers, parse_any_sale_time).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        sales = first_values(lines.where("status = 'loadable'"), SALE_KEY,
                             ["supplier_id", "store_id", *AMOUNTS, "sale_ts"], F.col("ingest_seq"))
        rows = sales.withColumn("time_id", F.col("order_id")).select(*FACT_COLUMNS, "sale_ts").join(
            wh.fact().select(*SALE_KEY), SALE_KEY, "left_anti")
        wh.append("recovered_sales", rows.join(wh.read("recovered_sales").select(*SALE_KEY), SALE_KEY, "left_anti")
                  .select(*FACT_COLUMNS, "sale_ts"))
        # Rows that a stopped run recorded but did not load count as added now.
        added = wh.read("recovered_sales").join(rows.select(*SALE_KEY), SALE_KEY, "left_semi").select(
            *FACT_COLUMNS, "sale_ts").checkpoint()
        times = dims.order_times(lines.where("status = 'loadable'").join(
            added.select("order_id"), "order_id", "left_semi"))
        fresh = dims.insert_if_absent(wh.read("dim_time"), dims.dim_time(times), "time_id")
        wh.append("dim_time", fresh)
        months = order_months(times, wh.read("dim_time"))
        merge_into_fact(wh, added.drop("sale_ts").join(months, "time_id"), insert_only=True, months=months)
        if not lines.isEmpty():
            still = lines.where("status = 'rejected'").select(*PAYLOAD, "reason")
            wh.replace("quarantine", quarantine.join(lines.select("ingest_seq"), "ingest_seq", "left_anti")
                       .select(*quarantine.columns).unionByName(still))
        return added
    finally:
        lines.unpersist()
