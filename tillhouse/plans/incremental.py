"""Weekly loads applied in order, with a log of applied loads.

:func:`incremental_load` applies pending loads (those not yet in the
warehouse's ``load_log``) in ``load_id`` order, ``loads_per_step`` at a time.
Each step writes dimensions, then the fact, then logs its loads; a stop
between those writes is repaired by rerunning the step, which is idempotent.
A step with several loads gives exactly what applying them one by one gives
(see :func:`tillhouse.plans.warehouse.load_lines` with ``per_load=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.enrich import classify_lines
from tillhouse.plans.warehouse import LoadCounts, Warehouse, load_lines
from tillhouse.schemas import SALE_KEY


def pending_loads(wh: Warehouse, staged: DataFrame) -> list[int]:
    """Load ids staged but neither applied nor withdrawn, ascending (one value per weekly load)."""
    done = wh.applied_loads().select("load_id").union(wh.read("withdrawn_loads").select("load_id"))
    todo = staged.select("load_id").distinct().join(done, "load_id", "left_anti")
    return sorted(r["load_id"] for r in todo.collect())


def incremental_load(wh: Warehouse, staged: DataFrame, products: DataFrame,
                     customers: DataFrame, loads_per_step: int = 1,
                     track_revenue: bool = False) -> list[LoadCounts]:
    """Apply every pending load in order; returns the counts of each step.

    ``track_revenue`` also keeps the tables ``revenue_changes`` and ``quarterly_revenue``
    (:mod:`tillhouse.plans.revenue`).
    """
    spark = wh.spark
    results = []
    todo = pending_loads(wh, staged)
    for i in range(0, len(todo), loads_per_step):
        step = todo[i:i + loads_per_step]
        lines = staged.filter(F.col("load_id").isin(step))
        # Master-data dimensions depend only on the master tables: add their
        # keys in the first step of the run.
        results.append(load_lines(wh, lines, products, customers, per_load=True,
                                  master_dims=(i == 0), track_revenue=track_revenue))
        log = spark.createDataFrame([(int(x),) for x in step], "load_id int").select(
            "load_id", F.current_timestamp().alias("applied_at"))
        wh.append("load_log", log.coalesce(1))
    return results


def load_reconciliation(staged: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Where every staged line of each weekly load goes when loads apply in order.

    Per load: staged = rejected + unmatched + duplicate + inserted + updated.
    A kept line (its key's first line within the load) is ``inserted`` when
    the load is the key's first, else ``updated``.
    """
    classified = classify_lines(staged, products, customers)
    per_status = classified.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched"),
        F.count_if(F.col("status") == "loadable").alias("_loadable"))
    keys = (classified.filter(F.col("status") == "loadable")
            .select("load_id", *SALE_KEY).distinct())
    first = F.min("load_id").over(Window.partitionBy(*SALE_KEY))
    kept = (keys.withColumn("_first", first)
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("_kept"),
                 F.count_if(F.col("load_id") == F.col("_first")).alias("inserted")))
    return (per_status.join(kept, "load_id", "left")
            .select("load_id", "staged", "rejected", "unmatched",
                    (F.col("_loadable") - F.coalesce("_kept", F.lit(0))).alias("duplicate"),
                    F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    (F.coalesce("_kept", F.lit(0)) - F.coalesce("inserted", F.lit(0)))
                    .alias("updated"))
            .orderBy("load_id"))
