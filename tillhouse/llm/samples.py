"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_STEPS = 2**30


def sample_per_label(rows: DataFrame, columns: list[str], label_col: str, limit: int) -> DataFrame:
    """``columns``, ``label`` and ``place`` of at most ``limit`` rows of each label, those of lowest hash of the columns.

    The labels are counted first.  Then only about twice the wanted rows of each
    label are compared, however many there are.  ``place`` counts from 1 in each label.
    """
    hashed = rows.select(*columns, F.col(label_col).alias("label"),
                         F.pmod(F.xxhash64(*columns), F.lit(HASH_STEPS)).alias("h"))
    counts = hashed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per label: a model learns every label, so there are few.
    near = hashed.join(F.broadcast(counts), "label").where(F.col("h") / HASH_STEPS * F.col("n") <= 2 * limit)
    order = Window.partitionBy("label").orderBy("h", *columns)
    return (near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
            .select(*columns, "label", "place"))
