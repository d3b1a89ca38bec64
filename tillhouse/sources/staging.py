"""Staging the transaction feed.

Staging copies the feed unchanged (duplicates, null order ids and unchecked
date text stay) into the staging table.  The load is all or nothing: a line
with a null required field refuses the whole feed before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.sources.feeds import read_table

REQUIRED = ("transaction_date", "product_id", "quantity", "customer_id")


class FeedRefused(ValueError):
    """Raised when a feed breaks a rule that refuses the whole load."""


def count_unreadable(feed: DataFrame, required=REQUIRED) -> int:
    """Lines of the feed with a null required field (one pass, one row back)."""
    broken = F.lit(False)
    for name in required:
        broken = broken | F.col(name).isNull()
    return feed.select(F.count_if(broken).alias("n")).first()["n"]


def stage_transactions(spark: SparkSession, feed: DataFrame, staging_path: str) -> tuple[DataFrame, int]:
    """Append the feed to the staging table and return (staged table, staged rows).

    Raises :class:`FeedRefused` before writing when any line has a null
    transaction_date, product_id, quantity or customer_id.
    """
    feed = feed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TXN_LINES.fields])
    bad = count_unreadable(feed)
    if bad:
        raise FeedRefused(f"{bad} staged lines have an unreadable required field; nothing staged")
    observed = Observation("staged_rows")
    feed.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(staging_path)
    staged = read_table(spark, staging_path, schemas.TXN_LINES)
    return staged, observed.get["rows"]
