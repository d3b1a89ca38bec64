"""Loading the master and transaction feeds from CSV text files.

Text files have one header line and fields bound by position; extra trailing
fields are ignored and quoted fields may contain commas, quotes and line breaks.
A feed may come as several files; its order is that of the numbers in their
names, then of the lines.  A master row whose
number does not parse is set aside with reason ``bad_number`` (before the
other checks); a transaction file with any unreadable number or missing field
is refused as a whole, and nothing is staged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators import ingest
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.staging import FeedRefused, stage_transactions


CSV_OPTIONS = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
ROWS_BITS = 33  # monotonically_increasing_id counts a task's rows in its low 33 bits


def _file_order(path: str) -> list:
    """Numbers in a file name compare as numbers: ``part-10`` comes after ``part-9``."""
    return [int(part) if part.isdigit() else part for part in re.split(r"([0-9]+)", path.rsplit("/", 1)[-1])]


def _read_in_order(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV feed with ``position``, which grows with file number and line."""
    feed = read_feed(spark, path, schema, fmt="csv", with_file=True, **CSV_OPTIONS)
    files = sorted({r[0] for r in feed.select("_file").distinct().collect()}, key=_file_order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROWS_BITS) - 1))
    rank = F.array_position(F.lit(files or [""]), F.col("_file"))
    return feed.withColumn("position", F.shiftleft(rank, ROWS_BITS) + row).drop("_file")


def _bad_number(feed: DataFrame, numeric: list[str]) -> Column:
    bad = F.lit(False)
    for c in numeric:
        bad = bad | (F.col(c).isNull() & F.col(f"{c}_text").isNotNull()
                     & (F.trim(F.col(f"{c}_text")) != ""))
    return bad


def _numeric(schema) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.typeName() != "string"]


def ingest_products_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(accepted products, rejects with reason) from a product CSV file."""
    feed = read_feed(spark, path, schemas.PRODUCT_FEED, fmt="csv", **CSV_OPTIONS)
    bad = _bad_number(feed, _numeric(schemas.PRODUCT_FEED))
    columns = [f.name for f in schemas.PRODUCT_FEED.fields]
    typed = feed.filter(~bad).select(*columns)
    ingest.require_unique(typed.filter(F.col("product_id").isNotNull()), "product_id",
                          "product CSV feed")
    number_rejects = feed.filter(bad).select(*columns, F.lit("bad_number").alias("reason"))
    return (ingest.accepted_products(typed),
            ingest.product_rejects(typed).unionByName(number_rejects))


def ingest_customers_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(accepted customers, rejects) from customer CSV files of id, name, gender.

    Feed order becomes ``ingest_seq``, so the first valid row of an id wins as
    with other feeds.
    """
    feed = _read_in_order(spark, path, schemas.CUSTOMERS)
    bad = _bad_number(feed, ["customer_id"])
    ordered = feed.withColumnRenamed("position", "ingest_seq")
    typed = ordered.filter(~bad).select("ingest_seq", "customer_id", "customer_name", "gender")
    number_rejects = ordered.filter(bad).select(
        "ingest_seq", F.lit(None).cast("bigint").alias("customer_id"), "customer_name",
        "gender", F.lit("bad_number").alias("reason"))
    return (ingest.accepted_customers(typed),
            ingest.customer_rejects(typed).unionByName(number_rejects))


def stage_transactions_csv(spark: SparkSession, path: str, staging_path: str,
                           load_id: int) -> tuple[DataFrame, int]:
    """Stage transaction CSV files (order, date text, product, quantity, customer).

    Any unreadable number refuses all files before anything is written; an empty
    order id or date only sets its line aside later.  Lines get the given
    ``load_id``, the staging time and an ``ingest_seq`` that follows load, file
    and line, so later loads always come after earlier ones.
    """
    text_schema = schemas.StructType(schemas.TXN_LINES.fields[1:6])
    feed = _read_in_order(spark, path, text_schema)
    if not feed.where(_bad_number(feed, _numeric(text_schema))).isEmpty():
        raise FeedRefused("a transaction line has an unreadable number; nothing staged")
    # 15 bits for files leave 15 for loads.
    lines = feed.select(
        (F.lit(load_id).cast("long") * (1 << (ROWS_BITS + 15)) + F.col("position")).alias("ingest_seq"),
        "order_id", F.coalesce("transaction_date", F.lit("")).alias("transaction_date"),
        "product_id", "quantity", "customer_id",
        F.lit(load_id).cast("int").alias("load_id"), F.current_timestamp().alias("staged_at"))
    return stage_transactions(spark, lines, staging_path)
