"""Split rows over shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  Adding a
shard moves only the rows that the new shard takes over, and no table of shard
positions is kept anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import work_root

# A key jumps about ln(shards) times.  Jumps past this many are not followed:
# that keeps the law exact for every shard count and changes no real balance.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of ``key``; null keys share one shard.

    From shard ``b`` the key next moves when the shard count passes
    ``floor((b + 1) / u)``, where ``u`` in (0, 1] is a hash of key and ``b``.
    The last move below ``shards`` is the answer, so a larger count can only
    send the key to one of the added shards.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if shards == 1:
        return F.lit(0)

    def move(shard: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(2**53))
        target = F.floor((shard + 1) / u)
        return F.when(target < shards, target).otherwise(shard)

    steps = F.sequence(F.lit(1), F.lit(min(shards - 1, MAX_JUMPS)))
    return F.aggregate(steps, F.lit(0).cast("long"), move).cast("int")


def with_slots(placed: DataFrame, shard_col: str = "shard", position_col: str = "position") -> DataFrame:
    """Number each shard's rows 0, 1, 2, … in a new column ``slot``.

    ``position_col`` must be unique and come from ``monotonically_increasing_id``
    on a table that is already written, so its upper bits name a bounded block
    of rows.  Rows are numbered inside their block, then shifted by the rows of
    earlier blocks: no task ever holds a whole shard.
    """
    blocks = placed.withColumn("block", F.shiftright(position_col, 33))
    sizes = blocks.groupBy(shard_col, "block").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.selectExpr(
        shard_col, "block",
        f"sum(rows) OVER (PARTITION BY {shard_col} ORDER BY block) - rows AS before")
    numbered = blocks.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {shard_col}, block ORDER BY {position_col}) - 1 AS local")
    return (numbered.join(before, [shard_col, "block"])
            .withColumn("slot", (F.col("before") + F.col("local")).cast("long"))
            .drop("block", "before", "local", position_col))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Place every document; return ids, sizes and places, not the texts.

    One row per input row: the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``law`` (always ``key``: id and shard count decide), ``shard``, ``slot``
    (gapless from 0 within a shard) and ``grown_shard``, the shard under one
    shard more.  A null text counts as empty.  Repeated ids meet in one shard
    under different slots.  Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    work_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("position"))
    # Written once, so that a lost executor cannot change the positions.
    out = with_slots(placed.checkpoint())
    return out.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 shards."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 16)
