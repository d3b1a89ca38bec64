"""Find near copies by the bits of their SimHash fingerprints.

A fingerprint has 64 bits.  Cut into 16 segments, its set bits per segment make
a point in a grid.  Flipping one bit moves the point by one step, so the
Manhattan distance of two points never exceeds the number of differing bits.

Two fingerprints that differ in at most two bits have a common neighbour one
flip away from both, and so share a grid cell one step away from both.  The
grid join keeps only fingerprints that meet another one in such a cell.  Exact
verification then looks for the common neighbour itself.  It ties all
fingerprints around one neighbour to each other at once, so a large group of
similar texts is never spelled out as pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.texts import map_texts
from tillhouse.session import work_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
BITS = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64 majority bits over the hashes of a text's word shingles, as a signed long.

    Words are split at ASCII white space and A-Z is lower-cased.  A text of
    fewer words is one shingle; a text without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends[width - 1:])), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Blocks of 255 rows can be counted in single bytes.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def flips(bits: Column) -> Column:
    """The fingerprint itself and all that differ from it in one bit."""
    masks = [1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS)]
    return F.transform(F.lit([0, *masks]), lambda m: bits.bitwiseXOR(m))


def cell(bits: Column) -> Column:
    """The grid point: set bits of each 4-bit segment, packed in 4 bits each."""
    def half(x: Column) -> Column:  # 32 bits at a time, to stay clear of the sign
        pairs = x.bitwiseAND(F.lit(0x5555_5555)) + F.shiftright(x, 1).bitwiseAND(F.lit(0x5555_5555))
        return pairs.bitwiseAND(F.lit(0x3333_3333)) + F.shiftright(pairs, 2).bitwiseAND(F.lit(0x3333_3333))

    low, high = bits.bitwiseAND(F.lit(0xFFFF_FFFF)), F.shiftrightunsigned(bits, 32)
    return half(low) + F.shiftleft(half(high), 32)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints two or fewer bits apart.

    ``prints`` has one distinct fingerprint per row, in column ``bits``.  Not
    every close pair is listed, but each is connected through listed ones.
    """
    met = prints.select("bits", F.explode(F.array_distinct(F.transform(flips(F.col("bits")), cell))).alias("cell"))
    shared = met.groupBy("cell").agg(F.min("bits").alias("lo"), F.max("bits").alias("hi")).where("lo <> hi")
    close = met.join(shared.select("cell"), "cell", "left_semi")
    around = close.select("bits", F.explode(F.filter(
        flips(F.col("bits")), lambda x: cell(x) == F.col("cell"))).alias("neighbour"))
    # At most 65 distinct fingerprints lie around one neighbour.
    stars = around.groupBy("neighbour").agg(F.collect_set("bits").alias("members")).where(F.size("members") > 1)
    return stars.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    Texts link when their fingerprints differ in two or fewer bits, and links
    carry on from text to text.  ``component_id`` is the lowest id of the group.
    Texts without words have fingerprint zero and link like any other.
    Repeated rows give repeated results; other columns are ignored.
    """
    work_root(docs.sparkSession)
    prints = map_texts(docs, [id_col], text_col, "bits long",
                       lambda texts: [[simhash(t, shingle_words) for t in texts]]).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min(id_col).alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct.select("bits"))).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def run_group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return group_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
