"""Fingerprint a document as a sum of hashed paragraph vectors.

Every paragraph hashes to a vector of 128 bits.  A document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo 2**14, plus a lane that
counts paragraphs.  Order does not matter, and a paragraph can be added or
taken out without reading the rest of the text.  Because the lanes count bits,
two fingerprints also tell how alike their documents are.

Four lanes are packed in one long, 16 bits apart; lanes stay below 2**14, so a
sum of two never reaches its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANE_ONES = 0x0001_0001_0001_0001
LANE_MASK = 0x3FFF_3FFF_3FFF_3FFF
LANES = 128


def fingerprint(text: Column) -> Column:
    """The packed lanes (``array<long>``) of a text; null counts as empty.

    Paragraphs are the stretches between line breaks, empty ones included.  Each
    half of the lanes hashes the text from a seed of its own, so paragraphs that
    collide in one half still differ in the other.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def bit_sums(seed: int) -> Column:
        hashes = F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))
        return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda total, h: (total + F.call_function("shiftrightunsigned", h, i)
                              .bitwiseAND(F.lit(LANE_ONES))).bitwiseAND(F.lit(LANE_MASK))))

    count = F.size(paragraphs).cast("long").bitwiseAND(F.lit(2**14 - 1))
    return F.concat(F.array(count), bit_sums(1), bit_sums(2))


def add(left: Column, right: Column) -> Column:
    """The fingerprint of both documents' paragraphs together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(LANE_MASK)))


def remove(left: Column, right: Column) -> Column:
    """The fingerprint of ``left`` without the paragraphs of ``right``."""
    return F.zip_with(left, right, lambda a, b: (
        a + (F.lit(LANE_MASK) - b) + F.lit(LANE_ONES)).bitwiseAND(F.lit(LANE_MASK)))


def to_hex(packed: Column) -> Column:
    """The fingerprint as text, equal exactly when the lanes are equal."""
    return F.concat_ws("", F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")))


def _balances(packed: Column) -> Column:
    """Set minus unset bits of each lane: 128 numbers around zero."""
    half, full = 2**13, 2**14

    def lane(i: int) -> Column:
        def centred(word: Column) -> Column:
            count = F.shiftright(word, 16 * i).bitwiseAND(F.lit(full - 1))
            balance = (count * 2 - packed[0] + half + full).bitwiseAND(F.lit(full - 1)) - half
            return balance.cast("double")
        return F.transform(F.slice(packed, 2, LANES // 4), centred)

    return F.concat(*[lane(i) for i in range(4)])


def likeness(left: Column, right: Column) -> Column:
    """How much two documents share, from their fingerprints: 0 to 1.

    The cosine of the two balance vectors, not below 0: near the share of
    common paragraphs, with a standard error of about 0.09 for unrelated
    documents.  Equal fingerprints give exactly 1.
    """
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    a, b = _balances(left), _balances(right)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(norm > 0, dot(a, b) / norm).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def _range_block(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, by bisection."""
    table = F.array(*[F.lit(b) for b in bounds]) if len(bounds) < 2 else F.lit(bounds)
    low = F.lit(0)
    span = 1 << len(bounds).bit_length()

    def halve(found: Column, step: Column) -> Column:
        probe = found + step
        inside = probe <= len(bounds)
        return F.when(inside & (F.get(table, probe - 1) < value), probe).otherwise(found)

    steps = [s for k in range(span.bit_length()) if (s := span >> k)]
    return F.aggregate(F.lit(steps), low, halve)


def with_next_document(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Give each row the ``columns`` of the next row by descending id, as ``next_*``.

    The row with the lowest id gets those of the highest.  Null ids come last;
    rows that share an id follow each other in order of ``columns``.

    Ids are cut into ranges of about equal row counts.  The first row of each
    range also travels to the range before it, so that each range is complete
    by itself and the texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.select(F.percentile_approx(key, shares, 100 * parts)).first()[0]
    bounds = sorted(set(bounds or [0]))
    block = _range_block(key, bounds)
    order = [F.col("range_key").desc(), *[F.col(c) for c in columns]]
    # One small row per range: its highest id.
    tops = {r[0]: r[1] for r in docs.groupBy(block.alias("b")).agg(F.max(key)).collect()}
    if not tops:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    used = sorted(tops)
    receiver = {b: used[(i + 1) % len(used)] for i, b in enumerate(used)}
    top_of = F.lit([tops.get(b) if b in tops else 2**63 - 1 for b in range(len(bounds) + 1)])
    receiver_of = F.lit([receiver.get(b, 0) for b in range(len(bounds) + 1)])

    keyed = docs.withColumn("range_key", key).withColumn("range_block", block)
    is_top = F.get(top_of, F.col("range_block")) == F.col("range_key")
    homes = F.when(is_top, F.array(
        F.struct(F.col("range_block").alias("home"), F.lit(False).alias("guest")),
        F.struct(F.get(receiver_of, F.col("range_block")).alias("home"), F.lit(True).alias("guest")),
    )).otherwise(F.array(F.struct(F.col("range_block").alias("home"), F.lit(False).alias("guest"))))
    placed = keyed.select("*", F.explode(homes).alias("place")).select("*", "place.*")
    window = Window.partitionBy("home").orderBy("guest", *order)
    follow = [F.lead(c).over(window).alias(f"next_{c}") for c in columns]
    return (placed.select(*docs.columns, "guest", *follow).where(~F.col("guest")).drop("guest"))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, an edited version of it and its neighbour.

    The edit replaces the last half of the characters by the start of the next
    document (descending id).  One row per input row: the id, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the document to
    its edited text (``near_edited``) and to the next document (``near_next``).
    Null texts count as empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = docs.select(F.col(id_col), text.alias("text")).withColumn("lanes", fingerprint(F.col("text")))
    paired = with_next_document(prints, id_col, ["text", "lanes"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    return (paired
            .withColumn("n_chars", n_chars.cast("long"))
            .withColumn("edited", edited)
            .withColumn("edited_lanes", fingerprint(F.col("edited")))
            .select(id_col, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    to_hex(F.col("lanes")).alias("fingerprint"),
                    to_hex(F.col("edited_lanes")).alias("edited_fingerprint"),
                    likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                    likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next")))


def run_compare_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
