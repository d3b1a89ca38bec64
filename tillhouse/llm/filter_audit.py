"""Show how quality filters interact: what each removes, alone and after the others.

Filters that overlap look stronger or weaker with their place in the order.  So
every document gets the combination of filters that it fails, the combinations
are counted, and all orders of the filters are read off these few counts.

Four filters look at one text.  The fifth fails a text that a smaller id also
has: the table is joined with itself, on hash and exact text, and keeps a row if
such a partner exists.  Only texts whose hash repeats take part in that join.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import new_run_dir

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """The bits of the filters that a text fails by itself.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    2 % of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, CAPITALS, ""))
    fails = {"A": n_words < 200, "B": 100 * n_distinct < 50 * n_words,
             "C": 100 * capitals > 2 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}
    bits = F.lit(0)
    for name, condition in fails.items():
        bits = bits + F.when(condition, BIT[name]).otherwise(0)
    return bits


def later_copies(rows: DataFrame) -> DataFrame:
    """``id, text_hash`` of the rows whose exact ``text`` also belongs to a smaller id."""
    repeated = rows.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    folder = new_run_dir(rows.sparkSession, "repeated-texts")
    rows.join(repeated, "text_hash", "left_semi").write.parquet(folder)
    texts = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    # One partner is enough, and the smallest id serves all: a text with very many copies is one row here.
    first = texts.groupBy("text_hash", "text").agg(F.min("id").alias("first_id"))
    same = (texts["text_hash"] == first["text_hash"]) & (texts["text"] == first["text"])
    return texts.join(first, same & (first["first_id"] < texts["id"]), "left_semi").select("id", "text_hash")


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Rows of each ``part`` and combination of failed filters (``fails``), with those labelled good or toxic.

    A null text is empty, a null part is the empty string.  A row without an id
    is no copy of another and has no labels.  Repeated rows count as often as
    they occur; labels that contradict each other count as set.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    failed = rows.select("id", "text_hash", text_failures(F.col("text")).alias("bits")).where("bits > 0").union(
        later_copies(rows.drop("part")).select("id", "text_hash", F.lit(BIT["E"])))
    combined = failed.groupBy("id", "text_hash").agg(F.bit_or("bits").alias("fails")).select(
        F.col("id").alias("failed_id"), F.col("text_hash").alias("failed_hash"), "fails")
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    found = rows.drop("text").join(
        combined, F.col("id").eqNullSafe(F.col("failed_id")) & (F.col("text_hash") == F.col("failed_hash")), "left")
    return found.join(marks, F.col("id") == F.col("labelled_id"), "left").groupBy(
        "part", F.coalesce("fails", F.lit(0)).alias("fails")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("good") == 1).alias("good"),
            F.count_if(F.col("toxic") == 1).alias("toxic"))


def order_report(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``kept``: rows left after the step.  ``removed``: rows that go here, ``good_lost``
    and ``toxic_lost`` of them.  ``redundant``: rows that fail but went earlier.
    ``unique_fails``: rows that fail no other filter.  ``shapley``: rows that the
    filter removes, summed over all orders.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": BIT[name], "earlier": sum(BIT[x] for x in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    rows = counts.select("*", F.inline(F.from_json(
        F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,earlier:int>>")))
    fails = F.col("fails").bitwiseAND(F.col("bit")) != 0
    gone = F.col("fails").bitwiseAND(F.col("earlier")) != 0

    def total(values: str | Column, condition: Column) -> Column:
        values = F.col(values) if isinstance(values, str) else values
        return F.sum(F.when(condition, values).otherwise(0)).cast("long")

    # A row that fails k filters goes to each of them in one k-th of the orders.
    share = F.col("n") * (F.lit(factorial(len(FILTERS))) / F.bit_count("fails")).cast("long")
    return rows.groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"), total("n", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def run_audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, source by source."""
    return order_report(failure_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                       spark.read.parquet(f"{tables_dir}/labels.parquet")))
