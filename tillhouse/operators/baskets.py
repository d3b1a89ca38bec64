"""Products bought together: basket pairs, affinity, frequent sets and rules.

Pairs are formed with an equi-join on ``order_id`` plus the condition
``product_a < product_b`` (never a cross join).  The work per order grows with
the square of its line count, which is what the pair list itself holds; for
counts, each order is first reduced to one row per product with its row
multiplicity, so repeated rows multiply instead of pairing one by one.  A huge
order becomes a skewed join partition that adaptive execution splits.

Frequent product sets are mined level by level (Apriori) with DataFrame joins:
a set of size k+1 is found by extending a frequent k-set occurring in an order
with a larger frequent product of the same order; only sets meeting the
support threshold are extended further.  Supports are exact counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import work_root

MIN_SUPPORT_ORDERS = 5
MIN_SUPPORT_SHARE = 0.001
MIN_CONFIDENCE = 0.2
MAX_SET_SIZE = 4


def basket_pairs(fact: DataFrame) -> DataFrame:
    """Every pair of fact rows of one order with the first product id lower."""
    a = fact.select("order_id", F.col("product_id").alias("product_id_a"),
                    F.col("customer_id").alias("customer_id_a"))
    b = fact.select("order_id", F.col("product_id").alias("product_id_b"),
                    F.col("customer_id").alias("customer_id_b"))
    return (a.join(b, "order_id").filter(F.col("product_id_a") < F.col("product_id_b"))
             .select("order_id", "product_id_a", "customer_id_a", "product_id_b",
                     "customer_id_b"))


def product_pair_counts(fact: DataFrame) -> DataFrame:
    """Row pairs sharing an order, counted per (product_id_a < product_id_b)."""
    per = fact.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    a = per.select("order_id", F.col("product_id").alias("product_id_a"), F.col("m").alias("ma"))
    b = per.select("order_id", F.col("product_id").alias("product_id_b"), F.col("m").alias("mb"))
    return (a.join(b, "order_id").filter(F.col("product_id_a") < F.col("product_id_b"))
             .groupBy("product_id_a", "product_id_b")
             .agg(F.sum(F.col("ma") * F.col("mb")).cast("bigint").alias("pair_count")))


def product_affinity(fact: DataFrame, dim_product: DataFrame, k: int = 5, first_names: int = 100) -> DataFrame:
    """The k product-name pairs with the most row pairs in the same order.

    Names are taken for the lower and the higher id as they are (not
    reordered); ties are broken by the names in binary order.

    Most pairs are never formed.  A name can't be in more row pairs with any
    other than its rows, each times the most rows that a name has in its order.
    The ``first_names`` names with the highest such bounds are paired first.  Of
    the others, only those whose bound reaches the k-th best pair found can
    change the result.
    """
    work_root(fact.sparkSession)
    rows = (fact.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
            .join(dim_product.select("product_id", "product_name"), "product_id"))
    named = rows.groupBy("order_id", "product_name").agg(F.sum("m").alias("rows"))
    most = named.groupBy("order_id").agg(F.max("rows").alias("most"))
    bounds = (named.join(most, "order_id").groupBy("product_name")
              .agg(F.sum(F.col("rows") * F.col("most")).alias("bound")).checkpoint())
    first = bounds.orderBy(F.col("bound").desc(), "product_name").limit(first_names)
    best = [r.pair_count for r in _top_name_pairs(rows, first, k).collect()]
    least = best[-1] if len(best) == k else 0
    return _top_name_pairs(rows, bounds.where(F.col("bound") >= least), k)


def _top_name_pairs(rows: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """The k best pairs among some names; ``rows`` has each order's products with name and number of rows."""
    some = rows.join(names.select("product_name"), "product_name", "left_semi")
    a, b = (some.select("order_id", *[F.col(c).alias(f"{c}_{side}") for c in ("product_id", "product_name", "m")])
            for side in "ab")
    pairs = (a.join(b, "order_id").where("product_id_a < product_id_b")
             .groupBy(F.col("product_name_a").alias("product_a"), F.col("product_name_b").alias("product_b"))
             .agg(F.sum(F.col("m_a") * F.col("m_b")).cast("bigint").alias("pair_count")))
    return pairs.orderBy(F.col("pair_count").desc(), "product_a", "product_b").limit(k)


def support_threshold(n_orders: int) -> int:
    return max(MIN_SUPPORT_ORDERS, math.ceil(MIN_SUPPORT_SHARE * n_orders))


def _baskets(fact: DataFrame) -> DataFrame:
    return fact.select("order_id", "product_id").distinct()


def frequent_sets(fact: DataFrame, min_support: int | None = None,
                  max_size: int = MAX_SET_SIZE) -> tuple[DataFrame, DataFrame, int]:
    """Frequent product sets of size 1..max_size and the order count.

    Returns ``(sets, singles, n_orders)``: ``sets`` has ``products`` (ascending
    ids), ``set_size`` and ``support`` for sizes 2..max_size; ``singles`` has
    the support of every product.  ``min_support`` defaults to
    max(5, ceil(0.001 x orders)).
    """
    work_root(fact.sparkSession)
    baskets = _baskets(fact).persist()
    try:
        n_orders = baskets.select("order_id").distinct().count()
        t = support_threshold(n_orders) if min_support is None else min_support
        # Supports are small (one row per product or frequent set); reliable
        # checkpoints cut their lineage so later levels never recompute earlier ones.
        singles = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
                   .checkpoint())
        frequent_items = singles.filter(F.col("support") >= t).select("product_id")
        items = baskets.join(frequent_items, "product_id", "left_semi")

        a = items.select("order_id", F.col("product_id").alias("p"))
        b = items.select("order_id", F.col("product_id").alias("q"))
        occ = (a.join(b, "order_id").filter(F.col("p") < F.col("q"))
               .select("order_id", F.array("p", "q").alias("products"),
                       F.col("q").alias("last")))
        levels = []
        for size in range(2, max_size + 1):
            if size > 2:
                ext = items.select("order_id", F.col("product_id").alias("q"))
                occ = (occ.join(ext, "order_id").filter(F.col("q") > F.col("last"))
                       .select("order_id", F.concat("products", F.array("q")).alias("products"),
                               F.col("q").alias("last")))
            support = (occ.groupBy("products").agg(F.count(F.lit(1)).alias("support"))
                       .filter(F.col("support") >= t)).checkpoint()
            levels.append(support.select("products", F.lit(size).alias("set_size"), "support"))
            if size < max_size:
                occ = occ.join(support.select("products"), "products", "left_semi")
    finally:
        baskets.unpersist()
    sets = levels[0]
    for lvl in levels[1:]:
        sets = sets.unionByName(lvl)
    return sets, singles, n_orders


def association_rules(sets: DataFrame, singles: DataFrame, n_orders: int,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (S without y) -> y for every frequent set S and product y in S.

    confidence = support(S) / support(antecedent); lift = confidence /
    (support({y}) / orders).  The antecedent of a frequent set is itself
    frequent, so its support is read from the same tables.
    """
    single_sets = singles.select(F.array("product_id").alias("antecedent"),
                                 F.col("support").alias("ante_support"))
    multi_sets = sets.select(F.col("products").alias("antecedent"),
                             F.col("support").alias("ante_support"))
    ante = single_sets.unionByName(multi_sets)
    rules = (sets.select("products", "support", F.explode("products").alias("consequent"))
             .withColumn("antecedent", F.array_remove("products", F.col("consequent")))
             .join(ante, "antecedent")
             .join(singles.select(F.col("product_id").alias("consequent"),
                                  F.col("support").alias("cons_support")), "consequent"))
    confidence = F.col("support").cast("double") / F.col("ante_support").cast("double")
    lift = F.col("confidence") / (F.col("cons_support").cast("double") / F.lit(float(n_orders)))
    return (rules.withColumn("confidence", confidence)
                 .filter(F.col("confidence") >= F.lit(min_confidence))
                 .withColumn("lift", lift)
                 .select("antecedent", "consequent", "support", "confidence", "lift"))
