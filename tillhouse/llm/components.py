"""Connected components of an undirected graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on an edge; root is the component's lowest node.

    ``edges`` has two columns of the same type, in either direction; loops and
    repeats do no harm.  Every pass ties each node's higher neighbours, then its
    lower ones, to the lowest node it knows, until nothing changes: the number
    of passes grows with the logarithm of the graph.  Lowest neighbours are
    pre-aggregated, and a node with very many neighbours is joined, never
    gathered.
    """
    work_root(edges.sparkSession)
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")).union(
                links.select("low", "low").distinct())
        before = state
        links = _to_lowest(_to_lowest(links, both_ways=True), both_ways=False).checkpoint()


def _to_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours on one side to its lowest neighbour.

    ``both_ways``: the higher neighbours, to the lowest of all; otherwise the
    node itself and its lower neighbours, to the lowest of those.
    """
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        around = around.union(links.select("low", "high"))
    lowest = around.groupBy("node").agg(F.min("other").alias("m"))
    met = around.join(lowest.select("node", F.least("node", "m").alias("m")), "node")
    if both_ways:
        moved = met.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("m").alias("low"))
    else:
        moved = met.select(F.col("other").alias("high"), F.col("m").alias("low")).union(
            lowest.select("node", "m"))
    return moved.where(F.col("high") != F.col("low")).distinct()
