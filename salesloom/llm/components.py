"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``. Returns node, root; a node
    that is its own root has no row. Alternates two rewirings that keep the
    components and shorten all paths: every node's larger neighbours, then its
    smaller ones, are tied to its smallest neighbour. Each takes one partial
    aggregation and one join, so a node with very many edges is no obstacle.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, seen = staged(ordered.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return links
        seen = tuple(state)
        both = links.union(links.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = both.join(least, "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("root")).distinct()
        larger = staged(larger, "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        links = staged(
            larger.join(least, "node")
            .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                    F.col("least").alias("root")).distinct(), "links")
