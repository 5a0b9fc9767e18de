"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroweek.llm.batches import per_key, stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links each node's neighbours and itself to the smallest of them.

    ``links`` holds (node, other). Smallest neighbours are aggregated before they are joined
    back, and that join may be split, so a node with very many links is never gathered in one place.
    """
    smallest = per_key(links, "node", F.min("other").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node that isn't a root.

    ``links`` has two columns of one comparable type; order, repeats and links to itself
    don't matter. Alternates two steps until nothing changes, which takes a number of steps
    logarithmic in the size of the largest component: every node links its larger neighbours
    to its smallest neighbour, then every node links its smaller neighbours and itself to
    the smallest of them.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root"))
        before = state
        both = edges.union(edges.select("other", "node"))
        larger = (_to_smallest(both).filter(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        found = _to_smallest(larger)
        smaller = (found.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
                   .union(found.select("node", "smallest")).filter(F.col("node") != F.col("other")).distinct())
        edges = stored(smaller, "links")
