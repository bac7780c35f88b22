"""Connected components of links between ids, however long their chains are.

Every round replaces links by links to the smallest neighbour, once from the
larger and once from the smaller end (the "large star" and "small star" of
Kiveris et al., 2014).  Components turn into stars around their smallest node
within a number of rounds that follows the logarithm of the longest chain.
Each round is checkpointed to the session's shared folder, so lineage stays
short and a lost executor costs one round at most.  A node with very many
links is no bottleneck: its smallest neighbour is a partial aggregate, and the
join that spreads it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.session import checkpoint_dir


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another; ``component`` is the smallest node it reaches.

    Links with a null end, from a node to itself and repeated ones change nothing.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    state = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        state = digest
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_least(both), "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
            .distinct()
        )
        low = _least(large)
        small = large.join(low, "node").where(F.col("other") != F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = small.unionByName(low.select("node", F.col("low").alias("other"))).distinct().checkpoint()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(kind, node, component)`` for every node of the ``left``-``right`` edges.

    ``kind`` is ``anon`` for ``left`` values and ``link`` for ``right`` values;
    ``component`` is the smallest ``right`` value connected to the node.
    """
    named = edges.select(F.concat(F.lit("1"), F.col(left)).alias("a"), F.concat(F.lit("0"), F.col(right)).alias("l"))
    found = connected_components(named, "a", "l")
    return found.select(
        F.when(F.col("node").startswith("1"), "anon").otherwise("link").alias("kind"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(component, 2)").alias("component"),
    )
