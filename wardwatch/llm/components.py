"""Connected components of a graph held in a DataFrame of links.

Alternates two steps until the links stop changing.  The large-star step
links each node's larger neighbours to its smallest neighbour; the small-star
step does so for its smaller neighbours.  Every component ends as a star
around its smallest node, after about log(nodes) rounds.  Each round is
written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    # Written first: two plain inputs let Spark split the join at a busy node.
    smallest = cut(_to_smallest(both))
    return (both.where("other > node").join(smallest, "node")
                .select(F.col("other").alias("node"), F.col("smallest").alias("other"))
                .where("node != other").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = (links.join(smallest, "node").where("other != smallest")
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")))
    return moved.union(smallest).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node each linked node can reach, itself left out.

    ``links`` has two columns of one type; direction, repeats, nulls and links
    to itself don't matter.  Nodes that are their own root aren't listed.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("root"))
        state = now
        links = cut(_small_star(_large_star(links)))
