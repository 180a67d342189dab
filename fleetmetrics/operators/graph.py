"""Connected components of undirected graphs, for graphs of any size and diameter.

Each round points every node's larger neighbours, then its smaller ones, at the smallest
node around it. Components shrink to stars around their smallest node in a number of
rounds that grows with the logarithm of their size, so a long chain is no problem. A round
holds only the edges, one row each, and never gathers a node's neighbours in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _point(edges: DataFrame, closer: Column) -> DataFrame:
    """Replace each node's edges with edges from its neighbours to the smallest node near it.

    ``edges`` holds ``src, dst``; ``closer`` selects the neighbours that are pointed anew.
    """
    nearest = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_nearest"))
    moved = edges.join(nearest, "src").filter(closer)
    return moved.select(F.col("dst").alias("src"), F.col("_nearest").alias("dst"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _state(edges: DataFrame) -> tuple:
    digest = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge to another one.

    ``edges`` has the columns ``src`` and ``dst`` of one orderable type; direction, repeats
    and loops don't matter. ``root`` is the smallest node of the component, also for the
    root itself. The session needs a checkpoint folder.
    """
    edges = edges.select("src", "dst").filter("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        larger = _point(_both_ways(edges), F.col("dst") > F.col("src")).filter("src != dst").distinct()
        # Edges now run from larger to smaller nodes; the node itself joins its smaller neighbours.
        nearest = larger.groupBy("src").agg(F.min("dst").alias("_nearest"))
        smaller = larger.join(nearest, "src").select(F.col("dst").alias("src"), F.col("_nearest").alias("dst"))
        edges = smaller.unionByName(nearest.select("src", F.col("_nearest").alias("dst"))).filter("src != dst")
        edges = edges.distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(roots)
