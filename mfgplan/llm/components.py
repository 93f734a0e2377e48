"""Connected components of a graph given as a table of links, without gathering it anywhere.

Alternates two steps until nothing changes (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): every node's larger neighbours are linked to its smallest neighbour, then every node's
smaller neighbours are. The links end as stars around each component's smallest node, after a number of
steps that grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.frames import materialise


def _relink(neighbours: DataFrame, larger: bool, tasks: int | None) -> DataFrame:
    """Links each node's neighbours on one side, and the node itself, to the smallest of them. With ``tasks``, that many
    tasks do the work."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("lowest")).select(
        F.col("node").alias("of"), F.least("node", "lowest").alias("root"))
    joined = neighbours.join(lowest, F.col("node") == F.col("of"))
    moved = joined.filter("other > node") if larger else joined
    relinked = (moved.select(F.col("other").alias("node"), F.col("root").alias("other"))
                .union(lowest.select(F.col("of"), "root")).filter("node > other"))
    return (relinked.coalesce(tasks) if tasks else relinked).distinct()


def components(links: DataFrame, links_per_task: int | None = None) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; null ends and links to oneself are ignored. Returns
    node and root; a root has a row of its own. No links give an empty result. Where links are few and shuffle partitions
    many, ``links_per_task`` keeps the search to as many tasks as the links need.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialise(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    tasks = stars.count() // links_per_task + 1 if links_per_task else None
    state = None
    while True:
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        both = both.coalesce(tasks) if tasks else both
        stars = materialise(_relink(_relink(both, True, tasks), False, tasks))
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    return stars.select("node", F.col("other").alias("root")).union(
        stars.select("other", "other").distinct())
