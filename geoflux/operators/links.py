"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.operators.nearest import written


def _to_least(pairs: DataFrame, keep) -> DataFrame:
    """For the neighbours of every node that ``keep`` selects: a link to the least of the node and all its neighbours."""
    hubs = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("hub"))
    moved = pairs.where(keep).join(hubs, "node").select(F.col("other").alias("node"), F.col("hub").alias("other"))
    return moved.unionByName(hubs.withColumnRenamed("hub", "other")).where("node > other").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``node, other``) that isn't the least of its group, its root.

    Links are moved in turns: larger neighbours, then smaller ones, go to the least node in reach.
    Long chains so shrink by more than one link a turn, and only stars around the roots are left.
    """
    current = written(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                      .where("node > other").distinct(), "node-links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.withColumnRenamed("other", "root")
        seen = state
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        current = written(_to_least(_to_least(both, F.col("other") > F.col("node")), F.lit(True)), "node-links")
