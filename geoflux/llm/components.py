"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.llm.storage import saved


# Links in a file, at least, where there are more files than tasks can run at once.
FILE_LINKS = 500_000


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node ``a`` and its smaller neighbours ``b`` to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.withColumnRenamed("root", "b")).filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that is not the smallest of its component.

    Each pass links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until only stars are left.  The number of passes grows
    with the logarithm of the longest path.
    """
    current = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(),
                    "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("k", "m").alias("root"))
        large = (both.filter("b > a").join(larger, F.col("a") == F.col("k"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        # A pass leaves about as many links as it found, mostly few for the number of shuffled parts.
        files = max(links.sparkSession.sparkContext.defaultParallelism, state[0] // FILE_LINKS)
        current = saved(_smaller_to_smallest(large).coalesce(files), "links")
