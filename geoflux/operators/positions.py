"""Dense row positions ``0..n-1`` in key order, without a global window.

A window with no partitioning would pull every row into one task.  Instead
the rows are range-sorted across all tasks, each row gets
``monotonically_increasing_id`` (task index in the high bits, row index in
the low 33 bits), and the sorted rows are written once to the shared folder
so later reads see exactly the same numbering.  One small aggregate then
counts rows per (task, group); a running sum over those counts gives each
task's starting offset.  The offsets table has at most one row per task and
group, and is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.session import run_dir

LOW_BITS = 33
LOW_MASK = (1 << LOW_BITS) - 1

# Largest offsets table that is broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven to hold at most ``limit`` rows."""
    rows = small.limit(limit + 1).count()
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on=on, how=how)


def number_rows(spark: SparkSession, df: DataFrame, order_col: str,
                group_col: str | None = None, path: str | None = None) -> DataFrame:
    """Add ``pos`` (0-based rank by ``order_col`` within ``group_col``) and ``n`` (group size).

    ``order_col`` must be unique within a group.  The sorted rows are
    written under ``path`` (a fresh folder under the shared folder when not
    given), which also cuts the lineage for later jobs.
    """
    keys = ([group_col] if group_col else []) + [order_col]
    path = path or run_dir(spark, "positions")
    (df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
       .write.mode("errorifexists").parquet(path))
    return positions_from(spark, path, group_col)


def positions_from(spark: SparkSession, path: str, group_col: str | None = None) -> DataFrame:
    """Positions of rows written sorted with ``_mid`` by :func:`number_rows` under ``path``."""
    staged = spark.read.parquet(path)
    gcols = [group_col] if group_col else []
    part = F.shiftright("_mid", LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit(LOW_MASK))
    blocks = (staged.groupBy(part.alias("_part"), *gcols)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min(local).alias("_first")))
    w = Window.partitionBy(*gcols).orderBy("_part")
    blocks = (blocks
              .withColumn("_before", F.coalesce(
                  F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*gcols))))
    if group_col:
        joined = join_small(staged.withColumn("_part", part), blocks, on=["_part", *gcols])
    else:
        # Without groups there is one offsets row per task of the sort.
        joined = staged.withColumn("_part", part).join(F.broadcast(blocks), "_part")
    return (joined.withColumn("pos", F.col("_before") + local - F.col("_first"))
            .drop("_mid", "_part", "_cnt", "_first", "_before"))
