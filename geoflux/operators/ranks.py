"""Rows at chosen ranks without sorting the whole table.

Given rank ranges per group (``[lo, hi)`` positions in id order), this finds
exactly the rows at those ranks.  An index, made in one pass over the ids and
kept for later calls, counts each group's rows per bucket of ids, so it tells
which ids can have the wanted ranks.  Only those are read: their limits stand as
plain numbers in the filter, and Parquet skips the row groups outside them.

Where a range's buckets hold more than ``extract_limit`` rows, they are cut into
smaller buckets and counted again.  Ids are unique within a group, so every pass
shrinks the span about ``buckets``-fold.  The rows left are ranked exactly with a
window whose partitions are bounded by that limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.operators.positions import join_small

BUCKETS = 1024
EXTRACT_LIMIT = 100_000
# Buckets of ids that the index counts per group.
INDEX_BUCKETS = 16_384
# Largest number of ranges handled per call (they travel as a broadcast table).
RANGE_LIMIT = 100_000
# Spans of ids named in a filter; beyond it, those with the smallest gaps are read as one.
NAMED_SPANS = 32

RANGE_SCHEMA = "_g string, _r int, _lo bigint, _hi bigint, _id_lo bigint, _id_hi bigint, _below bigint"


def rank_index(rows: DataFrame, spans: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Per group and bucket of ids ``_g, _from, _to, _first, _last``: the ids it may hold and the ranks it does.

    ``rows`` have ``_g`` and ``_id``; ``spans`` has each group's lowest and highest id, ``_id_lo`` and ``_id_hi``.
    """
    width = F.expr(f"CAST((CAST(_id_hi AS DECIMAL(21,0)) - CAST(_id_lo AS DECIMAL(21,0))) DIV {buckets} + 1 AS BIGINT)")
    located = join_small(rows.select("_g", "_id"), spans.select("_g", "_id_lo", "_id_hi", width.alias("_w")), "_g")
    return _bucket_ranks(located, ["_g"])


def _bucket_ranks(located: DataFrame, keys: list[str], below: str = "0") -> DataFrame:
    """Count rows per key and bucket of their ``_id_lo.._id_hi`` and add up the counts; the first rank is ``below``."""
    counted = (located.groupBy(*keys, "_id_lo", "_id_hi", "_w", _bucket_of().alias("_b"))
               .agg(F.count(F.lit(1)).alias("_c"), F.first(F.expr(below)).alias("_below")))
    before = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_below") + F.coalesce(before, F.lit(0))
    start = "CAST(_id_lo AS DECIMAL(21,0)) + CAST(_b AS DECIMAL(21,0)) * _w"
    return counted.select(*keys, F.expr(f"CAST({start} AS BIGINT)").alias("_from"),
                          F.expr(f"CAST(least({start} + _w - 1, CAST(_id_hi AS DECIMAL(21,0))) AS BIGINT)").alias("_to"),
                          first.alias("_first"), (first + F.col("_c")).alias("_last"))


def _covering(ranked: DataFrame) -> list[tuple[tuple, int]]:
    """For each range, the span of the buckets that hold its ranks (as in ``RANGE_SCHEMA``) and their number of rows."""
    found = (ranked.where((F.col("_last") > F.col("_lo")) & (F.col("_first") < F.col("_hi")))
             .groupBy("_g", "_r", "_lo", "_hi")
             .agg(F.min("_from"), F.max("_to"), F.min("_first"), F.sum(F.col("_last") - F.col("_first"))).collect())
    return [(tuple(r)[:7], r[7]) for r in found]


def within_spans(ranges: list[tuple], limit: int = NAMED_SPANS) -> Column:
    """Whether ``_id`` is in one of the ranges' spans of ids, as plain comparisons that reach the scan."""
    spans = []
    for low, high in sorted((r[4], r[5]) for r in ranges):
        if spans and low <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    # Only the widest gaps between spans are left out.
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[:limit - 1]
    edges = [0, *sorted(gaps), len(spans)]
    named = [(spans[a][0], spans[b - 1][1]) for a, b in zip(edges, edges[1:])]
    return reduce(Column.__or__, [F.col("_id").between(low, high) for low, high in named])


def rows_at_ranks(spark: SparkSession, rows: DataFrame, ranges: list[tuple[str, int, int]],
                  group_col: str = "_g", id_col: str = "_id", buckets: int = BUCKETS,
                  extract_limit: int = EXTRACT_LIMIT, index: DataFrame | None = None) -> DataFrame:
    """Rows whose rank by ``id_col`` within ``group_col`` falls in one of ``ranges``.

    ``ranges`` holds ``(group, lo, hi)`` half-open rank intervals.  Returns
    the matching rows with ``pos`` (their rank) added; a row in two ranges
    appears once per range.  ``index`` is a kept :func:`rank_index` of the rows;
    without it, one is made for this call.
    """
    if len(ranges) > RANGE_LIMIT:
        raise ValueError(f"at most {RANGE_LIMIT} rank ranges per call")
    keyed = rows.withColumnRenamed(group_col, "_g").withColumnRenamed(id_col, "_id")
    wanted = [(g, i, lo, hi) for i, (g, lo, hi) in enumerate(ranges) if hi > lo]
    if index is None and wanted:
        chosen = keyed.where(F.col("_g").isin(sorted({g for g, *_ in wanted})))
        index = rank_index(chosen, chosen.groupBy("_g").agg(F.min("_id").alias("_id_lo"), F.max("_id").alias("_id_hi")), buckets)
    found = []
    if wanted:
        table = F.broadcast(spark.createDataFrame(wanted, "_g string, _r int, _lo bigint, _hi bigint"))
        found = _covering(index.join(table, "_g"))
    settled = [span for span, size in found if size <= extract_limit]
    large = [span for span, size in found if size > extract_limit]
    while large:
        narrowed = _narrow(spark, keyed, large, buckets)
        before = set(large)
        settled.extend(span for span, size in narrowed if size <= extract_limit or span in before)
        large = [span for span, size in narrowed if size > extract_limit and span not in before]
    if not settled:
        return rows.limit(0).withColumn("pos", F.lit(None).cast("bigint"))
    inside = _inside(keyed, F.broadcast(spark.createDataFrame(settled, RANGE_SCHEMA)), settled)
    ranked = inside.withColumn(
        "pos", F.col("_below") + F.row_number().over(Window.partitionBy("_r").orderBy("_id")) - 1)
    picked = ranked.where((F.col("pos") >= F.col("_lo")) & (F.col("pos") < F.col("_hi")))
    return (picked.drop("_r", "_lo", "_hi", "_id_lo", "_id_hi", "_below")
            .withColumnRenamed("_g", group_col).withColumnRenamed("_id", id_col))


def _inside(keyed: DataFrame, table: DataFrame, ranges: list[tuple]) -> DataFrame:
    """The rows in the ranges' spans of ids, once per range."""
    return keyed.where(within_spans(ranges)).join(table, "_g").where(
        (F.col("_id") >= F.col("_id_lo")) & (F.col("_id") <= F.col("_id_hi")))


def _bucket_of(id_col: str = "_id") -> Column:
    """Bucket of an id inside its range's span: exact integral division on decimals.

    Ordinary decimal division rounds to a few fractional digits, which can
    put an id next to a bucket edge into the neighbouring bucket.
    """
    return F.expr(f"CAST((CAST({id_col} AS DECIMAL(21,0)) - CAST(_id_lo AS DECIMAL(21,0))) DIV _w AS BIGINT)")


def _narrow(spark: SparkSession, keyed: DataFrame, ranges: list[tuple], buckets: int) -> list[tuple[tuple, int]]:
    """One pass: cut each range's span of ids into buckets, count their rows and keep the covering ones."""
    widths = [(*r, (r[5] - r[4]) // buckets + 1) for r in ranges]
    table = F.broadcast(spark.createDataFrame(widths, RANGE_SCHEMA + ", _w bigint"))
    return _covering(_bucket_ranks(_inside(keyed, table, ranges), ["_g", "_r", "_lo", "_hi"], "_below"))
