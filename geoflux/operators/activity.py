"""Distinct members of each group that were active within the last days.

A member counts on a day when it was active on it or on one of the days before, as far as the
window reaches.  So each of its active days opens a span that ends when the window has passed or
at its next active day.  Spans are counted where they begin and end, and a running sum over the
days gives every count: no day is repeated for each window that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoflux.operators.nearest import written


def active_members(activity: DataFrame, group: str, member: str, windows: tuple[int, ...], prefix: str) -> DataFrame:
    """``group, day`` and, per window of n days, ``{prefix}_{n}d``: members active in the n days up to ``day``.

    ``activity`` has ``group, member, day``, with days as numbers since 1970-01-01; repeats count once.
    A group has a row for every day with an active member in the longest window, up to the last day of all.
    """
    days = written(activity.select(group, member, "day").distinct(), "active-days")
    last = days.agg(F.max("day")).first()[0]
    names = {size: f"{prefix}_{size}d" for size in windows}

    def change(day: Column, by: dict[int, int]) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by.get(size, 0)).alias(name) for size, name in names.items()])

    following = F.lead("day").over(Window.partitionBy(group, member).orderBy("day"))
    ends = [change(F.least(F.col("day") + size, F.col("_following")), {size: -1}) for size in windows]
    changes = (days.withColumn("_following", following)
               .select(group, F.inline(F.array(change(F.col("day"), dict.fromkeys(windows, 1)), *ends)))
               .groupBy(group, "day").agg(*[F.sum(name).alias(name) for name in names.values()]))
    in_order = Window.partitionBy(group).orderBy("day")
    counts = changes.select(group, "day", F.lead("day").over(in_order).alias("_next"),
                            *[F.sum(name).over(in_order).alias(name) for name in names.values()])
    kept = counts.where((F.col(names[max(windows)]) > 0) & (F.col("day") <= F.lit(last)))
    spread = F.explode(F.sequence(F.col("day"), F.least(F.col("_next") - 1, F.lit(last))))
    return kept.select(group, spread.alias("_day"), *names.values()).withColumnRenamed("_day", "day")
