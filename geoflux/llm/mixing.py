"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Its documents are then copied
``target / size`` times on average: the whole part is certain, and the
fractional parts are rounded together so that the source's total stays at its
target.  Two fractional documents at a time pass words to each other, in a
random direction that leaves both expectations unchanged, until one of them is
whole.  Blocks of documents are rounded in parallel and leave one fractional
document each; those meet again in the next level of a reduction tree until
one document per source is left, which is rounded alone.

All random numbers are hashes of document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.llm.storage import WORD, documents, file_count, saved

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents rounded one after another in one block.
BLOCK = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` with one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``most`` times its source's
    size and the rest is shared again.  In order of the share at which they
    fill up, sources are full as long as the level that the rest would reach
    rises; that highest level is the share per weight of all others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    share = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("share", share).withColumn("level", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target")))


# One step: the open document ``o`` and the next one ``x`` pass words until one has a whole number
# of copies.  ``rise`` and ``fall`` are how far o's fraction can move; it rises with probability
# fall / (rise + fall), which keeps its expectation.
STEP = """
    aggregate(block, named_struct('open', CAST(NULL AS STRUCT<size: BIGINT, draw: DOUBLE, doc_id: BIGINT, part: DOUBLE>),
                                  'done', CAST(array() AS ARRAY<STRUCT<doc_id: BIGINT, extra: INT>>)),
        (s, x) -> CASE WHEN s.open IS NULL THEN named_struct('open', x, 'done', s.done) ELSE
            element_at(transform(array(named_struct('o', s.open, 'ratio', x.size / s.open.size,
                    'rise', least(1 - s.open.part, x.part * x.size / s.open.size),
                    'fall', least(s.open.part, (1 - x.part) * x.size / s.open.size))), m ->
                CASE WHEN x.draw * (m.rise + m.fall) < m.fall THEN
                    CASE WHEN 1 - m.o.part <= x.part * m.ratio
                        THEN named_struct('open', named_struct('size', x.size, 'draw', x.draw, 'doc_id', x.doc_id,
                                                               'part', x.part - m.rise / m.ratio),
                                          'done', array_append(s.done, named_struct('doc_id', m.o.doc_id, 'extra', 1)))
                        ELSE named_struct('open', named_struct('size', m.o.size, 'draw', m.o.draw, 'doc_id', m.o.doc_id,
                                                               'part', m.o.part + m.rise),
                                          'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'extra', 0))) END
                ELSE
                    CASE WHEN m.o.part <= (1 - x.part) * m.ratio
                        THEN named_struct('open', named_struct('size', x.size, 'draw', x.draw, 'doc_id', x.doc_id,
                                                               'part', x.part + m.fall / m.ratio),
                                          'done', array_append(s.done, named_struct('doc_id', m.o.doc_id, 'extra', 0)))
                        ELSE named_struct('open', named_struct('size', m.o.size, 'draw', m.o.draw, 'doc_id', m.o.doc_id,
                                                               'part', m.o.part - m.fall),
                                          'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'extra', 1))) END
                END), 1) END)
"""


def round_parts(parts: DataFrame, block: int = BLOCK, seed: int = 42, files: int | None = None) -> DataFrame:
    """Round the fraction ``part`` of every document (``source, doc_id, size, part``) to 0 or 1.

    Returns ``doc_id, extra``.  Per source the sum of ``size * extra`` differs from
    that of ``size * part`` by less than the size of one document.  Sizes are
    positive and ids unique.  ``files`` is the most files for each level's table.
    """
    rounded = None
    open_docs = parts
    level = 0
    while True:
        fullest = open_docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), 11) / F.lit(float(1 << 53))
        blocks = F.pmod(F.xxhash64("doc_id", F.lit(-level - 1)), F.lit(-(-fullest // block) or 1))
        # Large documents go first, so that small ones are left to settle the total.
        item = F.struct("size", draw.alias("draw"), "doc_id", "part")
        step = saved(open_docs.groupBy("source", blocks.alias("b"))
                     .agg(F.sort_array(F.collect_list(item), asc=False).alias("block"))
                     .select("source", F.expr(STEP).alias("s")).select("source", "s.open", "s.done"), "rounding", files)
        done = step.select(F.inline("done"))
        rounded = done if rounded is None else rounded.unionByName(done)
        open_docs = step.select("source", "open.*").drop("draw")
        if fullest <= block:
            last = open_docs.select("doc_id", (draw < F.col("part")).cast("int").alias("extra"))
            return rounded.unionByName(last)
        level += 1


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id, size, source_size, target, copies, taken``.  Texts without
    words take nothing.  Rows that repeat an id are each copied as that id is.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    files = file_count(sizes)
    targets = source_targets(sizes, weights, most)
    per_word = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = saved(sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
                   .withColumn("share", per_word).drop("own"), "shares", files)
    whole = F.floor("share")
    parts = (shares.filter("size > 0 AND share > floor(share)")
             .select("source", "doc_id", "size", (F.col("share") - whole).alias("part")).dropDuplicates(["doc_id"]))
    copies = (whole + F.coalesce("extra", F.lit(0))).cast("long")
    return (shares.join(round_parts(parts, files=files), "doc_id", "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return mix(documents(spark, folder))
