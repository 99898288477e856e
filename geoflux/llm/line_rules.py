"""Quality rules: repetition inside a document and line frequency across documents.

Everything is built from DataFrame expressions.  Inside a document the rules
count words, symbols, repeated lines and words in repeated three-word windows.

Across documents, lines are normalised and hashed.  A line in more documents of a
host than the limit is removed, and a document is rejected when too small a share of
its text is left.

Copies of a page repeat its lines as well, so a page with many copies is rejected with
all of them.  Where deduplication follows, ``spare_copies`` leaves them to it.  Exact
copies then count once, and a common line is removed only when the block of common
lines around it stands in changing places: what comes before the block or after it
differs from page to page.  Near copies have the same lines around theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.llm.storage import WORD, documents, file_count, saved, single_spaced, words

SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents of a host in which a line may stand before it counts as common.
LINE_LIMIT = 20
# What stands next to a line: mostly the same line, mostly the page's end, or changing lines.
SAME, END, CHANGING = range(3)
# A document needs this share of its text outside boilerplate.
MIN_SHARE_LEFT = 0.2


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``n_repeat_words`` from the array column ``doc_words``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice.  Windows are compared by hash; only documents in which a hash
    repeats are sorted to find where.
    """
    triples = F.expr("""
        CASE WHEN size(doc_words) > 3 THEN
            transform(sequence(0, size(doc_words) - 3),
                      i -> xxhash64(doc_words[i], doc_words[i + 1], doc_words[i + 2])) END""")
    ordered = F.expr("""
        CASE WHEN size(array_distinct(triples)) < size(triples) THEN
            sort_array(transform(triples, (h, i) -> struct(h AS h, i AS i))) END""")
    starts = F.expr("""
        sort_array(transform(filter(ordered, (x, k) -> x.h = get(ordered, k - 1).h OR x.h = get(ordered, k + 1).h),
                             x -> x.i))""")
    covered = F.expr("""
        aggregate(starts, struct(0L AS n, -3 AS last),
                  (seen, i) -> struct(seen.n + least(3, i - seen.last) AS n, i AS last), seen -> seen.n)""")
    return (docs.withColumn("triples", triples).withColumn("ordered", ordered).withColumn("starts", starts)
            .withColumn("n_words", F.size("doc_words").cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("triples", "ordered", "starts", "doc_words"))


def document_rules(docs: DataFrame, host: str) -> DataFrame:
    """Counts, ``base_failed``, the hashed ``lines`` and the ``page`` of every row.

    A null or empty text has no words and fails.  ``lines`` holds, for every line
    with a word, the hash of its lower-case text with single spaces and its length.
    Rows of a host with equal ``lines`` have the same ``page``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    hashed = F.transform("filled", lambda line: F.struct(
        F.xxhash64(F.trim(single_spaced(F.lower(line)))).alias("line"), F.length(line).alias("chars")))
    counted = (docs.select("doc_id", F.col(host).alias("host"), filled.alias("filled"), words(text).alias("doc_words"),
                           F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
               .withColumn("word_chars", F.length(F.array_join("doc_words", "")).cast("long"))
               .withColumn("n_dup_lines", (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"))
               .withColumn("lines", hashed).withColumn("page", F.xxhash64("host", "lines")).drop("filled"))
    return repeated_words(counted).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def page_lines(rules: DataFrame) -> DataFrame:
    """One row per hashed line of every different page: its place, the lines around it and the documents with this page."""
    pages = rules.groupBy("page").agg(F.first("host").alias("host"), F.first("lines").alias("lines"), F.count("*").alias("copies"))
    return pages.select("page", "host", "copies", F.expr("""
        inline(transform(lines, (l, k) -> struct(k AS place, l.line AS line, l.chars AS chars,
                                                 get(lines, k - 1).line AS before, get(lines, k + 1).line AS after)))"""))


def common_lines(lines: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """The ``(host, line)`` pairs found in more than ``limit`` documents; a document that repeats a line counts once."""
    return (lines.select("host", "line", "page", "copies").distinct().groupBy("host", "line")
            .agg(F.sum("copies").alias("n")).filter(F.col("n") > limit).select("host", "line"))


def _surroundings(common: DataFrame, side: str) -> DataFrame:
    """``host, line`` and what mostly stands on the given side of the line: SAME, END or CHANGING."""
    # Where a page repeats a line, only what surrounds all its repeats counts.
    outermost = F.min_by if side == "before" else F.max_by
    usual = (common.groupBy("host", "line", "page").agg(outermost(side, "place").alias("next"))
             .groupBy("host", "line", "next").agg(F.count("*").alias("n"))
             .groupBy("host", "line").agg(F.max(F.struct("n", "next")).alias("top"), F.sum("n").alias("n_pages")))
    kind = (F.when(2 * F.col("top.n") <= F.col("n_pages"), CHANGING)
            .when(F.col("top.next").isNull(), END).otherwise(SAME))
    return usual.select("host", "line", "n_pages", kind.alias(side))


def boilerplate_lines(lines: DataFrame, limit: int = LINE_LIMIT, files: int | None = None) -> DataFrame:
    """The ``(host, line)`` pairs found in more than ``limit`` pages, in blocks that stand in changing places.

    ``files`` is the most files for each table saved on the way.
    """
    often = lines.groupBy("host", "line").agg(F.count_distinct("page").alias("n")).filter(F.col("n") > limit)
    common = saved(lines.drop("chars", "copies").join(often.select(F.col("host").alias("h"), F.col("line").alias("l")),
                                            F.expr("host <=> h AND line = l")).drop("h", "l"), "common-lines", files)
    kinds = saved(_surroundings(common, "before").alias("b").join(
        _surroundings(common, "after").alias("a"), F.expr("b.host <=> a.host AND b.line = a.line"))
        .select("b.*", "a.after"), "line-surroundings", files)
    placed = (common.select("page", "place", F.col("host").alias("h"), F.col("line").alias("l"))
              .join(kinds, F.expr("h <=> host AND l = line")))
    # Common lines that follow each other on a page form a block.
    blocks = placed.withColumn("block", F.col("place") - F.row_number().over(Window.partitionBy("page").orderBy("place")))
    inside = Window.partitionBy("page", "block").orderBy("place")
    above = F.max("before").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    below = F.max("after").over(inside.rowsBetween(0, Window.unboundedFollowing))
    return (blocks.withColumn("above", above).withColumn("below", below)
            .filter((F.least("above", "below") >= END) & (F.greatest("above", "below") == CHANGING))
            .groupBy("host", "line").agg(F.count_distinct("page").alias("n"), F.first("n_pages").alias("n_pages"))
            .filter(2 * F.col("n") >= F.col("n_pages")).select("host", "line"))


def depleted_pages(lines: DataFrame, limit: int = LINE_LIMIT, spare_copies: bool = False, files: int | None = None) -> DataFrame:
    """The pages left with too little text once their host's common lines are removed."""
    common = boilerplate_lines(lines, limit, files) if spare_copies else common_lines(lines, limit)
    removed = (lines.alias("l").join(common.alias("c"), F.expr("l.host <=> c.host AND l.line = c.line"))
               .groupBy("page").agg(F.sum("chars").alias("removed")))
    totals = lines.groupBy("page").agg(F.sum("chars").alias("total"))
    return (totals.join(removed, "page")
            .filter(F.col("total") - F.col("removed") < MIN_SHARE_LEFT * F.col("total")).select("page"))


def judge(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT, spare_copies: bool = False) -> DataFrame:
    """Every row's counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column (nulls form one
    host); other columns are ignored.  Repeated rows get the same verdict, and each
    counts as a document.  ``spare_copies`` leaves copies of a page to deduplication.
    """
    rules = saved(document_rules(docs, host), "document-rules")
    depleted = depleted_pages(page_lines(rules), limit, spare_copies, file_count(rules)).withColumn("depleted", F.lit(True))
    return (rules.drop("host", "lines").join(depleted, "page", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull()).drop("page", "depleted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition counts and whether the quality rules keep it."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
