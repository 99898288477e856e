"""A content-addressed manifest of a dataset, with a proof of membership for every document.

Every document is a leaf, named by the digest of its fields.  The leaves of a group stand in
order of their ids; each run of eight becomes the digest of its members' digests, level
by level, until one is left.  The groups' last digests are joined to one root in the same way.

What is stored are records from a digest to its children.  Proofs are found from the
top: requests for leaves descend from the root, at each level into the child that the next
digit of their rank (to base eight) names, and collect the other children.  Requests that
share a digit share the step, so a level costs one row per node, not per leaf.  Reversed, the
collected segments lead from the leaf to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.storage import documents, saved
from geoflux.operators.positions import number_rows

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of the fields in turn: ``-`` for a null, else the length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The records above ``grp, pos, n, digest``, lowest level first: the same columns and the ``children``.

    ``pos`` counts a group's nodes from 0 and ``n`` is their number.
    """
    largest, found = nodes.agg(F.max("n")).first()[0] or 0, []
    while largest > 1:
        runs = (nodes.filter("n > 1").groupBy("grp", F.expr(f"pos DIV {FAN_OUT}").alias("pos"))
                .agg(F.expr(f"(first(n) + {FAN_OUT - 1}) DIV {FAN_OUT}").alias("n"),
                     F.sort_array(F.collect_list(F.struct("pos", "digest"))).getField("digest").alias("children")))
        nodes = saved(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-records")
        found.append(nodes)
        largest = -(-largest // FAN_OUT)
    return found


def tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``grp, top, height``: the last digest of every group and its level."""
    found = nodes.filter("n = 1").select("grp", F.col("digest").alias("top"), F.lit(0).alias("height"))
    for height, level in enumerate(levels, 1):
        found = found.unionByName(level.filter("n = 1").select("grp", F.col("digest").alias("top"), F.lit(height).alias("height")))
    return found


def descend(starts: DataFrame, levels: list[DataFrame], requests: DataFrame) -> DataFrame:
    """``top, path, request`` for every row of ``requests`` (``grp, pos, request``).

    ``starts`` holds ``grp, top, height, path``.  ``path`` gains a segment per level on the way down:
    the digests to the ``left`` and to the ``right`` of the child that was taken.
    """
    asked = requests.groupBy("grp", F.expr(f"pos DIV {FAN_OUT}").alias("pos")).agg(
        F.collect_list(F.struct(F.expr(f"int(pos % {FAN_OUT})").alias("digit"), "request")).alias("asked"))
    asked = saved(asked, "manifest-requests") if levels else asked
    begun = starts.select("grp", F.lit(0).cast("long").alias("pos"), F.col("top").alias("digest"), "top", "height", "path")
    segment = F.expr("""concat(path, array(struct(array_join(slice(children, 1, digit), '') AS left,
                                                  array_join(slice(children, digit + 2, size(children)), '') AS right)))""")
    open_nodes = begun.limit(0).drop("height")
    for height in range(len(levels), 0, -1):
        records = levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        met = open_nodes.unionByName(begun.filter(F.col("height") == height).drop("height")).join(records, "digest")
        if height == 1:
            # The last step is taken by each request on its own.
            own = met.join(asked, ["grp", "pos"]).select("top", "path", "children", F.inline("asked"))
            found = own.select("top", segment.alias("path"), "request")
            break
        wanted = asked.select("grp", F.expr(f"pos DIV {FAN_OUT ** (height - 2)}").alias("pos")).distinct()
        stepped = met.select("grp", "pos", "top", "path", "children", F.posexplode("children").alias("digit", "child"))
        open_nodes = (stepped.select("grp", (F.col("pos") * FAN_OUT + F.col("digit")).alias("pos"), F.col("child").alias("digest"),
                                     "top", segment.alias("path")).join(wanted, ["grp", "pos"], "left_semi"))
    alone = begun.filter("height = 0").join(asked, ["grp", "pos"]).select("top", "path", F.inline("asked")).drop("digit")
    return found.unionByName(alone) if levels else alone


def proofs(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``lang, at, leaf`` and prove every leaf.

    ``at`` orders the leaves of a language; equal ones stand in any order, so they should only be
    equal where the leaf is, too.  Other columns are kept.  Adds ``subroot``, ``root`` and ``path``: for every
    level, leaf first, the digests to the ``left`` and ``right`` on the way to the root.  Null is a language of
    its own and comes first.  Repeated rows are leaves of their own.  Without rows there is no root.
    """
    spark = leaves.sparkSession
    kept = [c for c in leaves.columns if c != "at"]
    # Sorts as the language does, with null first.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("grp")
    placed = saved(number_rows(spark, leaves.select(group, "at", F.struct(*kept).alias("request")), "at", "grp"), "manifest-leaves")
    nodes = placed.select("grp", "pos", "n", F.col("request.leaf").alias("digest"))
    levels = levels_above(nodes)
    subroots = saved(number_rows(spark, tops(nodes, levels), "grp"), "manifest-subroots")

    groups = subroots.select(F.lit("").alias("grp"), "pos", "n", F.col("top").alias("digest"))
    upper = levels_above(groups)
    root = tops(groups, upper)
    begun = root.withColumn("path", F.expr("cast(array() AS array<struct<left: string, right: string>>)"))
    ways = descend(begun, upper, subroots.select(F.lit("").alias("grp"), "pos", F.struct("grp", "top", "height").alias("request")))
    ways = saved(ways.select("request.*", "path"), "manifest-ways")
    found = descend(ways, levels, placed.select("grp", "pos", "request"))
    top = root.first()
    return found.select("request.*", F.col("top").alias("subroot"), F.lit(top and top.top).cast("string").alias("root"),
                        F.reverse("path").alias("path"))


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf and the digests beside its way lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def checked_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, and check the proofs against texts of which a third were put into lower case."""
    fields = {name: F.col(name) for name in FIELDS}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = leaf_digest(fields | {"text": F.translate("text", capitals, capitals.lower())})
    leaves = documents(spark, folder).select("doc_id", "lang", leaf_digest(fields).alias("leaf"), F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed).alias("changed"))
    proved = proofs(leaves.withColumn("at", F.struct("doc_id", "leaf")))
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (proved.withColumn("folded_root", folded(F.coalesce("changed", "leaf")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
