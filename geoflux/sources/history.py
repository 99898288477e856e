"""Saved clustering histories: reading the nested JSON layout and writing JSON Lines.

A saved history is one JSON object.  Keys ``"0"``, ``"1"``, ... are
iterations, each holding equal-length arrays ``label, count, longitude,
latitude, width, height``; the integer keys ``max_long, min_long, max_lat,
min_lat`` hold the padded bounds.  Key order and indentation do not matter.

Spark's JSON readers accept trailing text after the first object, so a body
is valid only when, wrapped in ``[...]``, it parses as a one-element array
and, trimmed of white space, starts with ``{`` and ends with ``}``.  Two
objects back to back or a cut-off body fail that test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOUND_KEYS = ["max_long", "min_long", "max_lat", "min_lat"]
SNAPSHOT_SCHEMA = ("struct<label: array<int>, count: array<bigint>, longitude: array<double>, "
                   "latitude: array<double>, width: array<double>, height: array<double>>")
HISTORY_COLUMNS = ["doc_id", "iteration", "label", "count", "longitude", "latitude", "width",
                   "height", *BOUND_KEYS]

STRICT = {"allowSingleQuotes": "false"}

INVALID_JSON = "invalid_json"
MISSING_BOUNDS = "missing_bounds"
OK = "ok"


def is_single_object(body) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    wrapped = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>", STRICT)
    # A body that closes one of the wrappers early breaks the other.
    named = F.from_json(F.concat(F.lit('{"x":'), b, F.lit("}")), "map<string,string>", STRICT)
    shaped = b.rlike(r"^\s*\{[\s\S]*\}\s*$")
    return F.coalesce((F.size(wrapped) == 1) & (F.size(named) == 1) & shaped, F.lit(False))


def top_level(body) -> Column:
    """The body's top-level object as ``map<string, string>`` (nested values as JSON text)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, "map<string,string>")


def history_status(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status``: ``invalid_json``, else ``missing_bounds``, else ``ok``."""
    m = top_level(body)
    has_bounds = None
    for key in BOUND_KEYS:
        one = F.map_contains_key(m, F.lit(key))
        has_bounds = one if has_bounds is None else (has_bounds & one)
    status = (F.when(~is_single_object(body), F.lit(INVALID_JSON))
              .when(~F.coalesce(has_bounds, F.lit(False)), F.lit(MISSING_BOUNDS))
              .otherwise(F.lit(OK)))
    return docs.withColumn("status", status)


def history_rows(docs: DataFrame, id_col: str = "doc_id", body: str = "body") -> DataFrame:
    """Long table: one row per (document, iteration, position in the iteration's arrays).

    Invalid bodies give no rows; absent bounds are null.
    """
    valid = docs.where(is_single_object(body)).select(id_col, top_level(body).alias("_m"))
    bounds = [F.col("_m")[k].try_cast("int").alias(k) for k in BOUND_KEYS]
    entries = valid.select(id_col, *bounds, F.explode("_m").alias("_key", "_value"))
    snaps = (entries.where(F.col("_key").rlike(r"^[0-9]+$"))
             .select(id_col, F.col("_key").try_cast("int").alias("iteration"), *BOUND_KEYS,
                     F.from_json("_value", SNAPSHOT_SCHEMA).alias("_s")))
    zipped = snaps.select(
        id_col, "iteration", *BOUND_KEYS,
        F.explode(F.arrays_zip(
            F.col("_s.label").alias("label"), F.col("_s.count").alias("count"),
            F.col("_s.longitude").alias("longitude"), F.col("_s.latitude").alias("latitude"),
            F.col("_s.width").alias("width"), F.col("_s.height").alias("height"))).alias("_e"))
    return zipped.select(id_col, "iteration", "_e.label", "_e.count", "_e.longitude",
                         "_e.latitude", "_e.width", "_e.height", *BOUND_KEYS)


def write_history_jsonl(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the long history table as JSON Lines; the save mode is always explicit."""
    rows.write.mode(mode).json(path)


def read_history_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines written by :func:`write_history_jsonl`."""
    schema = ("doc_id bigint, iteration int, label int, count bigint, longitude double, "
              "latitude double, width double, height double, max_long int, min_long int, "
              "max_lat int, min_lat int")
    return spark.read.schema(schema).json(path)


def nested_history_documents(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Build the nested saved-history layout, one JSON object per ``id_col``, as ``id, body``.

    Each document gathers one history (its iterations times its labels), so
    a document's size is bounded by the fit that produced it.
    """
    per_iteration = (rows.groupBy(id_col, "iteration", *BOUND_KEYS)
                     .agg(F.sort_array(F.collect_list(F.struct(
                         "label", "count", "longitude", "latitude", "width", "height"))).alias("_c")))
    snapshot = F.struct(*[F.col("_c")[name].alias(name) for name in
                          ("label", "count", "longitude", "latitude", "width", "height")])
    docs = per_iteration.groupBy(id_col, *BOUND_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("iteration").cast("string"), snapshot)))
        .alias("_iters"))
    iters = F.to_json("_iters")
    # Null bounds are left out of the object, so they read back as absent.
    bounds = F.to_json(F.struct(*BOUND_KEYS))
    body = F.when(bounds == F.lit("{}"), iters).otherwise(F.concat(
        iters.substr(F.lit(1), F.length(iters) - 1), F.lit(","),
        bounds.substr(F.lit(2), F.length(bounds))))
    return docs.select(id_col, body.alias("body"))


def write_history_documents(docs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each nested document as one text file line (``body`` only)."""
    docs.select("body").write.mode(mode).text(path)


def recovered_runs(docs: DataFrame, id_col: str = "doc_id", body: str = "body") -> DataFrame:
    """``id, run, body``: the complete JSON objects at the start of each body, numbered from 0.

    A file that was saved several times holds several objects, with or without white space
    between them; the last may be cut off.  Reading ends at the first text that is not a
    complete object.  Braces inside quoted text do not count.
    """
    # Escaped characters are blanked out, so every quote left over begins or ends a text.
    plain = F.regexp_replace(F.col(body), r"(?s)\\.", "__")
    pieces = F.regexp_extract_all(plain, F.lit(r'"[^"]*+"?|[{}]|[^"{}]++'), F.lit(0))
    # One pass over the pieces: the place reached, the open braces, where the object began and the objects found.
    cuts = F.expr("""
        aggregate(_pieces, named_struct('at', 1, 'depth', 0, 'began', 0, 'ended', false, 'found', cast(array() AS array<struct<a: int, n: int>>)),
            (s, p) -> named_struct(
                'at', s.at + length(p),
                'depth', s.depth + CASE WHEN p = '{' THEN 1 WHEN p = '}' THEN -1 ELSE 0 END,
                'began', if(s.depth = 0, s.at, s.began),
                'ended', s.ended OR (s.depth = 0 AND p <> '{' AND p RLIKE '[^ \\\\t\\\\r\\\\n]'),
                'found', if(s.depth = 1 AND p = '}' AND NOT s.ended,
                            array_append(s.found, named_struct('a', s.began, 'n', s.at + 1 - s.began)), s.found)),
            s -> s.found)""")
    objects = F.transform("_cuts", lambda c: F.substring(F.col("_body"), c["a"], c["n"]))
    loadable = F.transform("_objects", is_single_object)
    first_bad = F.array_position("_loadable", False).cast("int")
    kept = F.when(first_bad > 0, F.slice("_objects", 1, first_bad - 1)).otherwise(F.col("_objects"))
    return (docs.select(id_col, F.col(body).alias("_body"), pieces.alias("_pieces"))
            .select(id_col, "_body", cuts.alias("_cuts")).select(id_col, objects.alias("_objects"))
            .select(id_col, "_objects", loadable.alias("_loadable"))
            .select(id_col, F.posexplode(kept).alias("run", "body")))


def write_runs(runs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each run as a JSON object on a line of its own, which any reader of saved histories can load."""
    # Line breaks can only stand between the parts of an object, never inside its texts.
    runs.select(F.regexp_replace("body", r"[\r\n]+", " ").alias("value")).write.mode(mode).text(path)
