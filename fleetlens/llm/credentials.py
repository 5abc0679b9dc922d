r"""Secret scans that link the parts of multipart credentials.

Three kinds of spans are certain enough to report by themselves:

* ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a value of 6 or more characters;
* ``access``: an access-key identifier, ``AKIA`` and capitals or digits, 20 or more characters;
* ``hex``: 24 or more lower-case hexadecimal digits.

Two weaker kinds, ``secret`` (40 or more base-64 characters) and ``endpoint``
(a web address), say little alone. They are joined by interval with the access
identifiers of the same document and reported only within ``SCOPE`` characters
of one. All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 400
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "secret": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}",
    "endpoint": r"https?://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+",
}
BASE = ("assign", "access", "hex")
MASK = "[removed]"


def _row_keys(key: str, text: str) -> list[Column]:
    """Two hashes that tell rows apart; rows that agree in key and text share them."""
    return [F.xxhash64(F.col(key), F.col(text)).alias("_a"), F.xxhash64(F.lit("row"), F.col(text), F.col(key)).alias("_b")]


def find_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Reported spans, one row each: row hashes, ``kind``, ``rank``, ``start``, ``end``.

    Offsets count code points, the end is exclusive. A position follows from
    the lengths of the matches and of the text between them.
    """
    body = F.col("_text")
    found = {kind: body.rlike(pattern) for kind, pattern in PATTERNS.items()}
    for kind in ("secret", "endpoint"):
        found[kind] = found["access"] & found[kind]
    empty = F.array().cast("array<string>")
    kinds = [F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
                      F.when(found[kind], F.regexp_extract_all(body, F.lit(pattern), F.lit(0))).otherwise(empty).alias("hit"),
                      F.when(found[kind], F.transform(F.split(body, pattern, -1), F.char_length)).alias("gap"))
             for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    matches = (docs.select(*_row_keys(key, text), F.coalesce(F.col(text), F.lit("")).alias("_text"))
               .select("_a", "_b", F.explode(F.array(*kinds)).alias("k")).where(F.size("k.hit") > 0)
               .select("_a", "_b", "k.kind", "k.rank", F.posexplode(F.arrays_zip("k.hit", "k.gap")).alias("n", "m"))
               .where(F.col("m.hit").isNotNull())
               .select("_a", "_b", "kind", "rank", "n", F.col("m.hit").alias("hit"), F.col("m.gap").alias("gap"))
               .dropDuplicates(["_a", "_b", "rank", "n"]))
    so_far = Window.partitionBy("_a", "_b", "rank").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("hit")
    spans = (matches.withColumn("end", F.sum(F.col("gap") + size).over(so_far))
             .withColumn("start", F.col("end") - size)
             .where((F.col("kind") != "assign") | (F.char_length(F.regexp_extract("hit", ASSIGN, 2)) >= 6))
             .select("_a", "_b", "kind", "rank", "start", "end"))
    return spans.where(F.col("kind").isin(*BASE)).unionByName(_linked(spans))


def _linked(spans: DataFrame) -> DataFrame:
    """Weak spans within ``SCOPE`` characters of an access identifier.

    Both sides meet by blocks of the text as long as the scope, so a document
    full of either kind costs no more than its neighbours in the text.
    """
    access = (spans.where(F.col("kind") == "access")
              .select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("start").alias("from"), F.col("end").alias("to"),
                      F.explode(F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))).alias("block")))
    weak = (spans.where(~F.col("kind").isin(*BASE))
            .withColumn("_block", F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)))))
    near = ((F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b")) & (F.col("_block") == F.col("block"))
            & (F.col("start") <= F.col("to") + SCOPE) & (F.col("end") >= F.col("from") - SCOPE))
    return weak.join(access, near, "left_semi").drop("_block").distinct()


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of every row: key, ``found`` (array of start, rank, kind, end), ``base`` and ``spans`` as text.

    A null or empty text has no spans. Repeated rows each get their row; other
    columns are not read.
    """
    spans = (find_spans(docs, text, key).groupBy("_a", "_b")
             .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found")))
    rows = docs.select(F.col(key), *_row_keys(key, text)).join(spans, ["_a", "_b"], "left")
    found = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    return (rows.select(F.col(key), found.alias("found"))
            .withColumn("base", _listed(F.filter("found", lambda s: s["kind"].isin(*BASE))))
            .withColumn("spans", _listed(F.col("found"))))


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id", mask: str = MASK) -> DataFrame:
    """All rows and columns, with each run of reported spans in the text replaced by ``mask``.

    Texts without spans stay as they are.
    """
    before = Window.partitionBy("_a", "_b").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    runs = (find_spans(docs, text, key).withColumn("upto", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("_a", "_b").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "upto"))).alias("_runs"),
                                     F.max("end").alias("_last")))
    body = F.col("doc")[text]
    kept = F.transform("_runs", lambda r: F.when(
        r["start"] > r["upto"], F.concat(F.substring(body, r["upto"].cast("int") + 1, (r["start"] - r["upto"]).cast("int")), F.lit(mask)))
        .otherwise(F.when((r["start"] == 0) & (r["upto"] == 0), F.lit(mask)).otherwise(F.lit(""))))
    clean = F.concat(F.array_join(kept, ""), F.substring(body, F.col("_last").cast("int") + 1, F.lit(2**31 - 1)))
    keyed = docs.select(F.struct("*").alias("doc"), *_row_keys(key, text)).join(runs, ["_a", "_b"], "left")
    return keyed.select(*[(F.when(F.col("_runs").isNull(), body).otherwise(clean) if c == text else F.col("doc")[c]).alias(c)
                          for c in docs.columns])
