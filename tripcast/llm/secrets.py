"""Secrets in texts: patterns that stand alone, and parts that only count together.

Keyword assignments, cloud access ids and long hex strings are always
reported. A login name, a bare random-looking key or an endpoint is a weak
candidate: it is reported only if the parts that make it usable occur close
by in the same document. Everything runs as Spark SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.batches import store

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# Kind, role in a credential, and pattern, in the order in which equal starts are listed.
KINDS = [
    ("assign", "secret", rf"(?i:(password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+))"),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", r"[0-9a-f]{24,}"),
    ("login", "identifier", rf"(?i:\b(username|user|login|account|client_?id|access_?key_?id){ASSIGNED}[A-Za-z0-9+/_.@=-]+)"),
    ("key", "secret", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+"),
    ("endpoint", "endpoint", r"\b(?i:https?|ftps?|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+"),
]
BASE_KINDS = 3
SHORTEST_VALUE = 6
# What must be close for a weak kind to count.
NEEDS = {"login": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
MASK = "[secret]"
SAME_TEXT = ["doc_id", "text_key"]


def _matches(number: int, pattern: str) -> Column:
    """The matches of one pattern, each with the length of text between it and the one before."""
    text, regex = F.col("text"), F.lit(pattern)
    found = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match")),
        lambda pair, i: F.struct(F.lit(number).alias("kind"), i.alias("n"), F.length(pair["gap"]).alias("gap"), pair["match"].alias("match")),
    )
    return F.when(text.rlike(pattern), found)


def find_parts(docs: DataFrame) -> DataFrame:
    """A row per match of any kind, and one without a kind per document row.

    ``start`` and ``end`` are code points, the end exclusive. Documents are
    told apart by ``doc_id`` and a hash of their text; repeated rows are one
    document here, with their number in ``copies``.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    itself = F.array(F.struct(F.lit(None).cast("int").alias("kind"), F.lit(0).alias("n"), F.lit(0).alias("gap"), F.lit(None).cast("string").alias("match")))
    found = F.filter(F.flatten(F.array_compact(F.array(*[_matches(i, p) for i, (_, _, p) in enumerate(KINDS)]))), lambda m: m["match"].isNotNull())
    rows = keyed.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.concat(itself, found)).alias("m")).select(*SAME_TEXT, "m.*")
    rows = rows.groupBy(*SAME_TEXT, "kind", "n").agg(F.first("gap").alias("gap"), F.first("match").alias("match"), F.count("*").alias("copies"))
    so_far = Window.partitionBy(*SAME_TEXT, "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    value = F.length(F.regexp_extract("match", KINDS[0][2], 2))
    return rows.where((F.col("kind").isNull()) | (F.col("kind") != 0) | (value >= SHORTEST_VALUE)).drop("gap", "match", "n")


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """``parts`` without the weak ones that lack a complementary part near them.

    Near means that at most ``reach`` code points lie between the end of one
    part and the start of the other. The interval join runs on cells of that
    width, and a part is in every cell it touches: per document, cell and role
    only the first start and last end are kept, so a part meets one row of each
    role in its own cells and the two beside them, however many parts a
    document has.
    """
    roles = F.element_at(F.array(*[F.lit(role) for _, role, _ in KINDS]), F.col("kind") + 1)
    first_cell, last_cell = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    there = parts.where("kind is not null").withColumns({"c": F.explode(F.sequence(first_cell, last_cell)), "role": roles})
    there = there.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), "c", "role")
    there = there.agg(F.min("start").alias("first"), F.max("end").alias("last"))
    weak = parts.where(F.col("kind") >= BASE_KINDS)
    around = weak.withColumn("cell", F.explode(F.sequence(first_cell - 1, last_cell + 1)))
    meets = (
        F.col("doc_id").eqNullSafe(F.col("d"))
        & (F.col("text_key") == F.col("t"))
        & (F.col("cell") == F.col("c"))
        & (F.col("last") >= F.col("start") - reach)
        & (F.col("first") <= F.col("end") + reach)
    )
    near = around.join(there, meets).groupBy(*parts.columns).agg(F.collect_set("role").alias("roles"))
    complete = F.lit(False)
    for number, (kind, _, _) in enumerate(KINDS[BASE_KINDS:], BASE_KINDS):
        needed = F.array(*[F.lit(role) for role in NEEDS[kind]])
        complete = complete | ((F.col("kind") == number) & (F.size(F.array_except(needed, "roles")) == 0))
    sure = parts.where(F.col("kind").isNull() | (F.col("kind") < BASE_KINDS))
    return sure.unionByName(near.where(complete).drop("roles"))


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id``, ``text_key``, ``copies`` and the sorted ``spans`` of each different document.

    A span has ``start``, ``kind`` (its place in ``KINDS``), ``end`` and
    ``free``, where text not covered by earlier spans begins. A null text is
    empty and has no spans. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    linked = link_parts(store(find_parts(docs)), reach)
    earlier = Window.partitionBy(*SAME_TEXT).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = linked.withColumn("free", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end", "free"))
    own_copies = F.max(F.when(F.col("kind").isNull(), F.col("copies"))).alias("copies")
    return spans.groupBy(*SAME_TEXT).agg(own_copies, F.array_sort(F.collect_list(span)).alias("spans"))


def mask_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Rows without secrets stay as they are, a null text included; ``n_chars``
    follows the new text where it changes.
    """
    found = find_secrets(docs, reach).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.col("spans").alias("found_spans"))
    match = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    text, spans = F.col("text"), F.col("found_spans")

    def masked(span: Column) -> Column:
        before = F.substring(text, span["free"] + 1, F.greatest(span["start"] - span["free"], F.lit(0)))
        return F.when(span["start"] >= span["free"], F.concat(before, F.lit(MASK))).otherwise("")

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    clean = F.concat(F.array_join(F.transform(spans, masked), ""), rest)
    joined = docs.join(found, match, "left").withColumn("text", F.when(spans.isNull(), text).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return joined.select(*docs.columns)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, digest and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.array(*[F.lit(kind) for kind, _, _ in KINDS])

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind][0]}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("doc_id", number(0), number(1), number(2), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
