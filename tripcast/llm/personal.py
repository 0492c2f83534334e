"""Personal data in texts: strict patterns, and look-alikes chosen by boosted trees.

E-mail and IP addresses, card numbers and phone numbers in their strict form
are always reported. Loose patterns propose further spans, also inside text
that a strict pattern took whole and gave up. Boosted trees compare their
format and context with those of the strict finds; a threshold per kind,
set on finds the trees have not seen, decides. Everything runs as Spark SQL
expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.batches import store

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "A-Za-z0-9._%+-"
# A pattern starts where the last one ended or a run of its characters begins, so no run is tried from each place in it.
STRICT = [
    rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
AT, DOT = (rf"(?:{sign}|\x20?[\[(]\x20?(?i:{word}|{sign})\x20?[\])]\x20?)" for sign, word in (("@", "at"), (r"\.", "dot")))
GAP = r"[\x20.-]"
LOOSE = [
    rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    rf"(?<![0-9])[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    rf"(?<![0-9])(?:[0-9]{{12,19}}|[0-9]{{4}}(?:{GAP}[0-9]{{4}}){{2}}{GAP}[0-9]{{2,7}}|[0-9]{{4}}{GAP}[0-9]{{6}}{GAP}[0-9]{{5}})(?![0-9])",
    rf"(?:(?:\+|(?<![0-9])00)[0-9]{{1,3}}{GAP}?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:(?:{GAP}?[0-9]{{3,4}}){{2}}|(?:{GAP}?[0-9]{{2}}){{3,4}})"
    rf"|\([0-9]{{2,4}}\){GAP}?[0-9]{{3}}{GAP}?[0-9]{{3,4}}|(?<![0-9])[0-9]{{3}}{GAP}[0-9]{{3}}{GAP}[0-9]{{4}})(?![0-9])",
]
# What a text must hold for any pattern of a group to match, tried first, and the numbers of those patterns.
GROUPS = [(r"@|[\[(]\x20?(?i:at)\x20?[\])]", (0, 4)), (r"[0-9][\x20().\[\]0-9dotDOT-]{5,}[0-9]", (1, 2, 3, 5, 6, 7))]
# Words before a span that speak for each kind, and those that speak for another number.
CUES = ["mail|contact|write to|reach", r"\bip\b|host|server|address|ping", "card|visa|credit|debit|karte|tarjeta|carte", "tel|phone|call|fax|mobile|whatsapp"]
OTHER_NUMBER = r"version|order|invoice|isbn|serial|build|release|\bref\b|\bid\b"
CONTEXT = 24
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SAME_TEXT = ["doc_id", "text_key"]


def _matches(number: int, pattern: str) -> Column:
    """The matches of one pattern with the text around them, then the rest of the text without one."""
    text = F.col("text")
    found = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")),
        lambda pair, i: F.struct(
            F.lit(number).alias("pattern"), i.alias("n"), F.length(pair["gap"]).alias("gap"), pair["match"].alias("match"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), F.left(pair["gap"], F.lit(1)).alias("begins")),
    )
    return F.when(text.rlike(pattern), found)


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""

    def part(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda total, place: total + F.coalesce(part(place), F.lit(0))) % 10 == 0


def _sound(kind: Column, match: Column) -> Column:
    """Whether a match has numbers that its kind can have."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == 0, True)
            .when(kind == 1, F.regexp_replace(match, "[^0-9]+", ".").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"))
            .when(kind == 2, F.when(size.between(14, 19), passes_luhn(digits)).otherwise(False))
            .otherwise(size.between(10, 15)))


def propose_spans(docs: DataFrame) -> DataFrame:
    """A row per strict or loose match, and one without a ``kind`` per document.

    ``start`` and ``end`` are code points, the end exclusive; ``strict`` tells
    the sound matches of the strict patterns, ``sound`` all with possible
    numbers; ``before`` and ``after`` are the text around. Documents are told
    apart by ``doc_id`` and a hash of their text; repeated rows are one
    document here, with their number in ``copies``.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    none = F.array(F.struct(*[F.lit(None).cast(t).alias(c) for c, t in [("pattern", "int"), ("n", "int"), ("gap", "int"), ("match", "string"), ("before", "string"), ("begins", "string")]]))
    patterns = STRICT + LOOSE
    groups = [F.when(F.col("text").rlike(needed), F.flatten(F.array_compact(F.array(*[_matches(i, patterns[i]) for i in numbers])))) for needed, numbers in GROUPS]
    found = F.flatten(F.array_compact(F.array(*groups)))
    rows = docs.select("doc_id", text).select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.concat(none, found)).alias("m")).select(*SAME_TEXT, "m.*")
    rows = rows.repartition(*SAME_TEXT).groupBy(*SAME_TEXT, "pattern", "n").agg(*[F.first(c).alias(c) for c in ("gap", "match", "before", "begins")], F.count("*").alias("copies"))
    in_order = Window.partitionBy(*SAME_TEXT, "pattern").orderBy("n")
    end = F.sum(F.col("gap") + F.length("match")).over(in_order)
    rows = rows.withColumns({"end": end, "after": F.lead("begins").over(in_order)}).where("pattern is null or match is not null")
    rows = rows.withColumns({"start": F.col("end") - F.length("match"), "kind": F.col("pattern") % len(KINDS)})
    rows = rows.withColumn("sound", F.when(F.col("kind").isNotNull(), _sound(F.col("kind"), F.col("match"))))
    strict = F.col("pattern") < len(KINDS)
    return rows.where(F.col("kind").isNull() | ~strict | F.col("sound")).select(*SAME_TEXT, "copies", "kind", "start", "end", strict.alias("strict"), "sound", "match", "before", "after")


def _features(spans: DataFrame) -> DataFrame:
    """``features`` of each loose match; what only a strict pattern asks for, such as a plus sign, is none."""
    match, before, kind = F.col("match"), F.lower("before"), F.col("kind")
    groups = F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0))
    cue = F.when(kind == 0, before.rlike(CUES[0]))
    for number, words in enumerate(CUES[1:], 1):
        cue = cue.when(kind == number, before.rlike(words))
    values = {
        "of_kind": kind,
        "is_sound": F.col("sound"),
        "digits": F.length(F.regexp_replace(match, "[^0-9]", "")),
        "letters": F.least(F.length(F.regexp_replace(match, r"(?i:[\[(]\x20?(?:at|dot)\x20?[\])]|[^a-z])", "")), F.lit(40)),
        "groups": F.size(groups),
        "longest_group": F.array_max(F.concat(F.array(F.lit(0)), F.transform(groups, F.length))),
        "touches_before": before.rlike(r"[\p{L}0-9_=/#.-]\z"),
        "touches_after": F.col("after").rlike(r"^[\p{L}0-9_/=]"),
        "cue": cue,
        "other_number": before.rlike(OTHER_NUMBER),
    }
    wide = spans.withColumns({f"f_{name}": F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})
    return VectorAssembler(inputCols=[f"f_{name}" for name in values], outputCol="features").transform(wide).drop(*[f"f_{name}" for name in values])


def _beside_strict(spans: DataFrame) -> DataFrame:
    """``spans`` with ``equal`` and ``overlaps``: whether a strict one has the same or shared places."""
    place = Window.partitionBy(*SAME_TEXT, "kind", "start", "end")
    earlier = Window.partitionBy(*SAME_TEXT).orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*SAME_TEXT).orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    end, start = (F.when(F.col("strict"), F.col(c)) for c in ("end", "start"))
    overlaps = (F.max(end).over(earlier) > F.col("start")) | (F.min(start).over(later) < F.col("end"))
    return spans.withColumns({"equal": F.max("strict").over(place), "overlaps": F.coalesce(overlaps, F.lit(False))})


ROWS_PER_TASK = 20_000


@dataclass
class Judge:
    """Boosted trees over loose matches and the score that each kind must reach."""

    trees: GBTClassificationModel
    thresholds: dict[int, float]

    def choose(self, spans: DataFrame) -> DataFrame:
        """The ``spans`` that score high enough."""
        least = F.lit(None).cast("double")
        for kind, threshold in self.thresholds.items():
            least = F.when(F.col("kind") == kind, F.lit(threshold)).otherwise(least)
        return _scored(self.trees, _features(spans)).where(F.col("likely") >= least).select(spans.columns)


def _scored(trees: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    return trees.transform(spans).withColumn("likely", vector_to_array("probability")[1])


def train_judge(spans: DataFrame, rounds: int = 15, precision: float = 0.9) -> Judge | None:
    """Trees that tell strict finds from other loose matches, by format and context alone.

    They learn from the loose matches of three quarters of the documents, by a
    hash. On the others each kind gets its threshold: the lowest score, from
    one half on, above which at least a share ``precision`` of the matches are
    strict finds. A kind without such a score gets none. The result is None if
    there is no strict find or nothing else to learn from.
    """
    loose = spans.where(~F.col("strict")).withColumn("label", F.coalesce("equal", F.lit(False)).cast("double"))
    held = F.pmod(F.xxhash64(*SAME_TEXT), F.lit(4)) == 0
    rows = store(_features(loose).select("kind", "label", "features", held.alias("held")))
    rows = rows.coalesce(1 + rows.count() // ROWS_PER_TASK)  # many rounds over few rows cost mostly task starts
    if rows.where("not held").select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(rows.where("not held"))
    scores = _scored(trees, rows.where("held")).groupBy("kind", "likely").agg(F.sum("label").alias("finds"), F.count("*").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("likely"))
    shares = scores.withColumn("share", F.sum("finds").over(above) / F.sum("n").over(above))
    least = shares.where(F.col("share") >= precision).groupBy("kind").agg(F.min("likely").alias("least"))
    return Judge(trees, {r["kind"]: max(r["least"], 0.5) for r in least.collect()})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``copies`` and the sorted ``spans`` of each different document.

    A span has ``start``, ``kind`` (its place in ``KINDS``), ``end``,
    ``strict`` and ``free``, where text not covered by earlier spans begins.
    Spans that the trees add never overlap a strict one. A null text is empty
    and has no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spans = store(_beside_strict(propose_spans(docs)))
    judge = train_judge(spans)
    sure = spans.where("kind is null or strict")
    if judge:
        sure = sure.unionByName(judge.choose(spans.where("not strict and not overlaps and sound")))
    earlier = Window.partitionBy(*SAME_TEXT).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    sure = sure.withColumn("free", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end", "strict", "free"))
    own_copies = F.max(F.when(F.col("kind").isNull(), F.col("copies"))).alias("copies")
    return sure.groupBy(*SAME_TEXT).agg(own_copies, F.array_sort(F.collect_list(span)).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    Texts without personal data stay as they are; ``n_chars`` follows a
    changed text.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.col("spans").alias("found_spans"))
    text, spans, names = F.col("text"), F.col("found_spans"), F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def replaced(span: Column) -> Column:
        kept = F.substring(text, span["free"] + 1, F.greatest(span["start"] - span["free"], F.lit(0)))
        return F.when(span["start"] >= span["free"], F.concat(kept, F.get(names, span["kind"]))).otherwise("")

    rest = F.substring(text, F.array_max(spans["end"]) + 1, F.length(text))
    clean = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(spans, replaced), ""), rest))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    joined = docs.join(found, same, "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return joined.select(*docs.columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers, digest and places of the personal data in every document; the numbers are those of strict finds."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("doc_id", *map(number, range(len(KINDS))), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
