"""Find personal data in texts and replace it, with built-in functions and boosted trees.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  Their spans always count.  What they miss, such as two card numbers
side by side that read as one long number, is looked for in a second way:

1. Generators of high recall propose spans, which may overlap.
2. Boosted trees score each by its format (length, digits, separators, check
   digit) and context (the characters and words around it).  They learn which
   proposals look like those that the strict patterns confirm.
3. Per kind, the score from which enough held-out proposals are confirmed is the
   threshold.  Proposals above it that touch no other span are added, best first.

Positions count code points; ends are exclusive.  Defined cases: a null text
counts as empty; ids may be null or repeat, as rows are told apart without them, and
columns may have any names, as each row travels as one value;
with too few proposals of either sort to learn from, only strict spans are found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackscope.llm.columns import whole_text
from trackscope.llm.staging import stage

KINDS = ("email", "ip", "card", "phone")
BLOCK = 256  # matches located together
MIN_CONFIRMED = 0.9
CONTEXT = 16

# A match can start only where a run starts or the last match ended, and runs
# are never given back: long runs without a match stay cheap.
LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ["kind_no", "length", "n_digits", "n_separators", "luhn", "parts_fit", "plus", "brackets",
            "space_before", "letter_before", "space_after", "letter_after", "named"]
SPAN = "array<struct<kind:string,start:int,end:int>>"
FOUND = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    places = F.transform(F.split(F.reverse(number), ""), worth)
    total = F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.when(F.length(number) > 0, total % 10 == 0).otherwise(False)


def is_strict(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
            "card": F.when(n.between(13, 19), passes_luhn(digits(value))).otherwise(False),
            "phone": n.between(9, 15)}[kind]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed a single time, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str, kind: str) -> Column:
    """The pattern's matches, leftmost first and not overlapping, with their places.

    A growing array is copied at every step, so matches are located in blocks: first
    within their block, then by where the block starts.  The characters before and after
    come from the gaps, as finding a place in a long text takes long.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.array().cast(FOUND)

    def with_context(parts: Column) -> Column:
        def around(part: Column, i: Column) -> Column:
            last, next_ = F.get(parts, i - 1), F.get(parts, i + 1)
            before = F.concat(F.coalesce(F.right(last["value"], F.lit(CONTEXT)), F.lit("")), part["gap"])
            after = F.concat(next_["gap"], F.coalesce(F.left(next_["value"], F.lit(CONTEXT)), F.lit("")))
            return F.struct(F.length(part["gap"]).alias("gap"), part["value"].alias("value"),
                            F.right(before, F.lit(CONTEXT)).alias("before"),
                            F.left(after, F.lit(CONTEXT)).alias("after"))
        return F.transform(parts, around)

    def step(done: Column, part: Column) -> Column:
        start = done["end"] + part["gap"]
        end = (start + F.coalesce(F.length(part["value"]), F.lit(0))).cast("int")
        found = F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"),
                         end.alias("end"), part["value"].alias("value"),
                         part["before"].alias("before"), part["after"].alias("after"))
        return F.struct(end.alias("end"), F.concat(done["found"], F.array(found)).alias("found"))

    def in_blocks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda first: F.aggregate(
            F.slice(parts, first, F.lit(BLOCK)), F.struct(F.lit(0).alias("end"), empty.alias("found")), step))

    def next_start(starts: Column, done: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + done["end"]))

    def moved(done: Column, start: Column) -> Column:
        found = F.filter(done["found"], lambda span: span["value"].isNotNull())
        return F.transform(found, lambda span: F.struct(
            span["kind"].alias("kind"), (span["start"] + start).alias("start"),
            (span["end"] + start).alias("end"), span["value"].alias("value"),
            span["before"].alias("before"), span["after"].alias("after")))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), next_start)
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), moved))

    return once(once(once(parts, with_context), in_blocks), joined)


def confirmed(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: is_strict(kind, span["value"]))


def of_kind(spans: str | Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def spot(docs: DataFrame, text_column: str) -> DataFrame:
    """(doc, row, strict, proposed): each row, its number, and its strict and proposed spans; written once."""
    text = whole_text(text_column)
    read = {"email": F.when(text.contains("@"), text).otherwise("")}
    with_digits = F.when(text.rlike("[0-9]"), text).otherwise("")
    strict = [confirmed(located(read.get(k, with_digits), STRICT[k], k), k) for k in KINDS]
    proposed = [located(read.get(k, with_digits), PROPOSED[k], k) for k in KINDS]
    return stage(docs.select(F.struct("*").alias("doc"), F.concat(*strict).alias("strict"), F.concat(*proposed).alias("proposed"))
                 .withColumn("strict", F.transform("strict", lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPAN))
                 .withColumn("row", F.monotonically_increasing_id()), "personal_data")


def proposals(spotted: DataFrame) -> DataFrame:
    """One row per proposed span, with its features and whether a strict span confirms it."""
    value, kind_no = F.col("value"), F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))

    def number(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    # Both sorts of spans as rows: a strict one that starts before the end of a proposed
    # one overlaps it if it ends after its start, and so does then the last to end.
    strict = spotted.select("row", F.inline("strict")).withColumn("known", F.lit(True))
    both = (spotted.select("row", F.inline("proposed")).withColumn("known", F.lit(False))
            .unionByName(strict, allowMissingColumns=True)
            .withColumn("place", F.when(F.col("known"), F.col("start")).otherwise(F.col("end") - 1)))
    earlier = Window.partitionBy("row").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    rows = (both.withColumn("reach", F.max(F.when(F.col("known"), F.col("end"))).over(earlier))
            .withColumn("same", F.max("known").over(Window.partitionBy("row", "kind", "start", "end")))
            .where("not known"))
    return rows.select(
        "row", "kind", "start", "end", number(F.col("same")).alias("label"),
        F.coalesce(F.col("reach") > F.col("start"), F.lit(False)).alias("taken"),
        kind_no.cast("double").alias("kind_no"), F.length(value).cast("double").alias("length"),
        F.length(digits(value)).cast("double").alias("n_digits"),
        F.length(F.regexp_replace(value, "[^\\x20.()-]", "")).cast("double").alias("n_separators"),
        number(passes_luhn(digits(value))).alias("luhn"),
        number(is_strict("ip", value)).alias("parts_fit"),
        number(value.startswith("+")).alias("plus"), number(value.contains("(")).alias("brackets"),
        number(F.col("before").rlike("(^|\\s)$")).alias("space_before"),
        number(F.col("before").rlike("\\p{L}$")).alias("letter_before"),
        number(F.col("after").rlike("^(\\s|$)")).alias("space_after"),
        number(F.col("after").rlike("^\\p{L}")).alias("letter_after"),
        number(F.lower("before").rlike("mail|tel|phone|call|fax|card|visa|addr|host")).alias("named"))


def with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(with_features(rows)).withColumn(
        "score", vector_to_array("probability")[1])


def fit(rows: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees over the proposals of half the rows, and each kind's threshold from all others."""
    half = F.xxhash64("row") % 2 == 0
    learn = rows.where(half)
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(with_features(learn))
    step = F.floor(F.col("score") * 20) / 20
    found = scored(model, rows.where(~half)).groupBy("kind", step.alias("step")).agg(
        F.sum("label").alias("confirmed"), F.count("*").alias("n")).collect()
    thresholds = {}
    for kind in KINDS:
        for cut in (i / 20 for i in range(10, 20)):
            above = [r for r in found if r["kind"] == kind and r["step"] >= cut - 1e-9]
            n = sum(r["n"] for r in above)
            if n and sum(r["confirmed"] for r in above) >= MIN_CONFIRMED * n:
                thresholds[kind] = cut
                break
    return model, thresholds


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(doc, strict, spans): each row as ``doc``, the spans of the strict patterns, and all spans.

    The last two are arrays of (kind, start, end), ordered by kind as in KINDS, then by start.
    """
    spotted = spot(docs, text_column)
    rows = stage(proposals(spotted.where(F.size("proposed") > 0)), "proposals")
    fitted = fit(rows)
    plain = spotted.drop("proposed")
    if fitted is None or not fitted[1]:
        return plain.withColumn("spans", F.col("strict")).drop("row")
    model, thresholds = fitted
    least = F.coalesce(*[F.when(F.col("kind") == k, t) for k, t in thresholds.items()], F.lit(2.0))
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), "start", "end", "kind")))

    def take(taken: Column, span: Column) -> Column:
        free = ~F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))
        chosen = F.array(F.struct(span["kind"].alias("kind"), span["start"].alias("start"),
                                  span["end"].alias("end")))
        return F.when(free, F.concat(taken, chosen)).otherwise(taken)

    # Only spans that hang together compete; a new group starts where all earlier ones have ended.
    in_order = Window.partitionBy("row").orderBy("start", "end", "kind")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    added = (scored(model, rows.where("not taken")).where(F.col("score") >= least)
             .withColumn("apart", F.coalesce((F.col("start") >= reach).cast("int"), F.lit(1)))
             .withColumn("together", F.sum("apart").over(in_order))
             .groupBy("row", "together").agg(best.alias("best"))
             .select("row", F.aggregate("best", F.array().cast(SPAN), take).alias("added"))
             .groupBy("row").agg(F.flatten(F.collect_list("added")).alias("added")))
    both = F.concat("strict", F.coalesce("added", F.array().cast(SPAN)))
    ordered = F.concat(*[F.array_sort(of_kind(both, k)) for k in KINDS])
    return plain.join(added, "row", "left").withColumn("spans", ordered).drop("row", "added")


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, as in ``[EMAIL]``."""
    found = find_personal_data(docs, text_column)
    text = F.col("doc")[text_column]
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        # Of overlapping spans the first is named; the rest of the others goes too.
        added = F.when(span["start"] >= done["end"], F.concat(kept, F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.concat(done["out"], F.coalesce(added, F.lit(""))).alias("out"))

    clean = F.aggregate(by_place, F.struct(F.lit(0).alias("end"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text))))
    redacted = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(F.col("doc").withField(text_column, redacted).alias("doc")).select("doc.*")


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: strict spans of each kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # The text stays behind once its spans are known.
    found = find_personal_data(docs)
    counts = [F.size(of_kind("strict", k)).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(span_list("strict"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
