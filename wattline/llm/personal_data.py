"""Personal data: format rules, and boosted trees for everything beside them.

Addresses, card and phone numbers in their strict formats are always found.
Loose patterns propose more spans: any digit group long enough, and addresses
written with (at). Gradient-boosted trees judge those by their shape and by
the words before them, and a threshold calibrated on held-out examples selects
what is redacted.

The trees become a column expression, so the scan is one pass of built-in
functions over the texts, without an exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import spare_names, whole_text
from wattline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
#: Strict formats. Possessive quantifiers keep them linear on any text.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose patterns, whose matches the trees judge.
PROPOSALS = (
    r"(?<![A-Za-z0-9])\(?[0-9][0-9 ().:/,-]{5,}[0-9](?![A-Za-z0-9])",
    rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
)
CONTEXT = 24
SPAN = "struct<kind: string, start: int, end: int, value: string, before: string>"
#: Items gathered before they are added to a longer array, and characters of a
#: text in which a place is sought.
BLOCK, SLICE = 64, 1024
MARK, OTHER_MARK = "\x01", "\x02"
PRECISION = 0.98
EXAMPLES = 6000
FEATURES = ("length", "digits", "groups", "longest", "first", "dots", "dashes", "spaces",
            "brackets", "marks", "at", "cue", "anticue")
CUE = r"(?i)(?:tel|phone|call|fax|mobile|cell|contact|card|ssn|account|iban|mail|reach me)[^A-Za-z0-9]*$"
ANTICUE = r"(?i)(?:isbn|page|pages|version|order|date|item|total|article|section|[$€£])[^A-Za-z0-9]*$"
#: Made-up training shapes; each 0 becomes a random digit.
PERSONAL_SHAPES = ("(000) 000-0000", "000-000-0000", "000.000.0000", "000 000 0000", "000-00-0000",
                   "0000-0000-0000", "00 00 00 00 00", "0000 000000", "x0(at)mail.com",
                   "x [at] mail [dot] org")
OTHER_SHAPES = ("2000-00-00", "00/00/2000", "00.00.2000", "00:00:00", "0,000,000", "000,000.00",
                "1990-2000", "000-0-00-000000-0", "00000000", "0.00.000", "00, 00, 00", "000000000000",
                "2000-00-00 00:00", "0.000000")
PERSONAL_WORDS = ("call ", "phone: ", "Tel. ", "contact ", "and ", "the ", "at ", "")
OTHER_WORDS = ("page ", "version ", "ISBN ", "date: ", "total $", "and ", "the ", "at ", "")


def _blocks(items: Column, size: int) -> Column:
    """An array's items in arrays of at most `size`; an empty one has one."""
    # a one-element array names the items, so that they are computed once
    return F.transform(F.array(items), lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(whole) / size).cast("int") - 1, F.lit(0))),
        lambda i: F.slice(whole, i * size + 1, F.lit(size))))[0]


def _gather(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            kind: str, finish: Callable[[Column], Column], level: int = 2) -> Column:
    """Go through an array with a carried value. `step` takes it and an item,
    and gives the next one and an array of results of type `kind`; `finish`
    takes the last `carry` and all results, `made`.

    Spark copies a growing array at every step. So results are gathered in
    blocks, and these in larger blocks, which keeps long arrays near linear.
    """
    start = F.struct(carry.alias("carry"), F.expr(f"cast(array() as array<{kind}>)").alias("made"))
    grown = lambda state, carry, made: F.struct(
        carry.alias("carry"), F.concat(state["made"], made).alias("made"))
    if level == 0:
        return F.aggregate(items, start, lambda state, item: grown(state, *step(state["carry"], item)), finish)
    return F.aggregate(_blocks(items, BLOCK ** level), start, lambda state, block: _gather(
        block, state["carry"], step, kind, lambda done: grown(state, done["carry"], done["made"]), level - 1), finish)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places, in code points, and up to `CONTEXT`
    characters before them. `text` has no `MARK`."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK, -1)
    last = lambda value: F.substring(value, -CONTEXT, CONTEXT)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.lit("").alias("before"))

    def step(state: Column, part: Column) -> tuple[Column, Column]:
        end = state["at"] + F.char_length(part)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"),
                        part.alias("value"), state["before"].alias("before"))
        after = F.struct(end.alias("at"), (~state["hit"]).alias("hit"),
                         last(F.concat(state["before"], last(part))).alias("before"))
        return after, F.when(state["hit"], F.array(span)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))

    return _gather(parts, start, step, SPAN, lambda done: done["made"])


def _meets(spans: Column, span: Column) -> Column:
    """Whether a span overlaps one of `spans`, which are in order and apart:
    halving finds the first that ends after the span's start."""
    size = F.size(spans)

    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        early = F.get(spans, middle)["end"] <= span["start"]
        return F.when(state["low"] >= state["high"], state).when(
            early, F.struct((middle + 1).alias("low"), state["high"].alias("high"))).otherwise(
            F.struct(state["low"].alias("low"), middle.alias("high")))

    place = F.aggregate(F.sequence(F.lit(1), F.length(F.bin(size))),
                        F.struct(F.lit(0).alias("low"), size.alias("high")), halve, lambda state: state["low"])
    return F.coalesce(F.get(spans, place)["start"] < span["end"], F.lit(False))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts
    twice, with its digits summed."""
    worth = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (
            F.length(F.regexp_replace(p, "^0+", "")) <= 3) & (p.cast("decimal(38,0)") <= 255))
    if kind == "card":
        return F.when((n >= 13) & (n <= 19), _luhn(_digits(value))).otherwise(False)
    return (n >= 9) & (n <= 15) if kind == "phone" else F.lit(True)


def _strict(text: Column, kind: str, pattern: str) -> Column:
    return F.filter(_spans(text, pattern, kind), lambda s: _valid(kind, s["value"]))


def features(value: Column, before: Column) -> list[Column]:
    """`FEATURES` of a proposed span and the text before it."""
    count = lambda chars: F.length(F.regexp_replace(value, f"[^{chars}]", ""))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    longest = F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0))
    first = F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0))
    flag = lambda c: c.cast("int")
    return [c.cast("double") for c in (
        F.length(value), count("0-9"), F.size(groups), longest, first, count("."), count("-"),
        count(" "), count("()"), count(",:/"), flag(value.rlike(r"[(\[]at[)\]]")),
        flag(before.rlike(CUE)), flag(before.rlike(ANTICUE)))]


def examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Made-up labelled spans: personal shapes (1) and other numbers (0)."""
    dice = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda values, salt: F.get(F.array(*map(F.lit, values)), dice(salt, len(values)))
    personal = F.col("id") % 2 == 1
    shape = F.when(personal, pick(PERSONAL_SHAPES, "shape")).otherwise(pick(OTHER_SHAPES, "shape"))
    filled = F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c == "0", F.pmod(F.xxhash64(F.col("id"), i), F.lit(10)).cast("string")).otherwise(c)), "")
    made = spark.range(0, rows, 1, 4).select(
        "id", personal.cast("double").alias("label"), filled.alias("value"),
        F.when(personal, pick(PERSONAL_WORDS, "words")).otherwise(pick(OTHER_WORDS, "words")).alias("before"))
    return made.select("id", "label", *[c.alias(n) for n, c in zip(
        FEATURES, features(F.col("value"), F.col("before")))])


def _tree(node, values: list[Column]) -> Column:
    """A regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= float(split.threshold()),
                  _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


class Judge:
    """Boosted trees and the chance from which a proposal is redacted."""

    def __init__(self, model: GBTClassificationModel, threshold: float = 0.5):
        self.trees = [t._java_obj.rootNode() for t in model.trees]
        self.weights = model.treeWeights
        self.threshold = threshold

    def chance(self, values: list[Column]) -> Column:
        margin = sum((_tree(t, values) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def train(spark: SparkSession) -> Judge:
    """Fit the trees on four fifths of the examples and calibrate on the rest:
    the lowest threshold at which `PRECISION` of the selected are personal."""
    made = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples(spark))
    fitted = GBTClassifier(maxIter=12, maxDepth=3, seed=7).fit(made.where("id % 10 < 8"))
    judge = Judge(fitted)
    chance = judge.chance([F.col(c) for c in FEATURES])
    steps = [i / 20 for i in range(2, 20)]
    right = made.where("id % 10 >= 8").select("label", chance.alias("p")).agg(
        *[(F.sum(F.when(F.col("p") >= t, F.col("label"))) / F.sum(F.when(F.col("p") >= t, 1.0))).alias(str(i))
          for i, t in enumerate(steps)]).first()
    judge.threshold = next((t for t, r in zip(steps, right) if r is not None and r >= PRECISION), steps[-1])
    return judge


def personal_spans(text: Column, judge: Judge) -> Column:
    """All spans of a text: the strict formats in order of kind and start, then
    the selected proposals, of kind `other`, that overlap none of them."""
    text = F.translate(text, MARK, OTHER_MARK)
    strict = F.struct(*[_strict(text, kind, pattern).alias(kind) for kind, pattern in FORMATS.items()])
    loose = F.concat(*[_spans(text, p, "other") for p in PROPOSALS])
    both = F.struct(strict.alias("strict"), loose.alias("loose"))

    def chosen(found: Column) -> Column:
        free = lambda s: ~reduce(or_, [_meets(found["strict"][kind], s) for kind in FORMATS])
        personal = lambda s: judge.chance(features(s["value"], s["before"])) >= judge.threshold
        return F.concat(*[found["strict"][kind] for kind in FORMATS],
                        F.array_sort(F.filter(found["loose"], lambda s: free(s) & personal(s))))

    # a one-element array names the lists, so that each is computed once
    return F.transform(F.transform(F.array(both), chosen)[0], lambda s: F.struct(s["kind"], s["start"], s["end"]))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of
    overlapping spans the first to start counts, and its rest goes as well."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    # places are counted from the start of a slice, not of the whole text
    slices = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SLICE}}}"), F.lit(0))

    def replaced(slices: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (F.floor(at / SLICE).cast("int") for at in (start, end))
            near = F.array_join(F.slice(slices, first + 1, last - first + 1), "")
            return F.substring(near, start % SLICE + 1, end - start)

        def step(at: Column, s: Column) -> tuple[Column, Column]:
            kept = F.concat(between(at, s["start"]), F.lit("<"), s["kind"], F.lit(">"))
            return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.array(kept)).otherwise(
                F.expr("cast(array() as array<string>)"))

        return _gather(ordered, F.lit(0), step, "string", lambda done: F.concat(
            F.array_join(done["made"], ""), between(done["carry"], F.char_length(text))))

    return F.transform(F.array(slices), replaced)[0]


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with the personal data in their texts replaced, and n_chars,
    where present, counted anew. Null texts stay null; no row goes."""
    spans, = spare_names(docs, "_spans")
    found = F.size(spans) > 0
    clean = docs.withColumn(spans, personal_spans(whole_text(), train(docs.sparkSession))).withColumn(
        "text", F.when(found, redact(F.col("text"), F.col(spans))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(found, F.char_length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return clean.drop(spans)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by format, a digest of the
    strict spans, and all spans. A null text has none."""
    judge = train(spark)
    found = read_table(spark, sf_dir, "documents").select(
        "doc_id", personal_spans(whole_text(), judge).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
