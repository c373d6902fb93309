"""Mixing sources to target weights by hash thresholds.

Every source gets a share of the mix by its weight, up to a number of passes
over its documents. Whole passes are taken of all its documents; what is left
of its target is taken from those whose hash lies below a threshold. The
threshold is found from histograms: words are summed by source and hash bucket,
and only the bucket in which the budget runs out is divided further. So nothing
is sorted, a large source is summed in many tasks, and a rerun takes the same
documents. The thresholds of a source for a growing target are nested: a larger
target keeps all that a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.tables import freeze, spare_names, word_count
from wattline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Passes over a source's documents that a mix may take at most.
MOST = 3
#: A histogram has 2 ** BITS buckets; LEVELS of them reach single hash values.
LEVELS, BITS = 4, 15


def repeating_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add `weight` to a table of sources: the weights in turn, by the sources'
    names in code point order, null last. One row a source is ordered."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int")))


def source_targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """Add `target` to sources (source, source_size, weight): their share, by
    weight, of the sum of all sizes. No target exceeds `most` times its source's
    size; what such a source can't give is shared among the others by weight.

    Sources reach their limit in the order of limit / weight. Walking through
    them in that order gives the common level, target / weight, of the rest.
    """
    limit, size, weight = F.col("source_size") * float(most), F.col("source_size"), F.col("weight")
    order = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(size).over(before), F.lit(0)) * float(most)
    rest = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    level = (F.sum(size).over(everything) - full) / rest
    levelled = sources.withColumn("_level", level)
    # the first source that its limit doesn't hold back has the level of all such
    common = F.min(F.when(F.col("_level") * weight <= limit, F.struct(limit / weight, "_level"))).over(everything)
    return levelled.withColumn("target", F.least(
        limit, F.coalesce(common["_level"] * weight, limit))).drop("_level")


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of `budgets` (source, budget), the threshold below which
    the hashes of `sized` (source, size, point) make up the budget.

    Of the document at the boundary the nearer side is taken, so the words
    taken are at most half a document from the budget. Equal hashes, as of
    repeated rows, fall on one side together.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left"))
    inside = sized.select("source", "size", "point")
    for level in range(1, LEVELS + 1):
        below = BITS * (LEVELS - level)
        counted = inside.groupBy("source", F.shiftright("point", below).alias("bucket")).agg(
            F.sum("size").alias("_size"))
        met = counted.alias("c").join(state.select("source", "left").alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select(
            "c.source", "bucket", "_size", "left")
        before = F.coalesce(F.sum("_size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        boundary = met.withColumn("_before", before).where(
            (F.col("_before") <= F.col("left")) & (F.col("left") < F.col("_before") + F.col("_size")))
        state = freeze(boundary.select("source", F.col("bucket").alias("prefix"), (
            F.col("left") - F.col("_before")).alias("left"), "_size"), "mix-boundary")
        if level < LEVELS:
            inside = freeze(inside.alias("i").join(state.alias("s"), F.col("i.source").eqNullSafe(
                F.col("s.source")) & (F.shiftright("point", below) == F.col("prefix"))).select(
                "i.source", "size", "point"), "mix-inside")
    return state.select("source", (F.col("prefix") + (F.col("left") * 2 >= F.col("_size")).cast("long"))
                        .alias("threshold"))


def _point(docs: DataFrame, text: str = "text") -> Column:
    """A document's place among the hash values, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col(text)), 64 - LEVELS * BITS)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often the mix takes each document (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (words of its source in
    the mix) and times, 0 to `most`. Null texts have size 0, null is a source
    like others, and an empty table gives no rows. Rows that repeat in doc_id
    and text are taken equally often.
    """
    sized = freeze(docs.select("doc_id", "source", word_count().alias("size"), _point(docs).alias("point")), "mix")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = freeze(source_targets(repeating_weights(sources, weights), most).withColumn(
        "passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    thresholds = hash_thresholds(sized, targets.where("budget > 0"))
    plan = targets.alias("t").join(thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left").select(
        "t.source", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") + (F.col("point") < F.col("threshold")).cast("long")).alias("times"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mix itself: each document with all its columns, as often as taken."""
    times, doc = spare_names(docs, "_times", "_doc")
    chosen = mix_sources(docs, weights, most).where("times > 0").select(
        F.col("doc_id").alias(doc), F.col("times").alias(times)).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col(doc))).withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(times, doc)


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that the mix takes of every document, repeats counted."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
