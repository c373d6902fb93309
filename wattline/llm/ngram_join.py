"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two sets that reach the threshold share a shingle among the first few of each,
under any fixed order of all shingles. Three orders are used. The first puts
rare shingles in front: two tables of fixed size count the words and the
shingles of all documents, and a shingle is as rare as the smaller of its own
count and its rarest word's. So a passage that many documents share comes last
in each of them. Documents that meet in the prefixes are candidates; the ascending and the descending
hash order must agree, and the sets' parity bits must not differ too often,
before the full sets are compared.

Documents with equal sets are one node throughout. Groups of near copies are
first tied to their most typical member; later, only nodes of different
components meet. So a group's links are never listed pair by pair, and yet no
link that joins two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.graph import components
from wattline.llm.tables import freeze, spare_names, whole_text
from wattline.llm.words import Words, shingle_hashes, text_bytes, word_hashes
from wattline.sources.tables import read_table

COUNTERS = 1 << 20
BLOCK = 1 << 14
PARITY_BITS = 512


@dataclass(frozen=True)
class Similarity:
    """Sets of `words`-word shingles link from `percent` per cent Jaccard."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """Shingles that a set of n must offer under each order."""
        return n + (-self.percent * n // 100) + 1

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            yield part, word_hashes(*text_bytes(part["text"]))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def corpus_counts(docs: DataFrame, k: int) -> np.ndarray:
    """Count all words (row 0) and all k-word shingles (row 1) of all documents
    in `COUNTERS` shared counters each. A counter is at least the count of any
    word or shingle that falls to it."""
    blocks = 2 * COUNTERS // BLOCK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, COUNTERS), np.int64)
        for _, words in _batches(batches):
            for row, hashes in zip(total, (words.hashes, shingle_hashes(words, k)[0])):
                row += np.bincount(_counter(hashes), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(range(blocks), pa.int32()),
            "team": pa.array([TaskContext.get().partitionId() // 256] * blocks, pa.int32()),
            "counts": [np.minimum(c, 0xFFFFFFFF).astype("<u4").tobytes()
                       for c in total.reshape(blocks, BLOCK)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "team": table["team"][:1],
                         "counts": [np.minimum(total, 0xFFFFFFFF).astype("<u4").tobytes()]})

    shape = "block int, team int, counts binary"
    sums = docs.select(whole_text().alias("text")).mapInArrow(count, shape)
    sums = sums.groupBy("block", "team").applyInArrow(add, shape)
    sums = sums.groupBy("block").applyInArrow(add, shape)
    rows = {r["block"]: r["counts"] for r in sums.collect()}  # 8 MB for any input
    return np.concatenate([np.frombuffer(rows[i], "<u4") if i in rows else np.zeros(BLOCK, "<u4")
                           for i in range(blocks)]).reshape(2, COUNTERS)


def _rarity(words: Words, shingles: np.ndarray, first: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """For each shingle, the smallest count that bounds its own from above."""
    word, least = counts[0][_counter(words.hashes)], counts[1][_counter(shingles)]
    # shingle i of a text begins at its word i; a short text has one shingle
    at = np.arange(len(shingles)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
    end = np.repeat(words.first[1:] - 1, np.diff(first))
    for j in range(k):
        least = np.minimum(least, word[np.minimum(at + j, end)])
    return least


DESCRIBED = ("doc_id long, text_key long, node long, n_shingles long, rare array<long>, "
             "low array<int>, high array<int>, parity array<long>")


def describe(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Each document's set size, node (a hash of the set), prefixes under the
    three orders, and parity bits. Null and empty texts have an empty set."""
    counts = docs.sparkSession.sparkContext.broadcast(corpus_counts(docs, rule.words))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for part, words in _batches(batches):
            shingles, first = shingle_hashes(words, rule.words)
            rarity = _rarity(words, shingles, first, table, rule.words)
            node, n, rare, low, high, parity = zip(*[
                _describe(shingles[a:b], rarity[a:b], rule)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist())])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(np.array(node, np.uint64).view(np.int64)),
                 pa.array(n, pa.int64()), _lists(rare, np.int64), _lists(low, np.int32),
                 _lists(high, np.int32), _lists(parity, np.int64)],
                names=["doc_id", "text_key", "node", "n_shingles", "rare", "low", "high", "parity"])

    text = whole_text()
    return freeze(docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"),
                              text.alias("text")).mapInArrow(sets, DESCRIBED), "ngram-sets")


def _lists(values: Sequence[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).view(kind)))


def _node(values: np.ndarray) -> int:
    """The name of a set: a hash of its sorted shingles, 0 for none."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) if len(values) else 0


def _describe(shingles: np.ndarray, rarity: np.ndarray, rule: Similarity) -> tuple:
    values, at = np.unique(shingles, return_index=True)
    parity = np.packbits(np.bincount((values % np.uint64(PARITY_BITS)).astype(np.int64),
                                     minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.uint64)
    if len(values) == 0:
        return 0, 0, values, np.zeros(0, np.uint32), np.zeros(0, np.uint32), parity
    p = rule.prefix(len(values))
    order = (rarity[at].astype(np.uint64) << np.uint64(32)) | (values >> np.uint64(32))
    short = lambda v: (v & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return (_node(values), len(values), values[np.argsort(order, kind="stable")[:p]],
            short(values[:p]), short(values[-p:]), parity)


def _may_link(a: str, b: str, rule: Similarity) -> Column:
    """Necessary for a link: sizes close enough, and no more differing parity
    bits than differing shingles allowed (each flips one bit)."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                for i in range(PARITY_BITS // 64))
    return ((100 * F.least(n_a, n_b) >= rule.percent * F.greatest(n_a, n_b))
            & (apart * (100 + rule.percent) <= (100 - rule.percent) * (n_a + n_b)))


def _verify(pairs: DataFrame, described: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) that pass all orders and then the exact comparison."""
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = described.select("node", "n_shingles", "low", "high", "parity").join(
        ends(pairs), "node", "left_semi").dropDuplicates(["node"])
    x, y = nodes.alias("x"), nodes.alias("y")
    kept = freeze(pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
                  .where(_may_link("x", "y", rule) & F.arrays_overlap("x.low", "y.low")
                         & F.arrays_overlap("x.high", "y.high")).select("a", "b"), "ngram-pairs")
    sets = _full_sets(docs, described.join(ends(kept), "node", "left_semi").groupBy("node").agg(
        F.min("text_key").alias("text_key")).select("text_key"), rule)
    full = (kept.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [rule.linked(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64))
                    for p, q in zip(batch["left"].to_pylist(), batch["right"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return freeze(full.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"),
                  "ngram-links")


def _full_sets(docs: DataFrame, keys: DataFrame, rule: Similarity) -> DataFrame:
    """The full shingle sets of the texts listed in `keys`, one for each node."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _batches(batches):
            shingles, first = shingle_hashes(words, rule.words)
            values = [np.unique(shingles[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array([_node(v) for v in values], np.uint64).view(np.int64)),
                 pa.array([v.tobytes() for v in values], pa.binary())], names=["node", "shingles"])

    text = whole_text()
    # copies of a text fall together in the tasks that read them
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).groupBy(
        "text_key").agg(F.first("text").alias("text"))
    wanted = texts.join(keys, "text_key", "left_semi").select("text")
    return freeze(wanted.mapInArrow(sets, "node long, shingles binary"), "ngram-full")


def near_duplicates(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Group documents (doc_id, text) that are linked, directly or by others.

    Returns doc_id, text_key (a hash of the text), n_shingles and component.
    Repeated rows are documents like others. Documents without words are
    linked with nothing; their component is null.
    """
    described = describe(docs, rule)
    tokens = described.where("n_shingles > 0").select(
        "node", F.posexplode("rare").alias("place", "token"))
    met = (tokens.groupBy("token").agg(
        F.min("node").alias("_low"), F.max("node").alias("_high"),
        F.min(F.struct("place", "node")).alias("_first"))
        .where("_low <> _high").select("token", F.col("_first.node").alias("leader")))
    members = freeze(tokens.join(met, "token").distinct(), "ngram-members")
    tied = _verify(members.select(F.col("node").alias("a"), F.col("leader").alias("b"))
                   .where("a <> b").distinct(), described, docs, rule)

    # only shingles that several components share can link them
    grouped = members.join(components(tied), "node", "left").select(
        "token", "node", "place", F.coalesce("component", "node").alias("component"))
    several = grouped.groupBy("token").agg(F.min("component").alias("_low"), F.max("component").alias(
        "_high")).where("_low <> _high").select("token")
    before = F.lag("token").over(Window.partitionBy("node").orderBy("place"))
    shared = grouped.join(several, "token").withColumn("before", before)
    shared = freeze(shared.join(described.select("node", "n_shingles", "parity").dropDuplicates(["node"]),
                                "node"), "ngram-shared")
    # two nodes that also share the shingle before have met there already
    x, y = shared.alias("x"), shared.alias("y")
    across = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.node") < F.col("y.node"))
                    & (F.col("x.component") != F.col("y.component"))
                    & ~F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False))
                    & _may_link("x", "y", rule))
    across = across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    links = tied.unionByName(_verify(across, described, docs, rule))
    return described.select("doc_id", "text_key", "node", "n_shingles").join(
        components(links), "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce(
            "component", "node")).alias("component"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's set size and the smallest doc_id that links reach from
    it, for sets of three-word shingles that agree to 90 per cent. A document
    without words stands alone."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"), Similarity(3, 90))
    least = found.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min("doc_id").alias("_least"))
    return found.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest doc_id,
    nulls last, of repeated ones the smallest text hash. Documents without
    words all stay. All columns are kept."""
    found = near_duplicates(docs, rule).where(F.col("component").isNotNull())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    key, doc, words, best_key, best_doc = spare_names(
        docs, "_key", "_id", "_words", "_best_key", "_best_id")
    winners = found.groupBy("component").agg(F.min(order).alias("_w")).select(
        F.col("_w.doc_id").alias(best_doc), F.col("_w.text_key").alias(best_key))
    keyed = docs.withColumns({key: F.xxhash64(whole_text()), doc: F.col("doc_id").cast("long"),
                              words: whole_text().rlike("[^ \\t-\\r]")})
    best = keyed.where(F.col(words)).join(winners, (F.col(key) == F.col(best_key)) & F.col(doc).eqNullSafe(
        F.col(best_doc)), "left_semi").dropDuplicates([doc, key])
    return best.unionByName(keyed.where(~F.col(words))).drop(key, doc, words)
