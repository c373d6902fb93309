"""Text quality by regularised quadratic discriminant analysis.

Statistics of the text alone, transformed towards bell shapes, describe a
document. Each class of the labelled documents gets a mean and a covariance
shrunk towards its diagonal and the pooled variances; a document's score comes
from the difference of the two log densities, whose Mahalanobis distances use
Cholesky factors computed once. Sums for the fit and the scores are column
expressions; only the statistics are computed in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wattline.llm.tables import freeze, spare_names, whole_text
from wattline.llm.words import SLICE_BYTES, text_bytes, text_slices, word_hashes
from wattline.sources.tables import read_table

STATISTICS = ("words", "word_bytes", "capitals", "symbols", "digits", "repeats", "variety")
KEEP_FROM = 0.7
SHRINK, FLOOR = 0.2, 0.05
#: Different words of a text that are counted one by one.
KINDS_KEPT = 1 << 20
_CAPITAL = np.zeros(256, np.uint8)
_CAPITAL[65:91] = 1
_DIGIT = np.zeros(256, np.uint8)
_DIGIT[48:58] = 1
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;'\"()-?"]] = 1


def _kinds(hashes: np.ndarray) -> float:
    """The number of different words, from their sorted hashes. Beyond
    `KINDS_KEPT` it is estimated from how close together those kept lie."""
    return len(hashes) if len(hashes) < KINDS_KEPT else (KINDS_KEPT - 1) / (float(hashes[-1]) / 2.0 ** 64)


def text_statistics(texts: pa.Array, size: int = SLICE_BYTES) -> np.ndarray:
    """One row of `STATISTICS` for each text; defined for empty texts too.

    The texts are read in slices of `size` bytes, also inside a long text, so
    the memory needed beside them doesn't grow with their length.
    """
    data, offsets = text_bytes(texts)
    n_words, letters, capitals, symbols, digits, repeats = np.zeros((6, len(offsets) - 1), np.int64)
    kinds = np.zeros(len(offsets) - 1)
    seen = np.zeros(0, np.uint64)  # the words so far of a text that goes on in the next slice
    last = None
    for at, to in text_slices(data, offsets, size):
        low, high = int(np.searchsorted(offsets, at, "right")) - 1, int(np.searchsorted(offsets, to))
        ends, part = np.clip(offsets[low:high + 1], at, to) - at, data[at:to]
        words = word_hashes(part, ends)
        repeat = np.zeros(len(words.hashes), np.int64)
        repeat[1:] = words.hashes[1:] == words.hashes[:-1]
        repeat[words.first[:-1][np.diff(words.first) > 0]] = 0
        if offsets[low] < at and words.first[1] > 0:
            repeat[0] = words.hashes[0] == last
        for total, values, bounds in (
                (letters, words.end - words.start, words.first), (repeats, repeat, words.first),
                (capitals, _CAPITAL[part], ends), (symbols, _SYMBOL[part], ends), (digits, _DIGIT[part], ends)):
            total[low:high] += np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
        n_words[low:high] += np.diff(words.first)
        for i in range(low, high):
            own = np.unique(words.of(i - low))
            if offsets[i] < at:
                own = np.union1d(seen, own)[:KINDS_KEPT]
            seen, kinds[i] = own, _kinds(own)
        last = words.hashes[-1] if len(words.hashes) else last
    # a few imagined ordinary words keep the shares of short texts moderate
    share = lambda count, of, usual, weight: (count + usual * weight) / (of + weight)
    n_bytes = np.diff(offsets)
    return np.column_stack([
        np.log1p(n_words), np.log(share(letters, n_words, 5.0, 10.0)),
        np.sqrt(share(capitals, n_bytes, 0.02, 60.0)), np.sqrt(share(symbols, n_bytes, 0.001, 60.0)),
        np.sqrt(share(digits, n_bytes, 0.001, 60.0)), np.sqrt(share(repeats, n_words, 0.005, 10.0)),
        np.log(share(kinds, n_words, 1.0, 10.0))])


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    values = text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and the score's scale."""

    means: np.ndarray
    factors: np.ndarray
    offset: float
    scale: float

    def score(self, stats: Column) -> Column:
        """The chance, 0 to 1, that a document belongs to class 1."""
        distance = [self._distance(stats, k) for k in (0, 1)]
        margin = (distance[0] - distance[1]) / 2 + self.offset
        return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin * self.scale))))

    def _distance(self, stats: Column, k: int) -> Column:
        apart = [stats[j] - float(m) for j, m in enumerate(self.means[k])]
        rows = [sum((apart[j] * float(row[j]) for j in range(i + 1)), F.lit(0.0))
                for i, row in enumerate(self.factors[k])]
        return sum((r * r for r in rows), F.lit(0.0))


def fit(labelled: DataFrame, shrink: float = SHRINK, floor: float = FLOOR) -> Discriminant | None:
    """Fit on rows with columns stats and label (0 or 1), all of them.

    Only sums leave the cluster, one row for each class. None when a class has
    fewer than two rows.
    """
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = {r["label"]: r for r in labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()}
    if any(k not in sums or sums[k]["n"] < 2 for k in (0, 1)):
        return None
    means, spreads, counts = [], [], []
    for k in (0, 1):
        n = sums[k]["n"]
        mean = np.array([sums[k][f"s{i}"] for i in range(d)]) / n
        spread = np.zeros((d, d))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = sums[k][f"p{i}_{j}"] / n - mean[i] * mean[j]
        means.append(mean)
        spreads.append(spread)
        counts.append(n)
    centre = (counts[0] * means[0] + counts[1] * means[1]) / sum(counts)
    pooled = sum(n * (np.diag(s) + (m - centre) ** 2)
                 for n, s, m in zip(counts, spreads, means)) / sum(counts) + 1e-9
    factors, log_det = [], []
    for spread in spreads:
        shrunk = (1 - shrink) * spread + shrink * np.diag(np.diag(spread)) + floor * np.diag(pooled)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_det.append(2 * np.log(np.diag(lower)).sum())
    offset = (log_det[0] - log_det[1]) / 2 + np.log(counts[1] / counts[0])
    return Discriminant(np.array(means), np.array(factors), float(offset), 1.0)


def held_out() -> Column:
    """Documents whose labels are never learned from: a fixed quarter."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on documents (doc_id, stats) by their quality labels. A document
    with contradicting labels is left out."""
    clear = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("_high"))
             .where(F.col("label") == F.col("_high")).select("doc_id", "label"))
    return fit(described.where(~held_out()).join(clear, "doc_id"))


def score_of(model: Discriminant | None, stats: Column) -> Column:
    """Without a model every document counts as good."""
    return F.lit(1.0) if model is None else model.score(stats)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document. A null text counts as empty and is scored too."""
    described = freeze(read_table(spark, sf_dir, "documents").select(
        "doc_id", statistics(whole_text()).alias("stats")), "quality")
    model = fit_on(described, read_table(spark, sf_dir, "labels"))
    return described.select("doc_id", held_out().alias("held_out"),
                            score_of(model, F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least `KEEP_FROM`, with all their columns."""
    stats, = spare_names(docs, "_stats")
    described = docs.withColumn(stats, statistics(whole_text()))
    model = fit_on(described.select("doc_id", F.col(stats).alias("stats")), labels)
    return described.where(score_of(model, F.col(stats)) >= KEEP_FROM).drop(stats)
