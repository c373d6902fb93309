"""Hard negatives for contrastive training, by an inverted multi-index.

Vectors are cut in two halves, each with a codebook of its own; a pair of codes
is a cell. What a cell's rows can score at most is a sum of two bounds, one for
each half: the score of the code plus the reach of its radius. A heap visits the
cells in falling order of that sum and stops once no cell left can change any
window of results, so the results are exact.

Rows are dealt over index parts of bounded size by a hash of their ids, whatever
their labels or vectors. Every block of anchors searches every part, and only
the best rows of each part are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Codes for each half, and the rows they are learned from.
CODES, SAMPLE = 8, 4096
#: Rows of an index part, and anchors that search it at once and side by side.
PART, ANCHORS, TEAM = 4096, 8192, 64


def learn_codes(vectors: np.ndarray, codes: int = CODES, rounds: int = 8) -> list[np.ndarray]:
    """Two codebooks, by k-means over the left and the right halves."""
    books = []
    for half in np.split(vectors, [vectors.shape[1] // 2], axis=1):
        book = np.unique(half, axis=0)
        book = book[np.linspace(0, len(book) - 1, min(codes, len(book))).astype(int)]
        for _ in range(rounds):
            near = _nearest(half, book)
            book = np.array([half[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(book)])
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book * book).sum(axis=1) - 2 * half @ book.T, axis=1)


class MultiIndex:
    """Rows (ids, labels, vectors) in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.middle = books, vectors.shape[1] // 2
        halves = np.split(vectors, [self.middle], axis=1)
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, code, book in zip(halves, codes, books):
            radius = np.full(len(book), -np.inf)  # a code without rows is never visited
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.first = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchors: np.ndarray) -> Iterator[tuple[float, slice]]:
        """All cells with rows, each with the most that any row of it or of a
        later cell can score with any of the anchors."""
        reach = []
        for half, book, radius in zip(np.split(anchors, [self.middle], axis=1), self.books, self.radii):
            length = np.sqrt((half * half).sum(axis=1))
            used = np.isfinite(radius)
            most = np.full(len(book), -np.inf)
            # a little more than computed, for rounding
            slack = 1e-9 * (1 + length.max() * np.sqrt((book * book).sum(axis=1)).max())
            most[used] = (half @ book[used].T + np.outer(length, radius[used])).max(axis=0) + slack
            reach.append(most)
        order = [np.argsort(-most)[:np.isfinite(most).sum()] for most in reach]
        best = [most[o] for most, o in zip(reach, order)]
        heap, seen = [(-(best[0][0] + best[1][0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = order[0][i] * len(self.books[1]) + order[1][j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, slice(self.first[cell], self.first[cell + 1])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(best[0]) and b < len(best[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-(best[0][a] + best[1][b]), a, b))

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, of: np.ndarray, low: np.ndarray,
               high: np.ndarray, k: int, same: bool) -> list[tuple[int, int, float]]:
        """The best k rows (window, id, score) of every window.

        Window w belongs to anchor `of[w]` and takes scores from `low[w]` to
        `high[w]` of rows with the anchor's label, itself left out, or of rows
        with other labels. Of equal scores the smaller id comes first.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in of]
        need = low.astype(float).copy()  # what a row must score to enter
        for bound, rows in self.cells(anchors):
            if bound < need.min():
                break
            scores = anchors @ self.vectors[rows].T
            fits = labels[:, None] == self.labels[rows] if same else labels[:, None] != self.labels[rows]
            if same:
                fits &= ids[:, None] != self.ids[rows]
            scores = np.where(fits, scores, np.nan)[of]
            for w in np.flatnonzero(((scores >= need[:, None]) & (scores <= high[:, None])).any(axis=1)).tolist():
                at = np.flatnonzero((scores[w] >= need[w]) & (scores[w] <= high[w]))
                found[w] = sorted(found[w] + list(zip((-scores[w][at]).tolist(), self.ids[rows][at].tolist())))[:k]
                if len(found[w]) == k:
                    need[w] = -found[w][-1][0]
        return [(w, i, -s) for w, rows in enumerate(found) for s, i in rows]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search_parts(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, books: list[np.ndarray], k: int,
                  same: bool) -> DataFrame:
    """The best k rows of every part for each window (low, high) of `anchors`."""
    def search(_, index: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, float]] = []
        if len(index) and len(asked):
            get = lambda table, name: table[name].to_numpy()
            made = MultiIndex(get(index, "id"), get(index, "label"), _matrix(index["vector"]), books)
            ids, labels, vectors = get(asked, "id"), get(asked, "label"), _matrix(asked["vector"])
            windows = asked["windows"].to_pylist()
            # anchors of one cell look for the same cells
            near = [_nearest(h, b) for h, b in zip(np.split(vectors, [made.middle], axis=1), books)]
            order = np.lexsort((near[1], near[0]))
            for at in range(0, len(order), TEAM):
                team = order[at:at + TEAM]
                asks = [(i, w) for i, a in enumerate(team.tolist()) for w in windows[a]]
                if asks:
                    of = np.array([i for i, _ in asks])
                    low, high = (np.array([w[side] for _, w in asks], float) for side in ("low", "high"))
                    out += [(int(ids[team[of[w]]]), asks[w][1]["key"], row, score) for w, row, score in
                            made.search(ids[team], labels[team], vectors[team], of, low, high, k, same)]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
            ("anchor_id", "key", "id", "score"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))})

    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("part", deal(parts, "part")).withColumn("block", every(blocks))
    # columns of their own, as both sides come from the same rows
    right = anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "windows")])
    right = right.withColumn("block", deal(blocks, "block")).withColumn("part", every(parts))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        search, "anchor_id long, key long, id long, score double")
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Negatives that score nearly as high as an anchor's positives.

    `vectors` has id, label and vector; scores are inner products. An anchor's
    positives are its best rows of the same label. For each of them, the best
    rows of other labels follow whose scores lie between `low` and `high` per cent
    of the positive's. Of equal scores the smaller id comes first. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows take no part if their label or vector is null, if a component is null
    or not finite, or if their vector is of another length than most. Codebooks
    are learned from `SAMPLE` rows, chosen by hash; every row is indexed.
    """
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                          is_anchor.alias("is_anchor")).where(usable)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("a"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    parts, blocks, size = (1, 1, 0) if most is None else (
        math.ceil(most["n"] / PART), max(1, math.ceil(most["a"] / ANCHORS)), most["size"])
    rows = rows.where(F.size("vector") == size)
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).collect()]
    books = learn_codes(np.array(sample or [[0.0, 0.0]], float).reshape(max(1, len(sample)), -1))
    anchors, index = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    window = lambda key, low, high: F.struct(key.cast("long").alias("key"), low.alias("low"), high.alias("high"))
    everything = window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    found = _search_parts(index, anchors.withColumn("windows", F.array(everything)), parts, blocks, books,
                          positives, True).select("anchor_id", F.col("id").alias("positive_id"),
                                                  F.col("score").alias("positive_score"))
    # a negative score has no room between its half and nearly all of it
    score = F.col("positive_score")
    windows = found.where(score >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        window(F.col("positive_id"), score * low / 100, score * high / 100)).alias("windows"))
    chosen = _search_parts(index, anchors.join(windows, "id"), parts, blocks, books, negatives, False).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return chosen.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
