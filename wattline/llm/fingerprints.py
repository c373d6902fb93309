"""Document fingerprints by locally consistent parsing.

A text's bytes are parsed into phrases, the phrases into longer phrases, and
so on. Where a phrase ends is decided by deterministic coin tossing: each
symbol is compared with the one before it, the place and value of their lowest
differing bit replace it, and after three such steps the local maxima close
the phrases. The decision looks only a few symbols to either side, so equal
passages get equal inner phrases at any offset. A phrase's name is a hash of
what it holds. The fingerprint keeps, for each of `BINS` groups of names, the
smallest name; the share of equal groups estimates how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wattline.llm.tables import whole_text
from wattline.llm.words import mix
from wattline.sources.tables import read_table

BINS = 64
LEVELS = 3
FIRST_LEVEL = 2
EMPTY = 0xFFFF
RUN_BYTES = 1 << 20
_POWERS = np.multiply.accumulate(np.full(4096, np.uint64(0xD6E8FEB86659FD93)))
_ONE = np.uint64(1)


def _lowest_difference(x: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One coin toss: 2 * (lowest bit in which x differs from its left
    neighbour) + that bit. A text's first symbol is compared with its
    complement."""
    left = np.empty_like(x)
    left[1:] = x[:-1]
    left[heads] = ~x[heads]
    apart = x ^ left
    low = apart & (~apart + _ONE)
    place = (low.astype(np.float64).view(np.uint64) >> np.uint64(52)) - np.uint64(1023)
    return (place << _ONE) | ((x >> place) & _ONE)


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the phrases that begin at `starts`."""
    length = np.diff(np.append(starts, len(symbols)))
    inside = np.arange(len(symbols)) - np.repeat(starts, length)
    return mix(np.add.reduceat(symbols * _POWERS[inside % len(_POWERS)], starts)
               + length.astype(np.uint64))


def parse(symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parse concatenated texts one level up. `heads` are the positions at
    which the (non-empty) texts begin; returns phrase names and new heads."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[heads] = True
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(symbols)))
    runs = symbols[starts]
    runs = np.where(times > 1, mix(runs + times.astype(np.uint64)), runs)
    heads = np.searchsorted(starts, heads)
    label = runs
    for _ in range(3):
        label = _lowest_difference(label, heads)
    rises = np.ones(len(label), bool)
    rises[1:] = label[1:] > label[:-1]
    falls = np.zeros(len(label), bool)
    falls[:-1] = label[1:] < label[:-1]
    falls[heads[1:] - 1] = False  # what follows a text must not matter
    cut = rises & falls
    cut[heads] = True
    starts = np.flatnonzero(cut)
    return _named(runs, starts), np.searchsorted(starts, heads)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of `BINS` 16-bit values for each text; all `EMPTY` for an empty
    text."""
    table = np.full(len(texts) * BINS, EMPTY, np.uint16)
    length = np.array([len(t) for t in texts])
    full = np.flatnonzero(length)
    if not len(full):
        return table.reshape(-1, BINS)
    symbols = mix(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + _ONE)
    heads = (np.cumsum(length) - length)[full]
    for level in range(1, LEVELS + 1):
        symbols, heads = parse(symbols, heads)
        if level >= FIRST_LEVEL:
            owner = np.repeat(full, np.diff(np.append(heads, len(symbols))))
            value = np.minimum((symbols >> np.uint64(40)) & np.uint64(0xFFFF), EMPTY - 1)
            slot = owner * BINS + (symbols % np.uint64(BINS)).astype(np.int64)
            np.minimum.at(table, slot, value.astype(np.uint16))
    return table.reshape(-1, BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of bins, of those that either text fills, with equal values;
    1 for two empty texts."""
    filled = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & filled).sum(axis=1)
    return np.where(filled.any(axis=1), equal / np.maximum(filled.sum(axis=1), 1), 1.0)


def _hex(table: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in table.astype(">u2")]


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal documents (doc_id, text) out in ascending runs, each followed by a
    guest: the document that comes after the run. After the last document
    comes the first.

    The runs are cut at quantiles of doc_id; a text is sent once, and only the
    first of a run a second time. Nulls come first, equal ids by text hash.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_order"))
    cuts = np.unique(ids.approxQuantile("_order", [i / n for i in range(1, n)], 0.1 / n)
                     ).astype(np.int64)

    @F.arrow_udf(IntegerType())
    def run_of(order: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, order.to_numpy(zero_copy_only=False), "right"),
                        pa.int32())

    # one row for each run
    firsts = sorted((r["_run"], r["first"]) for r in ids.groupBy(run_of("_order").alias("_run"))
                    .agg(F.min("_order").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    heads = np.array(sorted(before), np.int64)
    hosts = np.array([before[h] for h in heads.tolist()], np.int32)

    @F.arrow_udf(IntegerType())
    def host_of(order: pa.Array) -> pa.Array:
        values = order.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(heads, values), len(heads) - 1)
        return pa.array(hosts[at], pa.int32(), mask=heads[at] != values)

    own = F.struct(run_of("_order").alias("run"), F.lit(False).alias("guest"))
    guest = F.struct(host_of("_order").alias("run"), F.lit(True).alias("guest"))
    placed = (docs.select("doc_id", whole_text().alias("text"), F.coalesce(
        F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_order"))
        .withColumn("_at", F.explode(F.filter(F.array(own, guest), lambda p: p["run"].isNotNull())))
        .select("doc_id", "text", "_order", "_at.run", "_at.guest"))
    return placed.repartition("run").sortWithinPartitions(
        "run", "guest", "_order", F.xxhash64("text")).drop("_order")


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Results for consecutive documents; the last row only follows."""
    edited = []
    for (_, text, *_), (_, after, *_) in zip(rows, rows[1:]):
        n = len(text) // 4
        edited.append((text[:len(text) - n] + after[:n]).encode())
    prints = fingerprints([r[1].encode() for r in rows] + edited)
    own, changed = prints[:len(rows)], prints[len(rows):]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([r[0] for r in rows[:-1]], pa.int64()),
        "n_chars": [len(r[1]) for r in rows[:-1]],
        "edited_sha256": [hashlib.sha256(e).hexdigest() for e in edited],
        "fingerprint": _hex(own[:-1]), "edited_fingerprint": _hex(changed),
        "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:])})


def compare_with_successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint a run's documents, their edited texts and their successors."""
    held: list[tuple] = []
    size, ended = 0, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "run", "guest"))):
            if row[2] == ended:
                continue  # a repeated id may bring more than one guest
            held.append(row)
            size += len(row[1])
            if row[3] or size > RUN_BYTES and len(held) > 1:
                yield _compare(held)
                ended = row[2] if row[3] else None
                held = [] if row[3] else held[-1:]
                size = sum(len(r[1]) for r in held)


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose last quarter is
    replaced by the start of the next document, and compare: with the edited
    copy and with the next document. A null text counts as empty."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_successors(docs).mapInArrow(compare_with_successors, RESULT)
