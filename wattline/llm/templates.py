"""Benchmark decontamination by question templates.

Numbers, capitalised names and units become typed placeholders, in benchmark
items and documents alike; neighbours of one type share a placeholder, so a
value may change its word count. Windows of the remaining templates are joined
by hash, so a question is found even when its numbers or names were changed.
What stood in the placeholders decides the rest: only windows that replace each
value of the item by its most frequent replacement count. Alignments that lie
near each other count together, as words may have been added or left out
between them. Windows of plain words, in any case, are joined as well: they
find copies in capitals or in lower case, whose names cannot be told apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import spare_names, whole_text
from wattline.llm.words import Words, mix, text_bytes, word_hashes
from wattline.sources.tables import read_table

WINDOW = 8
#: Words of a window that must be words, not placeholders.
LITERAL = 4
#: Share of an item's words that the matching windows of a document must cover.
SHARE = 0.5
#: The first bits of a window's hash are its place in a bitmap of the benchmark,
#: by which tasks drop most windows that cannot match; the join decides. The
#: bitmap takes 16 MB for a benchmark of any size.
FILTER_BITS = 27
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces "
         "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute "
         "minutes hour hours day days week weeks month months year years cent cents dollar dollars "
         "euro euros percent degree degrees watt watts kwh mph kmh")

_GAP = np.ones(256, bool)
_GAP[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = False
_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ROW = "kind int, hash long, place int, end int, slots array<long>"


def _fold(texts: pa.Array) -> pa.Array:
    """The texts without differences of case; no word is split or joined."""
    texts = pc.utf8_lower(texts)
    for letter, folded in (("ß", "ss"), ("ς", "σ")):
        texts = pc.replace_substring(texts, letter, folded)
    return texts


def _initials(texts: pa.Array) -> np.ndarray:
    """The first byte of every word."""
    data, offsets = text_bytes(texts)
    head = ~_GAP[data]
    after = np.zeros(len(data) + 1, bool)
    after[1:] = head
    after[offsets] = False
    return data[head & ~after[:-1]]


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words (runs of letters and digits, in any case) and their template
    symbols."""
    data, offsets = text_bytes(_fold(texts))
    words = word_hashes(data, offsets, _GAP)
    symbols = words.hashes.copy()
    if len(symbols):
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        first = _initials(texts)
        symbols[np.isin(symbols, _unit_hashes())] = _UNIT
        symbols[(first >= 65) & (first <= 90)] = _NAME
        symbols[digits[words.end] - digits[words.start] == words.end - words.start] = _NUMBER
    return words, symbols


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer(UNITS.encode(), np.uint8)
    return word_hashes(raw, np.array([0, len(raw)])).hashes


def _template(words: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols with neighbouring placeholders of one type made one, the
    first word of each and one more, and the hash of what fills it (0 at
    literal words)."""
    n = len(symbols)
    joined = np.zeros(n, bool)
    joined[1:] = (symbols[1:] <= _UNIT) & (symbols[1:] == symbols[:-1])
    joined[words.first[words.first < n]] = False
    start = np.flatnonzero(~joined)
    first = np.append(start, n)
    inside = (np.arange(n) - np.repeat(start, np.diff(first))).astype(np.uint64)
    held = np.where(symbols > _UNIT, np.uint64(0), mix(words.hashes + inside * _ODD))
    return symbols[start], first, np.add.reduceat(held, start) if n else held


def _windows_of(texts: pa.Array, kinds: list[int] | None = None, wanted: np.ndarray | None = None):
    """The windows of a batch, of plain words and of templates: the text's
    position, the window's kind, its first word and the word after it, its
    hash, and the hashes of what fills its slots (0 at literal words).

    A kind is twice the window's length, and one more for templates. Without
    `kinds`, texts too short for a window of `WINDOW` have one of their own
    length. `wanted`, sorted, keeps only those hashes."""
    words, symbols = _words(texts)
    plain = words.hashes, np.arange(len(symbols) + 1), np.zeros(len(symbols), np.uint64)
    sequences = plain, _template(words, symbols)
    found = [_cut_windows(words, *sequences[kind % 2], kind, kinds is None, wanted)
             for kind in kinds or range(2, 2 * WINDOW + 2)]
    return [np.concatenate(column) for column in zip(*found)]


def _cut_windows(words: Words, symbols: np.ndarray, first: np.ndarray, held: np.ndarray,
                 kind: int, whole: bool, wanted: np.ndarray | None):
    """The windows of one kind. Those of a template need enough literal words
    and a placeholder, as without one they are plain windows. `whole` keeps
    those shorter than `WINDOW` only where they are the whole text."""
    size, template = divmod(kind, 2)
    n = max(0, len(symbols) - size + 1)
    total, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for j in range(size):
        total = mix(total + symbols[j:j + n] + _ODD)
        literal += symbols[j:j + n] > _UNIT
    place, end = first[:n], first[size:size + n]
    owner = np.searchsorted(words.first, place, "right") - 1
    keep = end <= words.first[owner + 1]
    if template:
        keep &= (literal >= LITERAL) & (literal < size)
    if whole and size < WINDOW:
        keep &= (place == words.first[owner]) & (end == words.first[owner + 1])
        if template:  # a short question's template would fit too many texts
            keep &= end - place >= WINDOW
    if wanted is not None:
        bit = (total >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        keep &= (wanted[bit >> 3] >> (bit & 7) & 1).astype(bool)
    at = np.flatnonzero(keep)
    slots = np.zeros((len(at), WINDOW), np.uint64)
    if len(at):
        slots[:, :size] = held[at[:, None] + np.arange(size)]
    owner = owner[at]
    return (owner, np.full(len(at), kind, np.int32), place[at] - words.first[owner],
            end[at] - words.first[owner], total[at], slots)


def _windows(rows: DataFrame, kinds: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """The windows of rows with columns id and text."""
    spark = rows.sparkSession
    sent = None if wanted is None else spark.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                owner, kind, place, end, hashes, slots = _windows_of(
                    part["text"], kinds, None if sent is None else sent.value)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(owner)), pa.array(kind), pa.array(hashes.view(np.int64)),
                     pa.array(place.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.ListArray.from_arrays(
                         np.arange(len(owner) + 1, dtype=np.int32) * WINDOW,
                         pa.array(slots.ravel().view(np.int64)))],
                    names=["id", "kind", "hash", "place", "end", "slots"])

    return rows.select("id", "text").mapInArrow(find, f"id long, {_ROW}")


def _bitmap(items: DataFrame) -> np.ndarray:
    """The places of the windows' hashes, put together by the tasks in parts of
    4 KB."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    parts = items.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((-(-2 ** FILTER_BITS // 32768), 4096), np.uint8)
    for row in parts.collect():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _replaced(window: dict) -> list[tuple[int, int]]:
    """What the item and the document hold in each slot of a window."""
    return [(old, new) for old, new in zip(window["item_slots"], window["slots"]) if old]


def _consistent(met: list[dict]) -> list[dict]:
    """The windows that replace each value by its most frequent replacement;
    of equally frequent ones, the value itself comes first."""
    votes = Counter(pair for window in met for pair in set(_replaced(window)))
    chosen = {old: new for (old, new), _ in sorted(
        votes.items(), key=lambda v: (v[1], v[0][0] == v[0][1], v[0][1]))}
    return [w for w in met if all(chosen[old] == new for old, new in _replaced(w))]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of the item's words that each row's windows cover, and
    whether a placeholder was changed."""
    for batch in batches:
        shares, changed = [], []
        for words, met in zip(batch["words"].to_pylist(), batch["met"].to_pylist()):
            kept = _consistent(met)
            covered = {i for w in kept for i in range(w["item_place"], w["item_end"])}
            shares.append(len(covered) / words)
            changed.append(any(old != new for w in kept for old, new in _replaced(w)))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["item_id"], pa.array(shares, pa.float64()), pa.array(changed, pa.bool_())],
            names=["id", "item_id", "share", "changed"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (id, text) that hold a benchmark item (item_id, text).

    Returns id, item_id, share (of the item's words, at least `SHARE`) and
    changed: whether some placeholder holds another value than the item's.
    Rows with equal ids count as one document. Null and empty texts match
    nothing. An item of fewer than `WINDOW` words is found where all its words
    stand in a row.
    """
    items = _windows(benchmark.select(F.col("item_id").cast("long").alias("id"),
                                      whole_text().alias("text"))).distinct()
    kinds, wanted = sorted(r["kind"] for r in items.select("kind").distinct().collect()), _bitmap(items)
    items = items.select(F.col("id").alias("item_id"), "hash", F.col("place").alias("item_place"),
                         F.col("end").alias("item_end"), F.col("slots").alias("item_slots"))
    items = items.join(items.groupBy("item_id").agg(F.max("item_end").alias("words")), "item_id")
    text = docs.select("id", whole_text().alias("text"))
    if not kinds:
        text = text.limit(0)
    # each region spans an item's length of shifts and overlaps the next by
    # half, so that two copies in a row are judged apart
    shift = F.col("place") - F.col("item_place")
    region = F.floor(shift / F.greatest(F.floor(F.col("words") / 2), F.lit(1)))
    met = _windows(text, kinds, wanted).join(items, "hash").select(
        "id", "item_id", "words", F.explode(F.array(region, region - 1)).alias("_region"),
        F.struct("item_place", "item_end", "item_slots", "slots").alias("_met"))
    judged = met.groupBy("id", "item_id", "words", "_region").agg(F.collect_set("_met").alias("met")).select(
        "id", "item_id", "words", "met").mapInArrow(_judge, "id long, item_id long, share double, changed boolean")
    best = F.max(F.struct("share", (~F.col("changed")).alias("same")))
    return judged.where(F.col("share") >= SHARE).groupBy("id", "item_id").agg(best.alias("_best")).select(
        "id", "item_id", F.col("_best.share").alias("share"), (~F.col("_best.same")).alias("changed"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.
    Texts, not ids, decide, so null and repeated ids do no harm."""
    key, (name,) = F.xxhash64(whole_text()), spare_names(docs, "_key")
    found = find_leaks(docs.select(key.alias("id"), "text"), benchmark).select(F.col("id").alias(name))
    return docs.withColumn(name, key).join(found.distinct(), name, "left_anti").drop(name)
