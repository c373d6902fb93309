"""Packing documents into training sequences by shortest-pack-first.

Documents are cut into full sequences and one shorter rest. Only the rests'
length histogram, at most one count for each length, decides how they share
sequences: lengths are placed longest first, each into the shortest pack that
exists, and packs with equal contents are kept as one pattern with a count.
Pieces that fit no pack open new ones, only as many as all shorter pieces can
fill, so several pieces of one length may share a pack.
The patterns are then joined back to the pieces by length and rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import freeze_rows, number_within, whole_text
from wattline.llm.tokens import encoder, runs, tokenizer_path
from wattline.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1


def cut_documents(docs: DataFrame, tokenizer: str, spaced: bool = False, end_id: int = END_ID,
                  sequence: int = SEQUENCE) -> DataFrame:
    """Encode documents (doc_id, text), close each with `end_id` and cut it
    into pieces of at most `sequence` ids.

    Returns doc_id, start, length, ids (little-endian unsigned 32-bit
    integers) and doc_tokens. A null or empty text is one piece with only the
    end id; a repeated row is cut again.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end = encoder(tokenizer, spaced), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for run in runs(batch):
                rows = []
                for doc_id, ids in zip(run["doc_id"].to_pylist(), codec.encode(run["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, at, min(sequence, n - at), ids[4 * at:4 * (at + sequence)], n)
                             for at in range(0, n, sequence)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 3 else pa.int64())
                     for i, c in enumerate(columns)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack_histogram(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Pack `counts` pieces of each length into sequences.

    Returns slots (length, first_rank, end_rank, first_sequence, offset): the
    pieces of that length with those ranks go, one each, to consecutive
    sequences, at that offset.
    """
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []
    made = 0
    shorter = sum(length * n for length, n in counts.items())
    free = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        shorter -= length * left
        while left and packs and packs[0][0] + length <= sequence:
            filled, _, times, lengths = heapq.heappop(packs)
            used = min(left, times)
            if used < times:
                heapq.heappush(packs, (filled, made, times - used, lengths))
                made += 1
            heapq.heappush(packs, (filled + length, made, used, (*lengths, length)))
            made += 1
            left -= used
            free -= used * length
        if left:
            tokens = length * left + max(0, shorter - free)
            new = min(left, max(-(-left // (sequence // length)), -(-tokens // sequence)))
            each, more = divmod(left, new)
            for times, n in ((new - more, each), (more, each + 1)):
                if times:
                    heapq.heappush(packs, (n * length, made, times, (length,) * n))
                    made += 1
            free += new * sequence - left * length
    slots, ranks, first = [], dict.fromkeys(counts, 0), 0
    for _, _, times, lengths in sorted(packs):
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], ranks[length] + times, first, offset))
            ranks[length] += times
            offset += length
        first += times
    return slots


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset to pieces (any columns with a length).

    Every piece gets a place, and a sequence's offsets have no gaps. Pieces of
    full length take a sequence each, numbered after the shared ones.
    """
    spark = pieces.sparkSession
    ranked = number_within(freeze_rows(pieces, "pieces"), ["length"], "_rank")
    counts = pieces_per_length(ranked, sequence)
    slots = pack_histogram(counts, sequence)
    shared = max((first + end - start for _, start, end, first, _ in slots), default=0)
    # at most a few slots for each length below `sequence`, whatever the input
    table = F.broadcast(spark.createDataFrame(
        slots, "length long, _from long, _to long, _first long, offset long"))
    rests = ranked.where(F.col("length") < sequence).join(table, "length").where(
        (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    full = ranked.where(F.col("length") >= sequence)
    names = [c for c in pieces.columns]
    return rests.select(*names, (F.col("_first") + F.col("_rank") - F.col("_from")).alias(
        "sequence_id"), "offset").unionByName(
        full.select(*names, (F.col("_rank") + shared).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))


def pieces_per_length(pieces: DataFrame, sequence: int = SEQUENCE) -> dict[int, int]:
    """The length histogram of pieces shorter than a sequence."""
    rows = pieces.where(F.col("length") < sequence).groupBy("length").count().collect()
    return {r["length"]: r["count"] for r in rows}


def pack_texts(docs: DataFrame) -> DataFrame:
    """Cut and pack documents; each piece's ids are given by their crc32."""
    pieces = cut_documents(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_texts(read_table(spark, sf_dir, "documents"))
