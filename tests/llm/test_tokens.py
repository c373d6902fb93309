"""Token files and packing: exact round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattline.llm import packing, token_files
from wattline.llm.tokens import runs, tokenizer_path

TEXTS = ["plain words here", None, "", " lead", "two  gaps\n\n and\ttabs ", "it's  'll", "Σας ΟΔΟΣ İ",
         "a|b | c <|endoftext|> d", "trailing\n", "word " * 5000, "same", "same", "x" * 3000, "é ́ x"]


def ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files_give_back_every_document(spark, docs_of, folder_of):
    got = token_files.token_file_round_trip(spark, folder_of(documents=docs_of(TEXTS))).collect()
    start = 0
    for row, text in zip(sorted(got), TEXTS, strict=True):
        expected = ids("byte_bpe_50k.json", text, 0)
        assert row[1:] == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_sequences_are_equally_long_and_masked(tmp_path):
    path = str(tmp_path / "a.arrow")
    out = token_files.SequenceWriter(path, wide=False, length=8)
    out.add(5, np.arange(1, 12))
    out.add(None, np.arange(3))
    out.close()
    batch = token_files.open_sequences(path).get_batch(0)
    assert batch["mask"].to_pylist() == [[True] * 8, [True] * 6 + [False] * 2]
    assert [(d, np.concatenate(p).tolist()) for d, p in token_files.read_documents(path)] == [
        (5, list(range(1, 12))), (None, [0, 1, 2])]


def test_batches_are_encoded_in_short_runs():
    texts = ["", "é" * 300_000, "a" * 500_000, "", "b" * 3_000_000, "c", *["d" * 1000] * 5000, ""]
    parts = [r["text"].to_pylist() for r in runs(pa.RecordBatch.from_pydict({"text": texts}))]
    assert [t for part in parts for t in part] == texts
    assert all(sum(len(t.encode()) for t in part[:-1]) < 1 << 20 for part in parts)
    assert list(runs(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())}))) == []


def test_empty_tables(spark, docs_of, folder_of):
    folder = folder_of(documents=docs_of([]))
    assert token_files.token_file_round_trip(spark, folder).count() == 0
    assert packing.pack_documents(spark, folder).count() == 0


def test_packing_places_every_token_once(spark, docs_of, folder_of):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(spark, folder_of(documents=docs_of(TEXTS))).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        expected, at = ids("word_bpe_49k.json", text, 1), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = expected[at:at + r.length]
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(expected))
            at += r.length
        assert at == len(expected)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_histogram_packing_fills_sequences_and_uses_each_rank_once():
    rng = np.random.default_rng(1)
    lengths, times = np.unique(rng.integers(1, 2048, 5000), return_counts=True)
    counts = dict(zip(lengths.tolist(), times.tolist()))
    slots = packing.pack_histogram(counts)
    used, fill = defaultdict(int), defaultdict(int)
    for length, low, high, first, offset in slots:
        used[length] += high - low
        for i in range(high - low):
            assert fill[first + i] == offset
            fill[first + i] += length
    assert dict(used) == counts and max(fill.values()) <= 2048
    assert sum(fill.values()) / (2048 * len(fill)) > 0.95
    assert packing.pack_histogram({}) == []


def test_many_pieces_of_one_length_share_sequences():
    used = lambda counts: max(first + high - low for _, low, high, first, _ in packing.pack_histogram(counts))
    assert used({500: 1000}) == 250
    counts = {500: 1000} | dict.fromkeys(range(1, 2048), 1)
    assert sum(length * n for length, n in counts.items()) / 2048 / used(counts) > 0.95
