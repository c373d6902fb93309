"""Sharding, fingerprints, quality and the pipeline."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import fingerprints, ngram_join, personal_data, quality, sharding, templates

TEXTS = ["The first text of all.", None, "", "same words", "same words", "ünïcode " * 30, "x", "long " * 9000]


def test_shards_are_gapless_and_growth_fills_only_the_new_one(spark, docs_of, folder_of):
    texts, slots = TEXTS * 40, defaultdict(list)
    rows = sharding.shard_documents(spark, folder_of(documents=docs_of(texts))).collect()
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_set_the_shares_and_changes_stay_in_their_region(spark):
    tree = sharding.reweighted(sharding.even_tree(8), 3, 2.0)
    keys = spark.range(20000)
    placed = sharding.place(sharding.place(keys, F.col("id"), sharding.even_tree(8), "old"), F.col("id"), tree, "new")
    counts = {(r.old, r.new): r["count"] for r in placed.groupBy("old", "new").count().collect()}
    assert abs(sum(n for (_, new), n in counts.items() if new == 3) / 20000 - 2 / 9) < 0.02
    assert all(new < 4 for old, new in counts if old != new)


def test_fingerprints_of_edited_and_next_documents(spark, docs_of, folder_of):
    rows = sorted(fingerprints.fingerprint_documents(spark, folder_of(documents=docs_of(TEXTS))).collect())
    whole = [t or "" for t in TEXTS]
    for i, (row, text) in enumerate(zip(rows, whole, strict=True)):
        n = len(text) // 4
        edited = text[:len(text) - n] + whole[(i + 1) % len(whole)][:n]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (i, len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1.0 == rows[1].near_next


def test_a_shared_passage_is_seen_at_any_offset():
    rng = np.random.default_rng(5)
    text = lambda n: bytes(rng.integers(97, 123, n, dtype=np.uint8))
    passage = text(3000)
    a, b, c = fingerprints.fingerprints([text(17) + passage, text(400) + passage, text(3000)])
    near = lambda x, y: fingerprints.likeness(x[None], y[None])[0]
    assert near(a, b) > 0.6 and near(a, c) < 0.1


def test_odd_documents_get_a_fingerprint(spark, docs_of, folder_of):
    docs = docs_of(["a", "a", None], [None, 3, 3])
    assert fingerprints.fingerprint_documents(spark, folder_of(documents=docs)).count() == 3
    assert fingerprints.fingerprint_documents(spark, folder_of(documents=docs_of([]))).count() == 0


def test_quality_on_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels_keeps_all(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = docs_of(TEXTS)
    assert quality.keep_good(docs, none).count() == len(TEXTS)
    assert quality.keep_good(docs, none).columns == docs.columns


def test_pipeline_on_the_odd_tables(spark, odd_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    packed = pipeline.run(spark, odd_dir)
    assert packed.count() > 500 and "sequence_id" in packed.columns


def test_statistics_are_the_same_in_slices_of_any_size():
    texts = pa.array(["A b b c, 12", None, "", "one two two two " * 40 + "end", "x" * 90, " y Y\n"])
    whole = quality.text_statistics(texts)
    for size in (1, 7, 64):
        assert np.allclose(quality.text_statistics(texts, size), whole)


def test_long_texts_need_no_more_memory():
    def peak(size):
        text = pa.array([" ".join(map(str, range(5000))) * (size // 23889)])
        tracemalloc.start()
        quality.text_statistics(text)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(50_000_000) < 1.2 * peak(5_000_000) < 80_000_000


@pytest.mark.parametrize("stage", [
    lambda docs, none: quality.keep_good(docs, none), lambda docs, none: ngram_join.keep_one_each(docs),
    lambda docs, none: templates.drop_leaks(docs, none), lambda docs, none: personal_data.redact_documents(docs)])
def test_the_callers_columns_stay_as_they_are(spark, docs_of, stage):
    own = ("_id", "_key", "_words", "_spans", "_stats", "_best_id")
    docs = docs_of(["mail me at a@b.cd, thanks to all of you", None]).withColumns({c: F.lit(c) for c in own})
    none = spark.createDataFrame([], "doc_id long, quality int, item_id int, text string")
    kept = stage(docs, none)
    assert kept.columns == docs.columns and kept.count() == 2
    assert all([r[c] for c in own] == list(own) for r in kept.collect())
