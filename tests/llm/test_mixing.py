"""Mixing sources: shares against plain arithmetic, and what is taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattline.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, hold back what exceeds a limit, and share that anew."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held, total = set(), sum(sizes.values())
    while True:
        free = sum(weight[s] for s in names if s not in held)
        left = total - sum(most * sizes[s] for s in held)
        target = {s: most * sizes[s] if s in held else left * weight[s] / free for s in names}
        over = {s for s in names if s not in held and target[s] > most * sizes[s]}
        if not over:
            return target
        held |= over


def documents(spark, rows):
    return spark.createDataFrame([(i, s, " \n".join(["w"] * n) if n is not None else None, "x")
                                  for i, (s, n) in enumerate(rows)], "doc_id long, source string, text string, size string")


def test_targets_and_taken_words(spark, folder_of):
    rng = random.Random(5)
    shares = {"web": 900, "b": 40, "ä": 30, "Z": 200, None: 60, "code": 300}
    rows = [(s, rng.choice([0, 1, 5, 20, 60])) for s, n in shares.items() for _ in range(n)]
    rows += [("web", None), ("empty", 0), ("empty", None)]
    sizes = defaultdict(int)
    for s, n in rows:
        sizes[s] += n or 0
    expected = plain_targets(sizes)
    folder = folder_of(documents=documents(spark, rows))
    got = sorted(map(tuple, mixing.mix_report(spark, folder).collect()))
    assert got == sorted(map(tuple, mixing.mix_report(spark, folder).collect()))
    assert [g[0] for g in got] == list(range(len(rows)))
    taken = defaultdict(int)
    for (doc, size, source_size, target, words), (s, n) in zip(got, rows):
        assert (size, source_size) == (n or 0, sizes[s]) and target == pytest.approx(expected[s])
        assert words <= 3 * size and (size == 0 or words % size == 0)
        taken[s] += words
    assert all(abs(taken[s] - expected[s]) <= 30 for s in sizes)


def test_a_larger_target_keeps_what_a_smaller_one_took(spark):
    sized = spark.range(3000).select(F.lit("a").alias("source"), (F.col("id") % 7).alias("size"),
                                     F.shiftrightunsigned(F.xxhash64("id"), 4).alias("point")).cache()
    budget = lambda b: spark.createDataFrame([("a", float(b))], "source string, budget double")
    at = [mixing.hash_thresholds(sized, budget(b)).first()["threshold"] for b in (10, 500, 5000)]
    assert at == sorted(at)
    taken = [sized.where(F.col("point") < t).agg(F.sum("size")).first()[0] for t in at]
    assert all(abs(t - b) <= 3 for t, b in zip(taken, (10, 500, 5000)))


def test_the_mix_repeats_documents_and_keeps_their_columns(spark):
    docs = documents(spark, [("a", 3), ("b", 30), (None, 5)]).withColumn("_times", F.lit(9))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id = 0").count() == 3  # the small source gives all it may
    assert mixing.mix_sources(docs.limit(0)).count() == 0
