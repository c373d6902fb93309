"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wattline.llm import hard_negatives
from wattline.llm.hard_negatives import MultiIndex, learn_codes

SHAPE = "id long, label int, vector array<double>, part string"


def plain(rows, every, positives=5, negatives=3):
    out = []
    score = lambda a, b: float(np.dot(a[2], b[2]))
    for a in rows:
        ranked = sorted(((-score(a, r), r[0], r[1]) for r in rows if r[0] != a[0])) if a[0] % every == 0 else []
        for p, pid, _ in [r for r in ranked if r[2] == a[1]][:positives]:
            fit = [r for r in ranked if r[2] != a[1] and 50 * -p <= 100 * -r[0] <= 95 * -p][:negatives]
            out += [(a[0], pid, i + 1, nid, -p, -n) for i, (n, nid, _) in enumerate(fit)]
    return sorted(out)


def made_up(n, seed=1):
    """Clustered whole numbers with many ties; a third of all rows are one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-20, 20, (12, 10))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(12)] + rng.integers(-6, 7, 10)).astype(float).tolist(), "x")
            for i in range(n)]
    return [(i, label, rows[0][2] if i % 3 == 0 and i else v, p) for i, label, v, p in rows]


def test_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows = made_up(1500)
    odd = [(5000, None, rows[0][2], "x"), (5050, 1, None, "x"), (5100, 1, [None] * 10, "x"),
           (5150, 1, [float("nan")] * 10, "x"), (5200, 2, [float("inf")] * 10, "x"), (5250, 2, [1.0], "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, SHAPE), F.col("id") % 25 == 0)
    assert sorted((*r[:4], r[4], r[5]) for r in map(tuple, found.collect())) == plain(rows, 25)


def test_no_rows_and_a_single_row(spark):
    for rows in ([], [(0, 1, [1.0, 2.0], "x")]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SHAPE), F.lit(True)).count() == 0


def test_cells_come_in_order_of_bounds_that_hold():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 8)) + 5 * rng.integers(0, 3, (500, 1))
    index = MultiIndex(np.arange(500), np.zeros(500), x, learn_codes(x))
    asked = rng.normal(size=(3, 8))
    cells = list(index.cells(asked))
    assert [b for b, _ in cells] == sorted((b for b, _ in cells), reverse=True)
    assert sum(rows.stop - rows.start for _, rows in cells) == 500
    assert all((asked @ index.vectors[rows].T).max() <= bound for bound, rows in cells)


def test_search_stops_before_the_last_cells():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 8)) + 30 * rng.integers(-1, 2, (4000, 8))
    index, visited = MultiIndex(np.arange(4000), np.zeros(4000), x, learn_codes(x, 27)), []
    cells = index.cells
    index.cells = lambda asked: (visited.append(c) or c for c in cells(asked))
    found = index.search(np.array([-1]), np.zeros(1), x[:1], np.zeros(1, int), np.array([-np.inf]), np.array([np.inf]), 5, True)
    assert [i for _, i, _ in found] == np.lexsort((np.arange(4000), -(x @ x[0])))[:5].tolist()
    assert sum(rows.stop - rows.start for _, rows in visited) < 1000
