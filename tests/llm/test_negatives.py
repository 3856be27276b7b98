"""Hard negatives against a brute-force version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 33), (33, 65, 100), (128, 7, 128), (129, 130, 131)])
def test_product_is_exact(shape):
    n, k, m = shape
    rng = np.random.default_rng(n)
    a, b = rng.integers(-(2**24), 2**24, (n, k)), rng.integers(-(2**24), 2**24, (k, m))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def _expected(rows, k=5):
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(row, usable.get(vec_id, row))

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1], strict=False))

    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        scores = {i: score(anchor, i) for i in usable}
        ordered = sorted(usable, key=lambda i: (-scores[i], i))
        for p in [i for i in ordered if usable[i][0] == usable[anchor][0] and i != anchor][:k]:
            fits = [i for i in ordered if usable[i][0] != usable[anchor][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [10_000, 20])
def test_negatives(spark, tile, monkeypatch):
    for name in ("ANCHORS", "ROWS", "SLICE"):
        monkeypatch.setattr(hard_negatives, name, tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, i % 3, (centres[i % 4] + rng.normal(size=6) / 4).round(1).tolist()) for i in range(240)]
    rows += [(300 + i, i % 3, rows[10][2]) for i in range(40)]  # the same vector over and over
    rows += [(400, 1, rows[7][2][:4]), (401, 1, []), (410, 9, rows[7][2]), (420, 1, [0.0] * 6)]
    rows += [(500, None, rows[1][2]), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [float("nan")]), (540, 1, [float("-inf")])]
    rows += [(None, 1, rows[1][2]), (20, 2, rows[20][2]), (20, 0, rows[21][2]), rows[30]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, a string")
    got = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _expected(rows)
    assert len(got) > 100


def test_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []
