"""Hard negatives against a comparison of all pairs, over vectors made up here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tripline.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, block string, score string"


def expected(rows, is_anchor, positives=5, negatives=10):
    fit = {}
    for i, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            fit.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, vector) in fit.items():
        if not is_anchor(a):
            continue
        scores = sorted(((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in fit.items() if i != a))
        for p, positive in [(-s, i) for s, i in scores if fit[i][0] == label][:positives]:
            inside = [(-s, i) for s, i in scores if fit[i][0] != label and 30 * p <= -100 * s <= 90 * p]
            out |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return out


def made_up_vectors(n, width, spread):
    """Vectors around a few centres, in eighths, so that many scores are equal."""
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(3)]
    rows = []
    for i in range(n):
        label = draw.randrange(3)
        rows.append((i, label, [round(8 * (c + draw.gauss(0, spread))) / 8 for c in centres[label]], "", ""))
    return rows


@pytest.mark.parametrize("width,spread", [(20, 1.0), (3, 3.0), (32, 100.0)])
def test_negatives_equal_comparison_of_all_pairs(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    rows = made_up_vectors(600, width, spread)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, lambda i: i % 10 == 0)


def test_odd_vectors(spark):
    rows = [(i, i % 2, [1.0, i / 10], "", "") for i in range(20)]
    rows += [(20, None, [9.0, 9.0], "", ""), (21, 0, None, "", ""), (22, 0, [9.0, None], "", ""), (23, 0, [float("nan"), 9.0], "", "")]
    rows += [(24, 1, [float("inf"), 9.0], "", ""), (25, 1, [2.0], "", ""), (26, 0, [], "", ""), (None, 0, [9.0, 9.0], "", ""), rows[3], rows[4]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 0).collect()
    assert {tuple(r) for r in found} == expected(rows, lambda i: i >= 0) and len(found) > 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
