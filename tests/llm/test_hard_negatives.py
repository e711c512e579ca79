"""Hard negatives against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from medlake.llm import hard_negatives


def brute_force(rows: list[tuple], anchors: set, positives: int, negatives: int) -> list[tuple]:
    out = []
    for anchor in {(i, c, tuple(v)) for i, c, v in rows if i in anchors}:
        own, label, x = anchor
        met = [(-int(np.dot(x, v)), i, c) for i, c, v in rows if i != own and len(v) == len(x)]
        for score, positive, _ in sorted(m for m in met if m[2] == label)[:positives]:
            fits = sorted(m for m in met if m[2] != label and -30 * score <= -100 * m[0] <= -90 * score)
            out += [(own, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("group_rows", "known_groups"), [(16_384, 20_000), (50, 20_000), (50, 1)])
def test_hard_negatives(spark, monkeypatch, group_rows, known_groups):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "KNOWN_GROUPS", known_groups)
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 60, (6, 8))
    rows = [(i, i % 4, np.floor(centres[i % 6] + draw.normal(0, 25, 8)).tolist()) for i in range(600)]
    rows += [(700 + i, i % 4, rows[3][2]) for i in range(120)]  # one very common vector
    rows += [(900, 1, [0.0] * 8), (901, 1, [5.0, 2.0]), (902, 2, [4.0, 2.0]), (903, 1, [9.0, 3.0]), rows[0], rows[10], rows[11]]
    vectors = spark.createDataFrame(rows, "vec_id long, class long, vector array<double>")
    anchors = {r[0] for r in rows if r[0] % 10 == 0} | {901, 703}
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id").isin(anchors), 3, 4).collect()
    want = brute_force(rows, anchors, 3, 4)
    assert len(want) > 500
    assert sorted(map(tuple, got)) == want


def test_unusable_rows_take_no_part(spark):
    rows = [(1, 0, [1.0, 0.5]), (2, None, [1.0, 1.0]), (3, 0, None), (4, 0, [1.0, None]), (5, 0, [float("nan"), 1.0])]
    rows += [(None, 0, [1.0, 1.0]), (6, 0, []), (7, 0, [float("inf"), 1.0]), (8, 1, [-0.001, 0.25])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, e array<float>")
    got = hard_negatives.labelled_vectors(frame, "e", F.col("label"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, [256.0, 128.0]), (8, 1, [-1.0, 64.0])]
    none = hard_negatives.mine_hard_negatives(got.limit(0), F.lit(True))
    assert none.isEmpty()


def test_bounds_hold():
    draw = np.random.default_rng(6)
    x, refs = draw.normal(0, 100, (300, 6)), draw.normal(0, 100, (8, 6))
    norms = np.sqrt((x**2).sum(1))
    angles = hard_negatives._angles(x, norms, refs)
    low, high = hard_negatives.score_bounds(norms, angles, angles, angles, norms, norms)
    assert (low <= x @ x.T).all()
    assert (x @ x.T <= high).all()
