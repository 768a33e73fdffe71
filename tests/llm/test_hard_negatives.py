"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, planes int, across int"


def brute_force(rows, is_anchor):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)}

    def ranked(anchor, same):
        label, v = usable[anchor]
        found = [(-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, (other, w) in usable.items()
                 if i != anchor and (other == label) == same]
        return [(i, -s) for s, i in sorted(found)]
    return {(a, p, rank, n, ps, ns) for a in usable if is_anchor(a) for p, ps in ranked(a, True)[:5]
            for rank, (n, ns) in enumerate([(n, ns) for n, ns in ranked(a, False) if 30 * ps <= 100 * ns <= 90 * ps][:10], 1)}


@pytest.mark.parametrize("width,size,blocks", [(20, 1.0, (2048, 32768)), (64, 0.2, (3, 40)), (8, 900.0, (2048, 32768))])
def test_negatives_match_brute_force(spark, monkeypatch, width, size, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[1])
    random = np.random.default_rng(width)
    centre = random.standard_normal(width)
    rows = [(i, i % 4, ((centre + random.standard_normal(width)) * size).tolist(), 0, 1) for i in range(200)]
    rows += [(200 + i, i % 4, rows[i][2], 0, 1) for i in range(20)]  # ties
    rows += [(300, None, rows[0][2], 0, 1), (301, 1, None, 0, 1), (302, 1, [None] * width, 0, 1), (303, 2, [math.nan] * width, 0, 1),
             (304, 2, [], 0, 1), (305, 1, rows[1][2][:3], 0, 1), (306, 3, [math.inf], 0, 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100


def test_tables_without_anchors_or_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], 0, 0), (None, 1, [1.0], 0, 0)], SCHEMA)
    assert hard_negatives.mine(rows, "vec_id = 2").count() == 0
    assert hard_negatives.mine(rows, "vec_id = 1").count() == 0
    assert hard_negatives.mine(rows.where("false"), "vec_id = 1").count() == 0


def test_scores_are_inner_products():
    random = np.random.default_rng(1)
    a, b = random.integers(-300, 300, (5, 24)), random.integers(-512, 512, (70, 24))
    assert (hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.planes(b, 10)) == b @ a.T).all()
