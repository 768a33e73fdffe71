"""Periods on a time axis against brute force, with made-up periods."""

from __future__ import annotations

import random

from tidemark.operators import intervals

LOW, HIGH = intervals.BEGINNING, intervals.END


def _periods(n: int = 60):
    rnd = random.Random(5)
    periods = [("a", rnd.randint(-50, 50), rnd.randint(-50, 50), i) for i in range(n)]
    return periods + [("a", LOW, 7, 100), ("a", 33, HIGH, 101), ("b", LOW, HIGH, 102), ("c", 5, 5, 103)]


def test_covering_periods_match_brute_force(spark):
    periods = _periods()
    points = [(k, t) for k in "abc" for t in (*range(-55, 56), LOW, HIGH - 1)]
    got = intervals.covering(
        spark.createDataFrame(points, "k string, t long"),
        spark.createDataFrame([(*p, 1) for p in periods], "k string, s long, e long, v long, n long"),
        ["k"], "t", "s", "e", largest=["v"], total=["n"]).collect()
    held = {(k, t): [v for pk, s, e, v in periods if pk == k and s <= t < e] for k, t in points}
    assert {(r.k, r.t): (r.v, r.n) for r in got} == {p: (max(v, default=None), len(v)) for p, v in held.items()}


def test_latest_mark_is_carried_over_spans(spark):
    marks = [("a", -20, 1), ("a", 3, None), ("a", 40, 2), ("b", 0, 3)]
    rows = [(k, t, i) for i, (k, t) in enumerate((k, t) for k in "abc" for t in range(-30, 60, 3))] + [("a", 3, -1)]
    got = intervals.latest_mark(spark.createDataFrame(rows, "k string, t long, id long"),
                                spark.createDataFrame(marks, "k string, t long, v long"), ["k"], "t", "v", 10).collect()
    want = {i: next((v for mk, mt, v in reversed(marks) if mk == k and mt <= t), None) for k, t, i in rows}
    assert len(got) == len(rows) and {r.id: r.v for r in got} == want


def test_uncovered_stretches_match_brute_force(spark):
    rnd = random.Random(8)
    covered = [(k, s, s + rnd.randint(-3, 9)) for k in "abcd" for s in (rnd.randint(-60, 60) for _ in range(12))]
    wanted = [("a", -40, 40), ("b", LOW, 10), ("c", LOW, HIGH), ("e", 3, 9), ("f", 9, 3)]
    got = intervals.uncovered(spark.createDataFrame(wanted, "k string, s long, e long"),
                              spark.createDataFrame(covered, "k string, s long, e long"), ["k"], "s", "e", 10).collect()
    want = set()
    for k, s, e in wanted:
        free = [t for t in range(max(s, -100), min(e, 100)) if not any(c == k and a <= t < b for c, a, b in covered)]
        starts = [t for t in free if t - 1 not in free]
        ends = [t + 1 for t in free if t + 1 not in free]
        want |= {(k, LOW if a == -100 else a, HIGH if b == 100 else b) for a, b in zip(starts, ends, strict=True)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
