"""Near-duplicates in crowded buckets, against brute force."""

from __future__ import annotations

import random

import pytest

from tidemark.llm import near_dedup


def edited(rng, words, most):
    """A made-up copy with some words replaced, added or left out."""
    words = list(words)
    for _ in range(rng.randint(0, most)):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[f"n{rng.random()}"], [words[at], f"n{rng.random()}"], []])
    return words


def smallest_reachable(texts, size, percent):
    sets = [{tuple(t[i:i + size]) for i in range(len(t) - size + 1)} for t in texts]
    links = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    label = list(range(len(texts)))
    while (new := [min(label[j] for j in near) for near in links]) != label:
        label = new
    return label


@pytest.mark.parametrize("pivots", [0, 3])
def test_crowded_buckets_match_brute_force(spark, pivots):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(90)]
    # A second family differs from the first in a common passage, so that both share buckets.
    other = base[:70] + [f"v{i}" for i in range(9)] + base[79:]
    texts = [edited(rng, family, 9) for family in (base, other) for _ in range(120)]
    expected = smallest_reachable(texts, 4, 80)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, words=4, percent=80, pivots=pivots).collect()}
    assert found == dict(enumerate(expected))
    assert 10 < len(set(expected)) < 200
