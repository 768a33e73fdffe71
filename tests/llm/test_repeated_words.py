"""Repeated word passages against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import repeated_words

PASSAGE = " ".join(f"word{i}" for i in range(70))
ROWS = [(5, PASSAGE), (2, "before  " + PASSAGE.replace(" ", "\n", 9) + "\tafter"), (7, PASSAGE.upper()), (8, None), (9, " \n"),
        (10, "la " * 3000), (11, "so la " + "la " * 80), (12, PASSAGE[:200] + " new " + PASSAGE[200:] + " " + PASSAGE[30:]),
        (13, PASSAGE), (14, "Été 　one " + PASSAGE)]


def brute_force(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first, left = {}, {}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][p:p + length]), i)
    for i, w in words.items():
        starts = [p for p in range(len(w) - length + 1) if first[tuple(w[p:p + length])] < i]
        gone = {q for p in starts for q in range(p, p + length)}
        left[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return left


def found(frame):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in frame.collect()}


@pytest.mark.parametrize("length,crowded", [(50, 4000), (50, 1), (1, 4000), (6, 4000), (6, 1)])
def test_repeated_passages_match_brute_force(spark, length, crowded):
    rnd = random.Random(3)
    chatter = [(20 + i, " ".join(rnd.choice("abc") for _ in range(40))) for i in range(30)]
    docs = spark.createDataFrame(ROWS + chatter, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS start", "3 AS words")
    assert found(repeated_words.remove_repeats(docs, length, crowded=crowded)) == brute_force(ROWS + chatter, length)


def test_frequent_and_rare_stretches(spark):
    rnd = random.Random(5)
    texts = [" ".join(str(rnd.randrange(10**6)) for _ in range(1500)) for _ in range(40)]
    # One passage is in all documents, others are in two.
    rows = [(i, f"{text[:3000]} {PASSAGE} {text[3000:]} {texts[i // 2][500:1500]}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(repeated_words.remove_repeats(docs)) == brute_force(rows, 50)


def test_rows_without_or_with_a_shared_id(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (1, "x " + PASSAGE), (None, PASSAGE), (2, PASSAGE)]
    left = repeated_words.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in left) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 70)]
    assert repeated_words.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matching_statistics():
    known = repeated_words.SuffixAutomaton()
    texts = ["a b c b c d".split(), "b c a b".split(), "a a a".split()]
    for text in texts:
        known.add(text)
    whole = [" ".join(t) + " " for t in texts]
    asked = "b c d a b c a a a b x c b".split()
    for end, n in enumerate(known.matches(asked), 1):
        runs = [k for k in range(end + 1) if k == 0 or any((" " + " ".join(asked[end - k:end]) + " ") in " " + t for t in whole)]
        assert n == max(runs)
