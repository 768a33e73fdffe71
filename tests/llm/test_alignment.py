"""Token alignment against the tokenizers' own output on whole made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import alignment, pair_counts

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["The quick brown fox", None, "", " ", "   two  spaces   and more ", "It's 12,345.67 <|endoftext|> <s> </s>\n\n\tÉté\r\n x",
         "日本語のテキスト、 and　wide  spaces", "marked ▁ text", "nul\0 and \x07 bell", "naïve café ﬁne", "a" * 500,
         "The quick brown dog", " \n \n", "🙂🙃 emoji", "\n"]


def brute_force(texts):
    one = Tokenizer.from_file(FIRST)
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    signs = {sign: byte for byte, sign in alignment.BYTE_SIGNS.items()}
    found = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False)
        b = other.encode(text or "")
        left = [bytes(signs[c] for c in t) for t in a.tokens]
        right = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in zip(b, map(other.id_to_piece, b), strict=True)]
        if not text or b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
            found.append(([], [], []))
            continue
        ends = [set(np.cumsum([len(t) for t in side]).tolist()) for side in (left, right)]
        groups, group = [], ([], [])
        at = {0: 0, 1: 0}
        for end in sorted(ends[0] & ends[1]):
            for side, ids, parts in ((0, a.ids, left), (1, b, right)):
                done = sum(len(g[side]) for g in groups)
                while at[side] < end:
                    group[side].append(ids[done + len(group[side])])
                    at[side] += len(parts[done + len(group[side]) - 1])
            groups.append(group)
            group = ([], [])
        found.append((a.ids, b, groups))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in found for g in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(len(a), len(b), len(groups), sum(counts[g[0][-1], g[1][-1]] == best[g[1][-1]] for g in groups),
             sum(counts[g[0][-1], g[1][-1]] for g in groups),
             ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)) for a, b, groups in found]


@pytest.mark.parametrize("keys,entered", [(500_000, 2_000_000), (20, 30)])
def test_alignment_matches_the_tokenizers(spark, monkeypatch, keys, entered):
    monkeypatch.setattr(pair_counts, "SHARD_KEYS", keys)
    monkeypatch.setattr(pair_counts, "ENTERED", entered)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS n_best", "2 AS key")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, FIRST, SECOND, table_keys=2 * keys).collect()}
    assert found == dict(enumerate(brute_force(TEXTS)))
    assert alignment.align(docs.where("false"), FIRST, SECOND).count() == 0


def test_alignment_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs = docs.select("doc_id", F.udf(counted, "string")("text").alias("text"))
    assert len(alignment.align(docs, FIRST, SECOND, table_keys=20).collect()) == read.value == len(TEXTS)


def test_aligned_tokens_take_less_room_than_their_texts():
    rnd, words = random.Random(1), "The quick brown fox jumps over the lazy dog and naps in a warm café".split()
    texts = [" ".join(rnd.choices(words, k=500)) for _ in range(400)]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": texts})
    aligned = list(alignment._align_texts(FIRST, SECOND)(iter([docs])))
    assert sum(b.num_rows for b in aligned) == 400
    assert sum(b.column("tokens").nbytes for b in aligned) < docs.column("text").nbytes


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000))
    assert sorted(pair_counts.PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
    counts = pair_counts.Counts(keys[::2], np.arange(len(keys[::2])))
    assert (counts(keys[::2]) == np.arange(len(keys[::2]))).all() and not counts(keys[1::2]).any()
    assert not pair_counts.Counts(keys[:0], keys[:0])(keys).any()
