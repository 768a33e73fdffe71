"""The corpus operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (bpe, components, exact_dedup, id_files, mixing, near_dedup, quality, repeated_text,
                          token_counts, toxicity, vector_dedup)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, digest int"
TEXT = "The quick brown fox jumps over the lazy dog while seven wizards mix a jug of liquid"
ROWS = [(1, TEXT, "b", 0), (2, TEXT, "b", 0), (2, TEXT, "b", 0), (3, None, None, 0), (4, "", "a", 0),
        (5, "It's  Été,\n\n  fine!! 12345 <|endoftext|>　 end", "a", 0), (6, "word " * 3000, "a", 0),
        (7, TEXT + " and", None, 0), (None, "no id", "c", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(frame):
    return Counter(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("chunk", [40, 200, 65536])
def test_bpe_round_trip(docs, nothing, chunk):
    encoding = bpe.tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(RANKS),
                                     special_tokens={})
    found = bpe.decode(bpe.encode(docs, RANKS, chunk=chunk, overlap=chunk // 2), RANKS).collect()
    want = Counter((i, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == want
    assert bpe.encode(nothing, RANKS).count() == 0


def test_id_files_hold_the_tokenizers_ids(spark, docs, nothing, scratch):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    id_files.write(id_files.encode(docs, WORDS, end_id=2), f"{scratch}/ids")
    found = id_files.read(spark, f"{scratch}/ids").collect()
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    start = 0
    for row in id_files.summarise(spark, f"{scratch}/ids").orderBy("start").collect():
        assert row.start == start
        start += row.n_tokens
    id_files.write(id_files.encode(nothing, WORDS, end_id=2), f"{scratch}/none")
    assert id_files.summarise(spark, f"{scratch}/none").count() == 0


def test_id_files_hold_ids_past_two_bytes(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    id_files.write(id_files.encode(docs, WORDS, end_id=70_000), f"{scratch}/ids")
    found = id_files.read(spark, f"{scratch}/ids").collect()
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [70_000])) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want


def test_ranks_of_every_width_survive_packing():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert (id_files.unpack(*id_files.pack(ranks), len(ranks)) == ranks).all()


@pytest.mark.parametrize("digest", [None, lambda text: exact_dedup.F.length(text) % 2])
def test_exact_groups_compare_texts_not_digests(docs, nothing, digest):
    options = {"digest": digest} if digest else {}
    found = exact_dedup.duplicate_groups(docs, **options).select("doc_id", "keep_id", "group_size", "kept")
    groups = {}
    for i, t, *_ in ROWS:
        groups.setdefault(t or "", []).append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert rows_of(found) == Counter((i, best[t or ""], len(groups[t or ""]), i == best[t or ""]) for i, t, *_ in ROWS)
    assert exact_dedup.duplicate_groups(nothing, **options).count() == 0


def test_mix_meets_targets(spark, docs, nothing):
    made = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', cast(id % 97 AS int)) AS text",
                                        "concat('s', id % 4) AS source")
    taken = mixing.mix(made).groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"}).collect()
    for row in taken:
        assert abs(row["sum(taken)"] - row["max(target)"]) <= 200 and row["max(copies)"] <= 3
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(nothing).count() == 0
    assert rows_of(mixing.mix(docs)) == rows_of(mixing.mix(docs))


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["b"] == 300 and abs(targets[None] - 670) < 1e-6


def test_near_duplicates_match_brute_force(spark, docs, nothing):
    random = np.random.default_rng(1)
    base = [[f"w{x}" for x in random.integers(0, 500, 80)] for _ in range(6)]
    texts = []
    for i in range(90):
        words = list(base[i % 6])
        for at in random.integers(0, 80, i // 18):
            words[at] = f"x{random.integers(0, 9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(76)} for w in (t.split() for t in texts)]
    edges = [(a, b) for a in range(90) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = list(range(90))
    for _ in range(90):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))
    odd = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert odd[2].component_id == 1 and odd[7].component_id == 1 and odd[3].kept and odd[4].kept and odd[None].kept
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_low_similarity_are_found(spark):
    """Pairs of texts that share 30 of their 56 words."""
    texts = [(2 * k + half, " ".join([f"both{k}x{i}" for i in range(30)] + [f"own{k}x{half}x{i}" for i in range(13)]))
             for k in range(40) for half in (0, 1)]
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=1, percent=50)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in texts}


@pytest.mark.parametrize("cosine", [0.8, 0.5])
def test_vectors_of_low_cosine_are_found(spark, cosine):
    base, other = np.linalg.qr(np.random.default_rng(4).standard_normal((2, 80, 80)))[0][:, :40]
    near = (cosine + 0.01) * base + np.sqrt(1 - (cosine + 0.01) ** 2) * (other - (other * base).sum(axis=1)[:, None] * base)
    unit = np.concatenate([base, near / np.linalg.norm(near, axis=1)[:, None]])
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicates(
        spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>"), cosine).collect()}
    assert found == dict(enumerate((unit @ unit.T >= cosine).sum(axis=1) - 1)) and min(found.values()) >= 1


def test_components_of_a_long_chain(spark):
    found = components.components(spark.range(60).selectExpr("id AS a", "id + 1 AS b"))
    assert rows_of(found) == Counter((n, 0) for n in range(61))


def test_vectors(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((30, 16))
    vectors = [(i, (base[i % 30] + 0.05 * random.standard_normal(16)).tolist()) for i in range(90)]
    vectors += [(90, vectors[0][1]), (91, None), (92, [0.0] * 16), (93, [float("nan")] * 16), (94, []), (95, [1.0, None])]
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in vectors[:91]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(91)) >= 0.95 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(91))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(91, 96))


@pytest.mark.parametrize("crowded", [0, 2000])
def test_repeated_strings_match_brute_force(spark, docs, nothing, crowded):
    texts = [(i, t or "") for i, t, *_ in ROWS if i not in (None, 2)] + [(9, "x" + TEXT[10:75] + "y" + TEXT[:60] * 2)]
    found = {r.doc_id: r for r in repeated_text.remove_repeats(
        spark.createDataFrame(texts, "doc_id long, text string"), crowded=crowded).collect()}
    first = {}
    for i, text in sorted(texts):
        data = text.encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        assert bytes(found[i].kept) == bytes(c for p, c in enumerate(data) if p not in gone)
        assert found[i].n_removed == len(gone)
    assert repeated_text.remove_repeats(docs).count() == len(ROWS)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_repeated_strings_are_found_with_one_shuffle_of_the_texts(spark, docs, capsys):
    folder = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "tidemark-work")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    left = repeated_text.remove_repeats(docs)
    assert len(left.collect()) == len(ROWS)
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before
    left.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("length", [1, 11])
def test_short_repeated_strings_match_brute_force(spark, length):
    texts = [(1, "one shared piece, then this"), (2, "two: shared piece; then that"), (3, "ed piece"), (4, "")]
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(
        spark.createDataFrame(texts, "doc_id long, text string"), length=length).collect()}
    first = {}
    for i, text in texts:
        data = text.encode()
        starts = range(len(data) - length + 1)
        for p in starts:
            first.setdefault(data[p:p + length], i)
        gone = {q for p in starts if first[data[p:p + length]] < i for q in range(p, p + length)}
        assert found[i] == bytes(c for p, c in enumerate(data) if p not in gone)


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_token_counts_across_blocks(spark, block):
    files = spark.createDataFrame([("a", b""), ("b", bytes([1, 2, 9, 9, 3, 9, 4, 5, 6, 7, 8, 9])),
                                   ("c", bytes([1, 2, 9, 7])), ("d", None)], "file string, content binary")
    found = token_counts.count_tokens(files, end_id=9, width=1, block_ids=block)
    assert rows_of(found) == Counter([("b", 0, 0, 2), ("b", 1, 3, 0), ("b", 2, 4, 1), ("b", 3, 6, 5),
                                      ("c", 0, 0, 2), ("c", 1, 3, 1)])


def test_classifiers_on_held_out_rows(spark, docs, nothing):
    """Made-up texts: shouting is poor quality, and one invented word is toxic."""
    made = spark.range(600).selectExpr(
        "id AS doc_id", "cast(id % 3 > 0 AS int) AS label", "cast(id % 4 = 0 AS int) AS toxic",
        "concat(if(id % 3 > 0, 'calm words about place ', 'LOUD!! WORDS!! ABOUT!! '), hash(id), "
        "if(id % 4 = 0, ' grumblefink and grumblefink', ' and so on')) AS text")
    learn, rest = made.where("doc_id < 400"), made.where("doc_id >= 400")
    model = quality.fit(made.select("doc_id", "text"), learn.select("doc_id", "label"))
    right = rest.join(quality.score(rest, model), "doc_id").where("(score >= 0.5) = (label = 1)").count()
    assert right >= 190
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    severe = toxicity.fit(made.select("doc_id", "text"), learn.select("doc_id", "toxic"))
    found = toxicity.score(rest.drop("toxic"), severe).join(rest.select("doc_id", made.toxic.alias("t")), "doc_id")
    assert found.where("toxic = t").count() >= 190
    assert toxicity.score(docs, severe).count() == len(ROWS)
    for fitted, score in ((quality.fit(nothing.select("doc_id", "text"), learn.select("doc_id", "label")), quality.score),
                          (toxicity.fit(nothing.select("doc_id", "text"), learn.select("doc_id", "toxic")), toxicity.score)):
        assert score(docs, fitted).count() == len(ROWS) and score(nothing, fitted).count() == 0


def test_a_labelled_text_of_one_repeated_character_spoils_no_score(spark):
    """Made-up texts: shouting is poor quality, and one is a single long line of dashes."""
    made = spark.range(60).selectExpr(
        "id AS doc_id", "cast(id % 3 > 0 AS int) AS label",
        "CASE WHEN id = 0 THEN repeat('-', 100000) WHEN id % 3 > 0 THEN concat('calm words about place ', hash(id)) "
        "ELSE concat('LOUD!! WORDS!! ABOUT!! ', hash(id)) END AS text")
    model = quality.fit(made.select("doc_id", "text"), made.select("doc_id", "label"))
    found = quality.score(made, model).join(made.select("doc_id", "label"), "doc_id").collect()
    assert len(found) == 60 and all(0 <= r.score <= 1 and (r.score >= 0.5) == (r.label == 1) for r in found)
