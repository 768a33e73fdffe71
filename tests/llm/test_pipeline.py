"""The corpus pipeline on a small made-up table with odd rows and clashing column names."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = ("doc_id long, text string, source string, lang string, copy string, copies int, label int, features string, "
          "listed int, times int, row int, key int")
CALM = "calm words about a quiet place by the river where people walk slowly and talk about small things number"
TOOL = "another gentle story of gardens and bread that somebody wrote down one evening for the children of house"
LOUD = "BUY NOW!!! CHEAP!!! CLICK!!! $$$ HERE!!! WIN!!! BIG!!! DEAL!!! TODAY!!! ONLY!!! CODE"


def _row(i, text, source):
    return (i, text, source, "en", "c", 7, 1, "f", 2, 3, 4, 5)


ROWS = ([_row(i, f"{CALM if i % 2 else TOOL} {i} {i * i} {i * 7}", "ab"[i % 2]) for i in range(40)]
        + [_row(i, f"{LOUD} {i} {i * i}", "a") for i in range(40, 80)]
        + [_row(100, f"{CALM} 1 1 7", None), _row(101, f"{CALM} 1 1 7", "b"), _row(101, f"{CALM} 1 1 7", "b"),
           _row(102, None, "a"), _row(103, "", None), _row(None, f"{TOOL} without an id", "b")])


def test_stages_keep_columns_and_take_effect(spark, scratch):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)] + [(i, int(i < 40)) for i in range(1, 80, 4)],
                          "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.collect()
        if name != "encoding":
            assert docs.schema == before.schema
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["quality"] & set(range(80)) == set(range(40))
    texts = [r.text or "" for r in kept["exact dedup"]]
    assert len(texts) == len(set(texts)) and 101 in ids["exact dedup"] and not {1, 100} & ids["exact dedup"]
    assert ids["near dedup"] <= ids["exact dedup"] and ids["source mix"] <= ids["near dedup"]
    assert all((r.copy, r.copies, r.times) == ("c", 7, 3) for r in kept["source mix"])
    assert ids["encoding"] == ids["source mix"] and all(len(r.ids) > 5 or not r.doc_id or r.doc_id > 101 for r in kept["encoding"])


def test_an_empty_table_passes_through(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
