"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns, whatever others there are beside doc_id,
text and source; the last returns their token ids.  An empty table passes
through all stages.  Null and empty texts are equal to each other.  A null id or
source counts as a value of its own.  Rows that share a doc_id share their fate
in the stages that decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tidemark.llm.queries import tokenizer_file
from tidemark.session import table_path, work_dir


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is listed; a null id counts as an id."""
    ids = ids.select(F.col("doc_id").alias("listed"))
    return docs.join(ids, docs.doc_id.eqNullSafe(ids.listed), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that most of their labelled neighbours call good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.accepted(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    key = "id"
    while key in docs.columns:
        key += "_"
    # A null id counts as the smallest; the texts are then dealt by id once, for both steps.
    listed = F.coalesce("doc_id", F.lit(-2**63)).alias(key)
    kept = exact_dedup.duplicate_groups(docs).where("kept").select(listed)
    return docs.select("*", listed).join(kept, key, "left_semi").dropDuplicates([key, "text"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _with_ids(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # The table may have columns of any name, so its row travels in one.
    mixed = docs.select(F.struct("*").alias("row")).join(
        copies.select("doc_id", F.sequence(F.lit(1), "copies").alias("times")), F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return mixed.select("row", F.explode("times")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one returns."""
    docs, out = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
