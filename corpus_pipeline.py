"""A pipeline that prepares a document collection for language-model training.

Toxic documents go; of each group of near duplicates one document stays;
passages that repeat across documents are cut out; documents that contain
benchmark items go; what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import bpe, decontamination, near_duplicates, repeated_text, toxicity
from casewise.llm.tokenizers import tokenizer_bytes
from casewise.session import stored


SMALL = 1_000_000  # ids that are sent to all tasks; more are joined by a shuffle


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``ids``; those without an id stay."""
    gone = stored(ids.toDF("_gone").distinct(), "pipeline-gone")
    if gone.count() <= SMALL:
        gone = F.broadcast(gone)
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject; those without text stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out("doc_id"))
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Documents without words all stay, and rows that repeat an id stay together.
    """
    return _without(docs, near_duplicates.near_duplicates(docs).where("doc_id != component_id").select("doc_id"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur more than once."""
    kept = repeated_text.remove_repeated(docs, keep_rows=True)
    new = {"text": F.col("kept"), "n_chars": F.coalesce(F.length("kept").cast("long"), F.col("row.n_chars"))}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, tokenizer_bytes(None, "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
