"""Prepare a training corpus: from a table of documents to packed sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm import mixing, near_duplicates, packing, quality, repeated_passages, scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without a word."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = repeated_passages.remove_repeated_passages(
        docs.withColumn("others", F.struct(F.lit(0), *others)), min_words=50, carried=["others"])
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return left.where("n_words = 0 or n_removed < n_words").select(
        "doc_id", "text", n_chars, *(F.col("others")[c].alias(c) for c in others)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, for a flatter mix."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
