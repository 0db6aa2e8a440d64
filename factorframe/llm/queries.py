"""Jobs on a folder of tables: each takes (spark, data_dir) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm import (
    conversation_trie,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    quality_model,
    repeated_passages,
    scratch,
    token_rollup,
    toxicity,
    transform_clusters,
    vector_search,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document mentions, and where."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document, its host's record included."""
    return quality.judge_documents(_table(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, versions: list[DataFrame]) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after loading each version of a corpus in turn.

    Each version is a batch of what it changes on the one before. Every batch
    is sent twice, as after a lost reply; the second time adds nothing.
    """
    rollup = token_rollup.TokenRollup(spark, scratch.new_folder(spark, "token-totals"))
    scratch.remove_at_exit(spark, rollup.path)
    before = None
    for number, version in enumerate(versions):
        counts = scratch.written(token_rollup.count_tokens(version, packing.default_tokenizer()), "token-counts")
        signed = token_rollup.changes(counts.limit(0) if before is None else before, counts)
        for _ in range(2):
            rollup.commit(f"version {number}", signed)
        before = counts
    return rollup.totals()


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity for each document, fitted on the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity.fit_chain(documents, labels, ["quality", "toxic"]).score(documents)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = scratch.new_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    scratch.remove_at_exit(spark, path)
    return warc.read_archives(spark, path).drop("payload", "url", "record_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which documents are read when no source is repeated more than twice."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_epoch", "mix_position")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), min_words=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


# Documents scored at least this high are predicted to be of good quality.
GOOD_SCORE = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality_model.fit_quality(documents, labels.where(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, among 40."""
    return transform_clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations share from their first turn on: one row per distinct beginning.

    ``ends_sha256`` identifies the conversations that end there, so that two
    versions of a corpus can be compared node by node.
    """
    trie = conversation_trie.build_trie(turns, conversations)
    return trie.nodes.join(trie.end_fingerprints(), "digest", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
