"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A change to the corpus is a row with a sign: +1 for an inserted document, -1
for a deleted one, and both for a revised one (its old count out, its new
count in). A batch adds its signed sums to the totals. Batches are committed
under a name, each in a folder of its own that appears when it is complete:
committing a batch again, after a crash or by mistake, changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.llm.tokens import WordTokens

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each document.

    ``tokenizer`` is the path of a vocabulary; its file name without the
    ending is the version that counts are kept under. Null and empty texts
    have no tokens.
    """
    version = os.path.splitext(os.path.basename(tokenizer))[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTokens(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(table.counts(batch.column(3)), pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col("source").cast("string"),
                            F.col("lang").cast("string"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``before`` into those ``after``.

    Both are tables of count_tokens. Rows that are equal in both cancel out,
    so only inserted, deleted and revised documents remain.
    """
    columns = ["doc_id", *KEYS, "tokens"]
    signed = before.select(*columns, F.lit(-1).alias("sign")).union(after.select(*columns, F.lit(1)))
    return signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0")


class TokenRollup:
    """Totals in a folder of committed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, name: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add the signed counts of a batch; False if a batch of that name is committed already.

        ``signed`` has KEYS, tokens and sign. Sums are written aside and
        renamed into place, so a batch is there as a whole or not at all.
        """
        name = f"batch={quote(batch, safe='')}"
        final, files = self._folder(name)
        if files.exists(final):
            return False
        sums = signed.groupBy(*KEYS).agg(
            F.sum("sign").cast("long").alias("documents"),
            F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("long").alias("tokens"))
        aside = f"_writing-{name}"
        sums.write.mode("overwrite").parquet(f"{self.path}/{aside}")
        return files.rename(self._folder(aside)[0], final)

    def totals(self) -> DataFrame:
        """Documents and tokens of each key over all committed batches; keys without documents are left out."""
        root, files = self._folder("")
        if not files.exists(root) or not files.globStatus(self._folder("batch=*")[0]):
            return self.spark.createDataFrame([], _TOTALS)
        batches = self.spark.read.schema(_TOTALS).parquet(f"{self.path}/batch=*")
        return batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents <> 0 or tokens <> 0")
