"""Token totals by source, language and tokenizer version, kept current from changes alone.

Every change is a signed row: an inserted document counts +1 and its tokens, a deleted one -1, and
a revised one is a deletion of the old count with an insertion of the new. A batch adds up its rows
per group and appends the sums, so totals come from small tables however many documents there are.

A batch counts once, whatever is repeated. Its sums are written first, under the name of the
attempt; a second table then records that the attempt is whole. Totals read, for each batch, only
the first attempt recorded, so an attempt that broke off, or one that ran twice, adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tokens import read_tokenizer, word_ids

GROUP = ("source", "lang", "tokenizer")
SUMS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
COMMITS_SCHEMA = "batch string, attempt string, committed_at timestamp"


def count_tokens(documents: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``doc_id``, the group columns and ``tokens`` of every whole text; a missing text has none."""
    tokenizer = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column("text"))
            tokens = pa.array([len(ids) // 4 for ids in word_ids(tokenizer).texts_ids(texts)], pa.int64())
            kept = batch.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, tokens], names=[*kept.schema.names, "tokens"])

    texts = documents.select(
        F.col("doc_id").cast("long"), "source", "lang", F.lit(version).alias("tokenizer"), F.col("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(count, "doc_id long, source string, lang string, tokenizer string, tokens long")


def insertions(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), "tokens")


def deletions(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away; give the counts they were added with."""
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "tokens")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counted documents, which may also change their group."""
    return deletions(old).unionByName(insertions(new))


class TokenTotals:
    """Totals kept in a folder that all executors share; the folder may already hold some."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._sums, self._commits = spark, f"{folder}/sums", f"{folder}/commits"
        for path, schema in ((self._sums, SUMS_SCHEMA), (self._commits, COMMITS_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, with nothing done, if it was committed before.

        A missing token count is taken as 0. Missing sources and languages are groups of their own.
        """
        if self._read(self._commits, COMMITS_SCHEMA).filter(F.col("batch") == batch).head(1):
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*GROUP).agg(
            F.sum("sign").cast("long").alias("documents"),
            F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"),
        )
        sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(self._sums)
        commit = self._spark.range(1).select(
            F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at")
        )
        commit.write.mode("append").parquet(self._commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that holds any."""
        first = self._read(self._commits, COMMITS_SCHEMA).groupBy("batch").agg(
            F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")
        )
        sums = self._read(self._sums, SUMS_SCHEMA).join(first, ["batch", "attempt"])
        totals = sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.filter((F.col("documents") != 0) | (F.col("tokens") != 0))
