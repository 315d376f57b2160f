"""From raw documents to packed training sequences, in five stages.

Each stage takes and returns the columns of ``documents``, except the last, which returns the
pieces of the sequences. Documents that are rejected or repeated are gone for the stages after.
Decisions find their rows by a hash of id and text, so rows that lack or share an id keep their own.

    spark-submit --py-files ... corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, near_duplicates, packing, quality, secrets
from staylens.sources.storage import new_folder, read_written, write_table

ROW = "row_of_documents"


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _restricted(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose hash is (``left_semi``) or isn't (``left_anti``) in ``rows``."""
    return docs.withColumn(ROW, _row_hash()).join(rows.select(F.col("doc_id").alias(ROW)), ROW, how).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules find more likely bad than good."""
    judged = quality.judge_quality(docs.select(_row_hash().alias("doc_id"), "text"))
    return _restricted(docs, judged.filter("not kept"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    grouped = near_duplicates.group_near_duplicates(docs.select(_row_hash().alias("doc_id"), "text"))
    return _restricted(docs, grouped.filter("kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    sized = docs.select(_row_hash().alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.mix_sources(sized).groupBy("doc_id").agg(F.min("copies").alias("copies")).filter("copies > 0")
    rows = docs.withColumn(ROW, _row_hash()).join(taken.withColumnRenamed("doc_id", ROW), ROW)
    return rows.withColumn(ROW, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written, then read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        write_table(stage(spark, docs, sf_dir), path)
        docs = read_written(spark, path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
