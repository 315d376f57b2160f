"""One function of (spark, folder) per operator, applied to the folder's whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    clusters,
    fingerprints,
    language_model,
    mixing,
    near_duplicates,
    packing,
    pages,
    quality,
    repeats,
    secrets,
    urls,
)
from staylens.operators import over_all_groups

#: Regions of the web that are allowed or blocked whatever their addresses look like.
URL_RULES = (
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
)
DIMENSIONS = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; one row per piece."""
    return packing.pack_documents(read_documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2 and 1 takes."""
    sized = read_documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it is kept; too short or repetitive ones never are."""
    judged = quality.judge_quality(read_documents(spark, folder))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "p_good")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the three common kinds."""
    found = secrets.find_secrets(read_documents(spark, folder))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    counts = [secrets.count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in kinds]
    base = F.filter("secrets", lambda s: s["order"] < len(kinds))
    digest = F.sha2(secrets.spans_digest(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.spans_digest(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(read_documents(spark, folder))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that earlier documents hold."""
    left = repeats.remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 80 percent common pairs of neighbouring words."""
    return near_duplicates.group_near_duplicates(read_documents(spark, folder), shingle_words=2)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(read_documents(spark, folder), held_out)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by its address alone."""
    return urls.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole vector's cluster, its squared distance in 64ths, and how compact the clusters are."""
    numbers = F.col("embedding").cast("array<double>")
    flawed = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = spark.read.parquet(f"{folder}/embeddings.parquet").filter((F.size(numbers) == DIMENSIONS) & ~flawed)
    scaled = whole.select("vec_id", F.transform(numbers, lambda x: F.floor(x * DIMENSIONS)).alias("vector"))
    assigned, found = clusters.cluster_vectors(scaled)
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    described = found.select("cluster", digest).join(spread, "cluster").withColumn("inertia", over_all_groups(F.sum("cluster_inertia")))
    columns = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    return assigned.join(F.broadcast(described), "cluster").select(*columns)
