"""Running count of valid searches per country as searches arrive.

The count is Spark's streaming aggregation: partial counts per country are merged before the
shuffle, and the state holds one row per country, a number that does not grow with the data.
No watermark is set, so a search counts however late it arrives.

Each micro-batch's changed counts are written, tagged with the batch id, under a folder of
their own; the current result is each country's count from its latest batch. A batch redone
after a restart writes the same counts again (the state store replays it from the same
version), so a duplicate write cannot change the result, and no file is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.plans.prepare import enrich_searches, search_base
from staylens.sources import SEARCHES_SCHEMA
from staylens.streaming.enrich import FILES_PER_BATCH, file_stream


def country_counts_stream(searches_stream: DataFrame, countries: DataFrame) -> DataFrame:
    """Streaming per-country count of valid searches with a known country code."""
    base = search_base(enrich_searches(searches_stream), countries)
    return base.groupBy("country").agg(F.count(F.lit(1)).alias("num_searches"))


def write_batch_counts(dest: str):
    """A ``foreachBatch`` writer putting each batch's rows under ``dest/batch_id=<id>/attempt=<uuid>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{dest}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)

    return write


def latest_counts(spark: SparkSession, dest: str) -> DataFrame:
    """The current result: each country's count from the latest batch that changed it."""
    written = spark.read.parquet(dest)
    return written.groupBy("country").agg(
        F.max_by("num_searches", "batch_id").alias("num_searches")
    )


def run_country_counts(
    spark: SparkSession,
    searches_source: str,
    countries: DataFrame,
    dest: str,
    checkpoint: str,
    until_caught_up: bool = True,
    max_files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep ``dest`` current with per-country counts of searches arriving at ``searches_source``."""
    stream = file_stream(spark, searches_source, SEARCHES_SCHEMA, max_files_per_batch)
    counts = country_counts_stream(stream, countries)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_counts(dest))
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
