"""Searches per country and week, published once each week is over.

A week is over when a search dated more than seven days after its Sunday has arrived. Its counts are then
written once and never changed; searches that still come for it are set aside in a table of their own.

Each micro-batch writes what it adds to four tables under folders of its own, and last of all a row that
declares them done. Readers take only what was declared. So a batch that was stopped half-way
is redone without losing or doubling a search, one that is repeated later is skipped, and no file is ever
removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.prepare import enrich_searches, search_base
from staylens.sources import SEARCHES_SCHEMA
from staylens.streaming.enrich import FILES_PER_BATCH, file_stream

WEEK_COUNTS = "country string, week_start date, num_searches long"
BASE_ROWS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SEARCHES_SCHEMA) + ", country string"
#: ``arrived`` counts searches that came in time, ``published`` holds finished weeks, ``late`` whole searches.
TABLES = {"arrived": WEEK_COUNTS, "published": WEEK_COUNTS, "late": BASE_ROWS, "done": "latest date"}
GRACE_DAYS = 7


def week_start(day: str) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week").alias("week_start")


def is_over(week: Column, latest: Column) -> Column:
    """Whether a search dated ``latest`` ends the wait for the week that starts on ``week``; false if it is null."""
    return F.coalesce(latest > F.date_add(week, 6 + GRACE_DAYS), F.lit(False))


def _read(spark: SparkSession, dest: str, table: str) -> DataFrame:
    return spark.read.schema(f"{TABLES[table]}, batch long, attempt string").parquet(f"{dest}/{table}")


def read_done(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """The rows of ``table`` that finished batches wrote."""
    rows, done = _read(spark, dest, table), _read(spark, dest, "done").select("batch", "attempt")
    return rows.join(done, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def write_weeks(countries: DataFrame, dest: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that brings the tables under ``dest`` up to date with a batch of searches."""

    def write(batch: DataFrame, number: int) -> None:
        spark, attempt = batch.sparkSession, f"a{uuid.uuid4().hex}"
        for table, schema in TABLES.items():
            # An empty part lets a table be read before anything was written to it.
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{dest}/{table}/batch=-1/attempt=none")
        done = _read(spark, dest, "done")
        if not done.where(F.col("batch") == number).isEmpty():
            return

        def add(rows: DataFrame, table: str) -> None:
            rows.write.mode("errorifexists").parquet(f"{dest}/{table}/batch={number}/attempt={attempt}")

        before = done.agg(F.max("latest")).first()[0]
        latest = max((day for day in (before, batch.agg(F.max("ds")).first()[0]) if day), default=None)
        before, after = F.lit(before).cast("date"), F.lit(latest).cast("date")
        base = search_base(enrich_searches(batch), countries)
        too_late = is_over(week_start("ds"), before)
        add(base.where(too_late).select(*SEARCHES_SCHEMA.fieldNames(), "country"), "late")
        add(base.where(~too_late).groupBy("country", week_start("ds")).agg(F.count(F.lit(1)).alias("num_searches")), "arrived")
        own = spark.read.schema(WEEK_COUNTS).parquet(f"{dest}/arrived/batch={number}/attempt={attempt}")
        arrived = read_done(spark, dest, "arrived").unionByName(own)
        over = arrived.where(is_over(F.col("week_start"), after) & ~is_over(F.col("week_start"), before))
        add(over.groupBy("country", "week_start").agg(F.sum("num_searches").alias("num_searches")), "published")
        add(spark.createDataFrame([(latest,)], TABLES["done"]), "done")

    return write


def run_weekly_counts(
    spark: SparkSession, source: str, countries: DataFrame, dest: str, checkpoint: str, max_files_per_batch: int | None = FILES_PER_BATCH
) -> None:
    """Bring the tables under ``dest`` up to date with the search files at ``source``."""
    searches = file_stream(spark, source, SEARCHES_SCHEMA, max_files_per_batch)
    writer = searches.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(write_weeks(countries, dest)).start().awaitTermination()


def weekly_counts(spark: SparkSession, dest: str) -> DataFrame:
    """Per country and week all searches so far, and how many of them came after the week was published."""
    late = read_done(spark, dest, "late").groupBy("country", week_start("ds")).agg(F.count(F.lit(1)).alias("num_late"))
    arrived = read_done(spark, dest, "arrived").unionByName(late.withColumn("num_searches", F.col("num_late")), allowMissingColumns=True)
    return arrived.groupBy("country", "week_start").agg(
        F.sum("num_searches").alias("num_searches"), F.coalesce(F.sum("num_late"), F.lit(0)).alias("num_late")
    )
