"""A SparkSession configured for these jobs.

The jobs do not depend on these settings for their answers; the settings only help large runs:
adaptive execution re-plans joins and partition counts from runtime sizes and splits skewed
join partitions; streaming state lives in RocksDB on local disk rather than in executor memory,
which the per-user pair state needs once it holds years of users; and the session time zone is
pinned (the jobs are zone-independent anyway).

A stream fixes its number of state partitions at its first start (from
``spark.sql.shuffle.partitions``); set that to the cluster's scale before starting one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "staylens", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``.

    Keyword names use underscores for dots: ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    settings.update({key.replace("_", "."): str(value) for key, value in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
