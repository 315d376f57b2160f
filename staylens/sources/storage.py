"""Where written tables go, and how they are written.

Intermediate and result tables are written under the folder the session names in
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can reach, so a
written table survives the loss of any executor and cuts the lineage behind it. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables (``spark.checkpoint.dir``).

    When the setting is absent and the session runs in local mode, a new temporary folder is
    made and set as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="staylens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the scratch root that no other run uses."""
    return f"{scratch_root(spark)}/staylens/{label}-{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, label: str, run: str | None = None) -> str:
    """The folder of the run named ``run``, the same at every call; a new one without a name."""
    return f"{scratch_root(spark)}/staylens/{label}-run-{run}" if run else new_folder(spark, label)


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, which must not exist yet.

    ``sort_within`` sorts each task's rows before writing (no shuffle), so Parquet row-group
    statistics on those columns let later filters skip row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by ``write_table`` or by a streaming file sink."""
    return spark.read.parquet(path)
