"""Connected components of a graph held in a table of links.

Alternates two steps until nothing changes: every node links its larger neighbours, then its
smaller ones and itself, to the smallest node it knows. Both are an aggregation and a join of pairs of
nodes, never of what they stand for, and the number of passes grows with the logarithm of the longest
path. A node with very many links is a hot key of these joins, which adaptive execution splits. Each
pass is written to the shared folder, which cuts its lineage. Nodes may be of any type with an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a written table, and what tells whether two such tables are alike."""
    path = new_folder(links.sparkSession, "links")
    write_table(links, path)
    table = read_written(links.sparkSession, path)
    digest = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return table, tuple(digest)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its ``component``, for every node in ``a`` or ``b``."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    table, digest = _written(links)
    while True:
        both = table.select("a", "b").unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        table, now = _written(smaller.filter("a != b").distinct())
        if now == digest:
            break
        digest = now
    nodes = table.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
