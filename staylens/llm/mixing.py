"""Mixing sources to target weights, with a limit on how often a document may be repeated.

Every source is due a share of all words by its weight. A source too small for its share is
clamped at the limit of repetitions, and what it can't take is dealt to the others by weight, again
and again until every source can take its target. Each source then gives whole repetitions of all
its documents, and one more of so many, in a seeded order, that their words make up the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

MAX_EPOCHS = 3
SEED = 17
#: A source's documents are summed in so many parts, so that no task orders all of a large one.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text, split at ASCII white space; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give distinct sources the weights in turn, in code point order with the missing one last.

    The rank comes from a distributed sort with an index over its parts.
    """
    ordered = sources.select("source").sort(F.asc_nulls_last("source"))
    ranked = ordered.rdd.zipWithIndex().map(lambda row: (row[0][0], float(weights[row[1] % len(weights)])))
    return sources.sparkSession.createDataFrame(ranked, "source string, weight double")


def water_filling(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` words to its ``source``, ``source_size`` and ``weight``.

    Each pass clamps the sources whose share of what is left exceeds ``max_epochs`` times their
    size; only sums over sources reach the driver. A source without weight or words gets nothing.
    """
    limit = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * level >= limit
        free, held, count = sources.agg(
            F.sum(F.when(~over, F.col("weight"))),
            F.sum(F.when(over, limit)),
            F.count(F.when(over, 1)),
        ).first()
        if not free or count == clamped:
            break
        level, clamped = (total - (held or 0.0)) / free, count
    return sources.withColumn("target", F.least(F.col("weight") * level, limit))


def mix_sources(sized: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``
    and by default comes from ``rotating_weights``. Returns one row per row of ``sized`` with
    ``source_size``, ``target`` and ``copies``. Documents without words are taken as often as the
    words around them. A source missing in ``weights`` gives nothing. The same rows, seed and
    weights give the same copies, whatever the partitions.
    """
    spark = sized.sparkSession
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    parts = sized.select("doc_id", "source", "size", key.alias("key"), order.alias("order")).withColumn(
        "part", F.shiftrightunsigned("order", 52).cast("int")
    )
    path = new_folder(spark, "sizes")
    write_table(parts.groupBy("key", "source", "part").agg(F.sum("size").alias("part_size")), path)
    part_sizes = read_written(spark, path)
    sources = part_sizes.groupBy("key", "source").agg(F.sum("part_size").alias("source_size"))
    if weights is None:
        weights = rotating_weights(sources)
    weighted = sources.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
    targets_path = new_folder(spark, "targets")
    write_table(weighted.select("key", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), targets_path)
    targets = water_filling(read_written(spark, targets_path), max_epochs).drop("weight")

    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = part_sizes.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, "key").select("key", "part", "part_start", "source_size", "target")

    before = Window.partitionBy("key", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(starts, ["key", "part"])
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    middle = F.col("part_start") + F.col("before") + F.col("size") / 2
    extra = middle < (epochs - F.floor(epochs)) * F.col("source_size")
    copies = (F.floor(epochs) + extra.cast("int")).cast("int")
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
