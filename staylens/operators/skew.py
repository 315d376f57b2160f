"""Find keys that hold many rows, and equi-joins that split those of either side across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of one side's rows; at most 1 / HOT_SHARE
# keys per side can qualify, which bounds the broadcast list of hot keys, and no key is split
# into more than 1 / HOT_SHARE parts.
HOT_SHARE = 1.0 / 2000
# Fewest rows a key must hold before splitting it is worth a copy of its other side.
MIN_HOT_ROWS = 10_000
# Keys are dealt into so many groups by their hash, to find crowded ones without a count per key.
KEY_GROUPS = 4096
# A group is crowded when it holds more than this many times the rows of an average one.
CROWDED = 4


def in_crowded_group(df: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> Column:
    """Whether ``key`` is in a group of keys that holds far more of ``df``'s rows than the others.

    Every key with a large share of the rows is, along with the few keys that share its group; all
    rows of a key get the same answer, null keys included. The groups are counted at once, in one pass over
    ``df`` that shuffles only their counts. Fewer than ``KEY_GROUPS / CROWDED`` groups can be crowded, and none with
    up to ``min_rows`` rows is.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    rows = dict(df.groupBy(group).agg(F.count(F.lit(1))).collect())
    most = max(min_rows, CROWDED * sum(rows.values()) / KEY_GROUPS)
    return group.isin([at for at, held in rows.items() if held > most])


def hot_keys(
    df: DataFrame, keys: list[str], hot_share: float = HOT_SHARE, min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``df``'s rows, with how many tasks to split each into.

    All rows are counted first (per-task counts, no shuffle), then rows per key with a partial
    aggregation. The threshold is ``hot_share`` of all rows but at least ``min_rows``, so at most
    ``1 / hot_share`` keys can qualify and the result is safe to broadcast. A key gets
    ``ceil(rows / threshold)`` splits; only keys with two or more splits are returned.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # A plain row count: per-task counts summed, with no shuffle of the keys.
    total = df.count()
    threshold = max(1, min_rows, int(total * hot_share))
    splits = F.ceil(F.col("_rows") / F.lit(threshold)).cast("int")
    hot = per_key.where(F.col("_rows") >= threshold).select(*keys, splits.alias("_splits"))
    return hot.where(F.col("_splits") > 1)


def spread_rows(side: DataFrame, hot: DataFrame, keys: list[str], own: str, theirs: str) -> DataFrame:
    """``side`` with the salts it is joined on: ``_s<own>`` and ``_s<theirs>``.

    ``hot`` says into how many parts a key is split by this side (``own``) and by the other one
    (``theirs``). A row goes to one of its own parts and is copied to each of the other side's.
    The part follows from the row's number in its input partition, so repeated rows spread as well
    as different ones, and a task that is run again deals its rows out as before.
    """
    splits, copies = (F.coalesce(F.col(name), F.lit(1)) for name in (own, theirs))
    numbered = side.withColumn("_row", F.monotonically_increasing_id())
    return (
        numbered.join(F.broadcast(hot), keys, "left")
        .withColumn("_s" + own, F.pmod(F.xxhash64("_row"), splits).cast("int"))
        .withColumn("_s" + theirs, F.explode(F.sequence(F.lit(0), copies - 1)))
        .drop("_row", own, theirs)
    )


def salted_join(
    big: DataFrame,
    other: DataFrame,
    keys: list[str],
    condition: Column | None = None,
    hot_share: float = HOT_SHARE,
    min_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Inner-join ``big`` to ``other`` on equal ``keys`` (plus ``condition``), splitting hot keys
    of either side.

    Keys holding at least ``hot_share`` of a side's rows are found with a partial aggregation
    on each side; there can be at most ``1 / hot_share`` of them per side, so the combined list
    is gathered once and broadcast. A key hot in ``big`` gets ``b`` splits, one hot in ``other``
    gets ``o`` splits (1 where it is not hot). Every pair of rows then meets in exactly one
    (key, big salt, other salt) task (``spread_rows``), so the result is exactly the plain join,
    and no task holds more than about a ``1 / b`` and ``1 / o`` slice of a hot key's rows. Keys
    hot on neither side are not copied.

    Both sides should come from tables without a shuffle in between: rows are dealt out by their
    number, which a shuffle may change when a lost task is run again.
    ``condition`` may refer to columns of both sides by name; the two sides must share no
    column names other than ``keys``.
    """
    big_hot = hot_keys(big, keys, hot_share, min_rows).withColumnRenamed("_splits", "_b")
    other_hot = hot_keys(other, keys, hot_share, min_rows).withColumnRenamed("_splits", "_o")
    # At most 2 / hot_share rows by construction: gathered once and broadcast to both sides.
    found = big_hot.join(other_hot, keys, "full").select(
        *keys,
        F.coalesce(F.col("_b"), F.lit(1)).alias("_b"),
        F.coalesce(F.col("_o"), F.lit(1)).alias("_o"),
    )
    hot = big.sparkSession.createDataFrame(found.collect(), found.schema)

    big_salted = spread_rows(big, hot, keys, "_b", "_o")
    other_salted = spread_rows(other, hot, keys, "_o", "_b")
    on = [big_salted[k] == other_salted[k] for k in keys]
    on += [big_salted[s] == other_salted[s] for s in ("_s_b", "_s_o")]
    if condition is not None:
        on.append(condition)
    joined = big_salted.join(other_salted, on, "inner")
    return joined.select(
        *[big_salted[c] for c in big.columns],
        *[other_salted[c] for c in other.columns if c not in keys],
    )
