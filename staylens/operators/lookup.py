"""Inner equi-join of a fact table to a small dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    condition: Column | str | list[str],
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner-join ``fact`` to ``dim``; fact rows with no match (or a null key) drop out.

    The dimension is broadcast only after a bounded count proves it holds at most
    ``max_broadcast_rows`` rows (the count stops reading after one row more). A larger
    dimension is joined by shuffle instead, where adaptive execution splits skewed keys.
    """
    rows = dim.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(dim) if rows <= max_broadcast_rows else dim
    return fact.join(side, condition, "inner")
