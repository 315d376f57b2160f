"""Values over every row of an already grouped result."""

from __future__ import annotations

from pyspark.sql import Column, Window

def over_all_groups(aggregate: Column) -> Column:
    """Evaluate ``aggregate`` over every row of a grouped result and repeat it on each row.

    An empty window moves its whole input into one task, so this is only for results with one
    row per group of a bounded key (a country, a room type of a country), never for fact rows.
    """
    return aggregate.over(Window.partitionBy())
