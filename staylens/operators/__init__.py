"""Table-agnostic steps the reports are composed from.

Each operator is a plain ``DataFrame -> DataFrame`` function over Spark's own primitives
(joins, aggregations, windows). They are written for tables far larger than memory: lookups
are broadcast only after a bounded size check, aggregations are partial before they shuffle,
and nothing gathers an unbounded group into one task.
"""

from staylens.operators.lookup import join_lookup
from staylens.operators.totals import over_all_groups
from staylens.operators.skew import hot_keys, in_crowded_group, salted_join

__all__ = [
    "hot_keys",
    "in_crowded_group",
    "join_lookup",
    "over_all_groups",
    "salted_join",
]
