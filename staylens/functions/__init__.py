"""Column expressions with non-obvious semantics, all built from Spark's own functions.

Every helper returns a ``Column`` so it stays inside whole-stage code generation; none of
them runs Python per row.
"""

from staylens.functions.dates import diff_days, diff_minutes, minute_index
from staylens.functions.buckets import STAY_BUCKET_NIGHTS, STAY_BUCKETS, stay_bucket
from staylens.functions.numbers import (
    MEAN_PLACES,
    format_two_places,
    integral_divide,
    mean_of_means,
    mean_units,
    percent_units,
    round_ratio,
    round_ratio_units,
    truncated_mean,
)

__all__ = [
    "MEAN_PLACES",
    "STAY_BUCKETS",
    "STAY_BUCKET_NIGHTS",
    "diff_days",
    "diff_minutes",
    "format_two_places",
    "integral_divide",
    "mean_of_means",
    "mean_units",
    "minute_index",
    "percent_units",
    "round_ratio",
    "round_ratio_units",
    "stay_bucket",
    "truncated_mean",
]
