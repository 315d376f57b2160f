"""Stay-length buckets of 30 nights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket width in nights and number of regular buckets: 1-30 nights is bucket 1, 331-360 is 12.
STAY_BUCKET_NIGHTS = 30
STAY_BUCKETS = 12


def stay_bucket(
    nights: Column | str, width: int = STAY_BUCKET_NIGHTS, buckets: int = STAY_BUCKETS
) -> Column:
    """Bucket of a requested stay length, as an int.

    Null nights give 0; 1 to ``width * buckets`` nights give ``ceil(nights / width)``; every
    other value (zero, negative, or beyond the last bucket) gives ``buckets + 1``. Zero-night
    searches therefore land in the catch-all bucket, next to very long stays.
    """
    n = F.col(nights) if isinstance(nights, str) else nights
    regular = F.ceil(n / F.lit(width))
    return (
        F.when(n.isNull(), F.lit(0))
        .when(n.between(1, width * buckets), regular)
        .otherwise(F.lit(buckets + 1))
        .cast("int")
    )
