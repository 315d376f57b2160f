"""Calendar differences that count boundaries crossed, independent of the session time zone.

Dates and ``TIMESTAMP_NTZ`` values are wall-clock values without a zone, so every helper here
works on their calendar fields (day, hour, minute) and never converts to an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day() -> Column:
    """The date 1970-01-01, from which day numbers count."""
    return F.lit("1970-01-01").cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def diff_days(start: Column | str, end: Column | str) -> Column:
    """Signed number of calendar-day boundaries from ``start`` to ``end``.

    Timestamps are cut to their calendar day first, so 23:59 to 00:01 of the next day is 1.
    Null when either side is null.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` cut to its minute, as a bigint."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), epoch_day()).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def diff_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Both times are cut to their whole minute before subtracting, so 10:00:59 to 10:01:00 is 1
    and 10:00:00 to 10:00:59 is 0. A reply before the contact gives a negative value.
    """
    return (minute_index(end) - minute_index(start)).cast("int")
