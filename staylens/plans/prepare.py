"""Enrich the fact tables and build the base of valid searches with a country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import diff_days, diff_minutes, stay_bucket
from staylens.operators import join_lookup
from staylens.sources import (
    CONTACTS_SCHEMA,
    ENRICHED_SEARCH_COLUMNS,
    SEARCHES_SCHEMA,
)


def enrich_searches(searches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Searches with four derived columns, every row kept and the 13 stored columns unchanged.

    - ``estimated_time``: lead time, days from ``ds`` to ``ds_checkin`` (signed)
    - ``checkout_minus_ds``: days from ``ds`` to ``ds_checkout``
    - ``checkout_minus_checkin``: days from ``ds_checkin`` to ``ds_checkout``
    - ``months_to_rent``: 30-night stay bucket of ``n_nights`` (see ``stay_bucket``)

    Each difference is null when a date it uses is null. The derived values depend only on the
    stored columns, so enriching an enriched table gives the same values. ``carry`` names
    further columns to keep after the derived ones.
    """
    stored = [F.col(c) for c in SEARCHES_SCHEMA.fieldNames()]
    return searches.select(
        *stored,
        diff_days("ds", "ds_checkin").alias("estimated_time"),
        diff_days("ds", "ds_checkout").alias("checkout_minus_ds"),
        diff_days("ds_checkin", "ds_checkout").alias("checkout_minus_checkin"),
        stay_bucket("n_nights").alias("months_to_rent"),
        *carry,
    )


def enrich_contacts(contacts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Contacts with ``minutes_to_reply`` and ``days_to_checkin``, every row kept.

    ``minutes_to_reply`` counts minute boundaries from contact to reply (negative when the
    reply is earlier, null without a reply); ``days_to_checkin`` is ``ds_checkin`` minus the
    contact's calendar day. Neither depends on the session time zone. ``carry`` names further
    columns to keep after the derived ones.
    """
    stored = [F.col(c) for c in CONTACTS_SCHEMA.fieldNames()]
    return contacts.select(
        *stored,
        diff_minutes("ts_contact_at", "ts_reply_at").alias("minutes_to_reply"),
        diff_days("ts_contact_at", "ds_checkin").alias("days_to_checkin"),
        *carry,
    )


def is_valid_search() -> Column:
    """A search is valid when its lead time is zero days or more; a null lead time fails."""
    return F.col("estimated_time") >= 0


def search_base(enriched_searches: DataFrame, countries: DataFrame) -> DataFrame:
    """Valid searches whose ``origin_country`` is a country code, with the country ``name``.

    Codes compare exactly (case and spaces count); null and unknown codes drop out. Codes
    sharing a name keep their own ``origin_country`` but share ``country``. Repeated searches
    stay. The validity filter runs before the join, and the lookup is broadcast after its size
    is checked.
    """
    valid = enriched_searches.where(is_valid_search())
    lookup = countries.select(F.col("code").alias("_code"), F.col("name").alias("country"))
    joined = join_lookup(valid, lookup, F.col("origin_country") == F.col("_code"))
    return joined.select(*ENRICHED_SEARCH_COLUMNS, "country")


# Column of a pre-aggregated base holding how many searches each row stands for, and the
# column holding the sum of their lead times.
ROWS = "n_rows"
LEAD_SUM = "lead_sum"


def search_profile(base: DataFrame) -> DataFrame:
    """The base counted per (country, nights, stay bucket, room type), with lead-time sums.

    Every country-level report of questions 1 to 4 gives the same answer on this profile as on
    the base itself, so a run of many reports scans the base once, in one partially aggregated
    shuffle, and then works on a table whose size does not grow with the number of searches.
    """
    return base.groupBy("country", "n_nights", "months_to_rent", "filter_room_types_corrected").agg(
        F.count(F.lit(1)).alias(ROWS), F.sum("estimated_time").alias(LEAD_SUM)
    )


def row_weight(df: DataFrame) -> Column:
    """How many searches a row stands for: ``n_rows`` on a profile, 1 on the base."""
    return F.col(ROWS) if ROWS in df.columns else F.lit(1)


def lead_total(df: DataFrame) -> Column:
    """The lead time a row contributes to a sum: ``lead_sum`` on a profile, else its own."""
    return F.col(LEAD_SUM) if LEAD_SUM in df.columns else F.col("estimated_time")


def nights_total(df: DataFrame) -> Column:
    """The nights a row contributes to a sum of nights."""
    return F.col("n_nights") * row_weight(df)


def nights_known(df: DataFrame) -> Column:
    """The searches with known nights a row stands for (0 when its nights are null)."""
    return F.when(F.col("n_nights").isNotNull(), row_weight(df)).otherwise(F.lit(0))
