"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the input tables.

The folder holds ``searches``, ``contacts`` and ``countries`` as ``<name>.parquet``. Report
jobs return a lazy ``DataFrame``; jobs whose purpose is to write a table (the enrichments, the
base, the streams and the whole suite) write it under the session's ``spark.checkpoint.dir``
and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import conversion, demand, prepare, profiling, room_types, stays
from staylens.sources import (
    new_folder,
    read_contacts,
    read_countries,
    read_listings,
    read_searches,
    read_written,
    table_path,
    write_table,
)
from staylens.sources.storage import run_folder


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.enrich_searches(read_searches(spark, folder))


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.enrich_contacts(read_contacts(spark, folder))


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.search_base(_searches(spark, folder), read_countries(spark, folder))


def _raw_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_contacts(spark, folder)


# Preparation -------------------------------------------------------------------------------

# The two enrichments start afresh unless they are given the name of a run, as the streams below.


def searches_enrich(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Enrich raw searches and write the 17-column table exactly once; return it read back."""
    from staylens.streaming import enrich_searches_exactly_once

    out = run_folder(spark, "searches_enriched", run)
    enrich_searches_exactly_once(spark, table_path(folder, "searches"), out + "/table", out + "/progress")
    return read_written(spark, out + "/table")


def contacts_enrich(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Enrich raw contacts and write the 13-column table exactly once; return it read back."""
    from staylens.streaming import enrich_contacts_exactly_once

    out = run_folder(spark, "contacts_enriched", run)
    enrich_contacts_exactly_once(spark, table_path(folder, "contacts"), out + "/table", out + "/progress")
    return read_written(spark, out + "/table")


def searches_base(spark: SparkSession, folder: str) -> DataFrame:
    """Build the base of valid searches with a country, write it for reuse, and read it back."""
    out = new_folder(spark, "searches_base")
    write_table(_base(spark, folder), out, sort_within=["country"])
    return read_written(spark, out)


# Profiles -----------------------------------------------------------------------------------


def searches_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.searches_by_date(_searches(spark, folder))


def searches_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.searches_duplicates(_searches(spark, folder))


def searches_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.searches_count(read_searches(spark, folder))


def searches_valid_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.searches_valid_count(_searches(spark, folder))


def searches_with_country(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.searches_with_country(_base(spark, folder))


def contacts_list(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.contacts_list(_contacts(spark, folder))


def contacts_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.contacts_duplicates(_contacts(spark, folder))


def contacts_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.contacts_count(read_contacts(spark, folder))


# Demand and lead time -----------------------------------------------------------------------


def country_search_summary(spark: SparkSession, folder: str) -> DataFrame:
    return demand.country_search_summary(_base(spark, folder))


def country_search_share(spark: SparkSession, folder: str) -> DataFrame:
    return demand.country_search_share(_base(spark, folder))


def searches_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return demand.searches_per_country(_base(spark, folder))


def lead_time_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return demand.lead_time_by_country(_base(spark, folder))


def lead_time_all_countries(spark: SparkSession, folder: str) -> DataFrame:
    return demand.lead_time_all_countries(_base(spark, folder))


def searchers_per_country_approx(spark: SparkSession, folder: str) -> DataFrame:
    return demand.searchers_per_country_approx(_base(spark, folder))


def lead_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return demand.lead_time_quantiles_approx(_base(spark, folder))


# Room types ---------------------------------------------------------------------------------


def room_type_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return room_types.room_type_ranking(_base(spark, folder))


def room_type_top(spark: SparkSession, folder: str) -> DataFrame:
    return room_types.room_type_top(_base(spark, folder))


def room_type_others(spark: SparkSession, folder: str) -> DataFrame:
    return room_types.room_type_others(_base(spark, folder))


def room_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return room_types.room_type_mix(_base(spark, folder))


def room_type_mix_all(spark: SparkSession, folder: str) -> DataFrame:
    return room_types.room_type_mix_all(_base(spark, folder))


# Stay length --------------------------------------------------------------------------------


def nights_range(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_range(_base(spark, folder))


def stay_buckets_focus(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_buckets_focus(_base(spark, folder))


def stay_buckets_rest(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_buckets_rest(_base(spark, folder))


def stay_buckets_all(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_buckets_all(_base(spark, folder))


def stay_buckets_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_buckets_by_lead_time(_base(spark, folder))


def nights_stats_focus(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_stats_focus(_base(spark, folder))


def nights_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_stats_all(_base(spark, folder))


def nights_mean_rest(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_mean_rest(_base(spark, folder))


def nights_mean_focus_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_mean_focus_pooled(_base(spark, folder))


def nights_short_stay(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_short_stay(_base(spark, folder))


def nights_medium_stay(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_medium_stay(_base(spark, folder))


def nights_long_stay(spark: SparkSession, folder: str) -> DataFrame:
    return stays.nights_long_stay(_base(spark, folder))


# Conversion ---------------------------------------------------------------------------------


def search_contact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.search_contact_rows(_base(spark, folder), _raw_contacts(spark, folder))


def search_contact_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.search_contact_pairs(_base(spark, folder), _raw_contacts(spark, folder))


def search_contact_pair_list(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.search_contact_pair_list(_base(spark, folder), _raw_contacts(spark, folder))


def orders_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.orders_per_country(_base(spark, folder), _raw_contacts(spark, folder))


def conversion_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.conversion_by_volume(_base(spark, folder), _raw_contacts(spark, folder))


def conversion_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.conversion_by_rate(_base(spark, folder), _raw_contacts(spark, folder))


# Streams ------------------------------------------------------------------------------------


# Each of these jobs starts afresh unless it is given the name of a run. A named run keeps its table
# and its progress: called again, it reads only the files that have arrived since.


def searches_stream_enrich(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Enrich searches as a stream until caught up; return the enriched table so far."""
    from staylens.streaming import enrich_searches_exactly_once

    out = run_folder(spark, "searches_stream", run)
    enrich_searches_exactly_once(
        spark, table_path(folder, "searches"), out + "/table", out + "/progress"
    )
    return read_written(spark, out + "/table")


def contacts_stream_enrich(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Enrich contacts as a stream until caught up; return the enriched table so far."""
    from staylens.streaming import enrich_contacts_exactly_once

    out = run_folder(spark, "contacts_stream", run)
    enrich_contacts_exactly_once(
        spark, table_path(folder, "contacts"), out + "/table", out + "/progress"
    )
    return read_written(spark, out + "/table")


def country_search_counts_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Count valid searches per country as a stream until caught up; return the counts."""
    from staylens.streaming import latest_counts, run_country_counts

    out = run_folder(spark, "country_counts_stream", run)
    run_country_counts(
        spark, table_path(folder, "searches"), read_countries(spark, folder), out + "/table", out + "/progress"
    )
    return latest_counts(spark, out + "/table")


def orders_per_country_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Count order pairs per country from two streams until caught up; return the counts."""
    from staylens.streaming import orders_so_far, run_orders_per_country

    out = run_folder(spark, "orders_stream", run)
    run_orders_per_country(
        spark,
        table_path(folder, "searches"),
        table_path(folder, "contacts"),
        read_countries(spark, folder),
        out + "/table",
        out + "/progress",
    )
    return orders_so_far(spark, out + "/table")


def searches_by_week_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Publish the searches of each finished week as a stream until caught up; return all counts so far."""
    from staylens.streaming import weeks

    out = run_folder(spark, "weeks_stream", run)
    weeks.run_weekly_counts(spark, table_path(folder, "searches"), read_countries(spark, folder), out + "/table", out + "/progress")
    return weeks.weekly_counts(spark, out + "/table")


# The whole analysis -------------------------------------------------------------------------


def search_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run every report from the raw tables, writing all of them; return the index of tables."""
    from staylens.plans.suite import run_report_suite

    return run_report_suite(spark, folder, new_folder(spark, "report_suite"))


# Pricing follow-ups -------------------------------------------------------------------------


def conversion_by_stay_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.conversion_by_stay_bucket(_base(spark, folder), _raw_contacts(spark, folder))


def demand_by_nights(spark: SparkSession, folder: str) -> DataFrame:
    return stays.demand_by_nights(_searches(spark, folder), _raw_contacts(spark, folder))


def short_stay_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.short_stay_conversion(_base(spark, folder), _raw_contacts(spark, folder))


def inquiry_lag_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.inquiry_lag_by_country(_base(spark, folder), _raw_contacts(spark, folder))


def contacts_without_search(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.contacts_without_search(read_searches(spark, folder), _raw_contacts(spark, folder))


def reply_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.replies import reply_time_by_month as by_month

    return by_month(_contacts(spark, folder))


def reply_time_by_country(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.replies import reply_time_by_country as by_country

    return by_country(_base(spark, folder), _contacts(spark, folder))


def booking_funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.bookings import booking_funnel_by_month as by_month

    return by_month(read_contacts(spark, folder))


def top_hosts_by_inquiries(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.bookings import top_hosts_by_inquiries as top_hosts

    return top_hosts(read_contacts(spark, folder))


def neighborhood_demand(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.neighborhoods import neighborhood_demand as by_name

    return by_name(_base(spark, folder))


# Offers -------------------------------------------------------------------------------------


def _valid_searches(spark: SparkSession, folder: str) -> DataFrame:
    return _searches(spark, folder).where(prepare.is_valid_search())


def neighborhood_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.neighborhoods import neighborhood_alternatives as alternatives

    return alternatives(_valid_searches(spark, folder))


def guest_deals(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.deals import guest_deals as deals

    return deals(_valid_searches(spark, folder), read_contacts(spark, folder), read_listings(spark, folder))


# Loading and planning -----------------------------------------------------------------------


def searches_intake(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Load new search files, good rows by day and the others with a reason; return the counts so far."""
    from staylens.streaming import intake

    out = run_folder(spark, "searches_intake", run)
    intake.load_searches(spark, table_path(folder, "searches"), read_countries(spark, folder), out)
    return intake.count_outcomes(*intake.read_loaded(spark, out))


def search_forecast_by_country(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.forecast import search_forecast_by_country as forecast

    last_day = read_searches(spark, folder).agg({"ds": "max"}).first()[0]
    return forecast(_base(spark, folder), last_day)


def offer_audience(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.audience import offer_audience as audience

    return audience(read_searches(spark, folder), read_countries(spark, folder), read_contacts(spark, folder))


def time_to_inquiry(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.audience import time_to_inquiry as waiting

    searched = read_searches(spark, folder).agg({"ds": "max"}).first()[0]
    sent = read_contacts(spark, folder).agg({"ts_contact_at": "max"}).first()[0]
    last_day = max(day for day in (searched, sent and sent.date()) if day)
    return waiting(_base(spark, folder), read_contacts(spark, folder), last_day)


# Prices -------------------------------------------------------------------------------------


def neighborhood_prices_by_stay(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.prices import neighborhood_prices_by_stay as prices

    return prices(_valid_searches(spark, folder), read_contacts(spark, folder), read_listings(spark, folder))


def unserved_budgets(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.prices import unserved_budgets as unserved

    return unserved(_valid_searches(spark, folder), read_listings(spark, folder))


def price_for_minimum_nights(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.prices import price_for_minimum_nights as prices

    return prices(read_contacts(spark, folder), read_listings(spark, folder))


# Trips and wishes ---------------------------------------------------------------------------


def guest_trips(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.trips import guest_trips as trips

    return trips(_valid_searches(spark, folder), read_contacts(spark, folder))


def availability_calendar(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.trips import availability_calendar as calendar

    return calendar(_valid_searches(spark, folder), read_contacts(spark, folder), read_listings(spark, folder))


def wishes_kept(spark: SparkSession, folder: str) -> DataFrame:
    from staylens.plans.wishes import wishes_kept as kept

    return kept(_valid_searches(spark, folder), read_contacts(spark, folder), read_listings(spark, folder))


def inquiry_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Describe guests on three days, write that down for the fits to read, and return their chances."""
    from staylens.plans import chances

    searches = read_searches(spark, folder)
    # Without any search there is nobody to judge, whatever the day.
    last_day = searches.agg({"ds": "max"}).first()[0] or dt.date(1970, 1, 1)
    days = [last_day - dt.timedelta(chances.DAYS * step) for step in range(3)]
    out = new_folder(spark, "guest_activity")
    write_table(chances.guest_activity(searches, read_contacts(spark, folder), days), out)
    return chances.inquiry_chances(read_written(spark, out), last_day)
