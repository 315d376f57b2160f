"""The whole analysis from raw tables, written to one folder.

Steps: enrich searches and contacts (exactly-once writes), build the base once from the
enriched searches and write it, count the base once into a small profile per (country, nights,
stay bucket, room type) and write it, count searches and order pairs once per (country, stay
bucket) and write that, then compute every report and write each under ``reports/<name>``. The
country-level reports of questions 1 to 4 read the first profile and the conversion reports the
second, so the base is scanned once for each family; listings, sketches and the lead-time
report read the base. Writing each step cuts its lineage, so a lost executor costs at most the
step in flight.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import (
    audience,
    bookings,
    conversion,
    deals,
    demand,
    neighborhoods,
    prepare,
    prices,
    profiling,
    replies,
    room_types,
    stays,
    trips,
    wishes,
)
from staylens.sources import read_contacts, read_countries, read_listings, read_written, table_path, write_table
from staylens.streaming import enrich_contacts_exactly_once, enrich_searches_exactly_once, intake

Report = Callable[..., DataFrame]


def _valid(searches: DataFrame) -> DataFrame:
    return searches.where(prepare.is_valid_search())


def _outcomes(searches: DataFrame, countries: DataFrame) -> DataFrame:
    judged = intake.judged_searches(searches, countries)
    return intake.count_outcomes(*intake.parted(judged))


# Every report of the analysis, as a function of (enriched searches, raw contacts, enriched
# contacts, base, profile of the base, conversion profile, countries, listings), in the order of the
# questions. Left out are fitted figures, which belong to planning and not to the analysis.
REPORTS: dict[str, Report] = {
    "searches_by_date": lambda s, c, ce, b, p, v, n, o: profiling.searches_by_date(s),
    "searches_duplicates": lambda s, c, ce, b, p, v, n, o: profiling.searches_duplicates(s),
    "searches_count": lambda s, c, ce, b, p, v, n, o: profiling.searches_count(s),
    "searches_valid_count": lambda s, c, ce, b, p, v, n, o: profiling.searches_valid_count(s),
    "searches_with_country": lambda s, c, ce, b, p, v, n, o: profiling.searches_with_country(b),
    "contacts_list": lambda s, c, ce, b, p, v, n, o: profiling.contacts_list(ce),
    "contacts_duplicates": lambda s, c, ce, b, p, v, n, o: profiling.contacts_duplicates(ce),
    "contacts_count": lambda s, c, ce, b, p, v, n, o: profiling.contacts_count(c),
    "reply_time_by_month": lambda s, c, ce, b, p, v, n, o: replies.reply_time_by_month(ce),
    "reply_time_by_country": lambda s, c, ce, b, p, v, n, o: replies.reply_time_by_country(b, ce),
    "booking_funnel_by_month": lambda s, c, ce, b, p, v, n, o: bookings.booking_funnel_by_month(c),
    "top_hosts_by_inquiries": lambda s, c, ce, b, p, v, n, o: bookings.top_hosts_by_inquiries(c),
    "country_search_summary": lambda s, c, ce, b, p, v, n, o: demand.country_search_summary(p),
    "searches_per_country": lambda s, c, ce, b, p, v, n, o: demand.searches_per_country(p),
    "country_search_share": lambda s, c, ce, b, p, v, n, o: demand.country_search_share(p),
    "lead_time_by_country": lambda s, c, ce, b, p, v, n, o: demand.lead_time_by_country(p),
    "lead_time_all_countries": lambda s, c, ce, b, p, v, n, o: demand.lead_time_all_countries(p),
    "lead_time_quantiles_approx": lambda s, c, ce, b, p, v, n, o: demand.lead_time_quantiles_approx(b),
    "searchers_per_country_approx": lambda s, c, ce, b, p, v, n, o: demand.searchers_per_country_approx(b),
    "room_type_ranking": lambda s, c, ce, b, p, v, n, o: room_types.room_type_ranking(p),
    "room_type_top": lambda s, c, ce, b, p, v, n, o: room_types.room_type_top(p),
    "room_type_others": lambda s, c, ce, b, p, v, n, o: room_types.room_type_others(p),
    "room_type_mix": lambda s, c, ce, b, p, v, n, o: room_types.room_type_mix(p),
    "room_type_mix_all": lambda s, c, ce, b, p, v, n, o: room_types.room_type_mix_all(p),
    "nights_range": lambda s, c, ce, b, p, v, n, o: stays.nights_range(p),
    "stay_buckets_focus": lambda s, c, ce, b, p, v, n, o: stays.stay_buckets_focus(p),
    "stay_buckets_rest": lambda s, c, ce, b, p, v, n, o: stays.stay_buckets_rest(p),
    "stay_buckets_all": lambda s, c, ce, b, p, v, n, o: stays.stay_buckets_all(p),
    "stay_buckets_by_lead_time": lambda s, c, ce, b, p, v, n, o: stays.stay_buckets_by_lead_time(b),
    "nights_stats_focus": lambda s, c, ce, b, p, v, n, o: stays.nights_stats_focus(p),
    "nights_stats_all": lambda s, c, ce, b, p, v, n, o: stays.nights_stats_all(p),
    "nights_mean_rest": lambda s, c, ce, b, p, v, n, o: stays.nights_mean_rest(p),
    "nights_mean_focus_pooled": lambda s, c, ce, b, p, v, n, o: stays.nights_mean_focus_pooled(p),
    "nights_short_stay": lambda s, c, ce, b, p, v, n, o: stays.nights_short_stay(p),
    "nights_medium_stay": lambda s, c, ce, b, p, v, n, o: stays.nights_medium_stay(p),
    "nights_long_stay": lambda s, c, ce, b, p, v, n, o: stays.nights_long_stay(p),
    "neighborhood_demand": lambda s, c, ce, b, p, v, n, o: neighborhoods.neighborhood_demand(b),
    "search_contact_rows": lambda s, c, ce, b, p, v, n, o: conversion.search_contact_rows(b, c),
    "search_contact_pair_list": lambda s, c, ce, b, p, v, n, o: conversion.search_contact_pair_list(b, c),
    "search_contact_pairs": lambda s, c, ce, b, p, v, n, o: conversion.pairs_total(v),
    "orders_per_country": lambda s, c, ce, b, p, v, n, o: conversion.orders_per_country_of(v),
    "conversion_by_volume": lambda s, c, ce, b, p, v, n, o: conversion.conversion_by_volume_of(v),
    "conversion_by_rate": lambda s, c, ce, b, p, v, n, o: conversion.conversion_by_rate_of(v),
    "conversion_by_stay_bucket": lambda s, c, ce, b, p, v, n, o: conversion.conversion_by_stay_bucket_of(v),
    "inquiry_lag_by_country": lambda s, c, ce, b, p, v, n, o: conversion.inquiry_lag_by_country(b, c),
    "demand_by_nights": lambda s, c, ce, b, p, v, n, o: stays.demand_by_nights(s, c),
    "short_stay_conversion": lambda s, c, ce, b, p, v, n, o: conversion.short_stay_conversion(b, c),
    "contacts_without_search": lambda s, c, ce, b, p, v, n, o: conversion.contacts_without_search(s, c),
    "searches_intake": lambda s, c, ce, b, p, v, n, o: _outcomes(s, n),
    "offer_audience": lambda s, c, ce, b, p, v, n, o: audience.offer_audience(s, n, c),
    "neighborhood_alternatives": lambda s, c, ce, b, p, v, n, o: neighborhoods.neighborhood_alternatives(_valid(s)),
    "guest_deals": lambda s, c, ce, b, p, v, n, o: deals.guest_deals(_valid(s), c, o),
    "neighborhood_prices_by_stay": lambda s, c, ce, b, p, v, n, o: prices.neighborhood_prices_by_stay(_valid(s), c, o),
    "unserved_budgets": lambda s, c, ce, b, p, v, n, o: prices.unserved_budgets(_valid(s), o),
    "guest_trips": lambda s, c, ce, b, p, v, n, o: trips.guest_trips(_valid(s), c),
    "availability_calendar": lambda s, c, ce, b, p, v, n, o: trips.availability_calendar(_valid(s), c, o),
    "wishes_kept": lambda s, c, ce, b, p, v, n, o: wishes.wishes_kept(_valid(s), c, o),
}


# Reports submitted at once. Each report is a small job over the written base; running a few
# together keeps executors busy while Spark's driver plans the next ones.
CONCURRENT_REPORTS = 4


def run_report_suite(
    spark: SparkSession, source: str, dest: str, concurrent_reports: int = CONCURRENT_REPORTS
) -> DataFrame:
    """Run the whole analysis on the tables in ``source``; write everything under ``dest``.

    ``dest`` must be a new folder. Returns one row per written table: ``report``, ``rows``
    and ``path``.
    """
    searches_path = f"{dest}/searches_enriched"
    contacts_path = f"{dest}/contacts_enriched"
    enrich_searches_exactly_once(
        spark, table_path(source, "searches"), searches_path, f"{dest}/progress/searches"
    )
    enrich_contacts_exactly_once(
        spark, table_path(source, "contacts"), contacts_path, f"{dest}/progress/contacts"
    )
    searches = read_written(spark, searches_path)
    contacts_enriched = read_written(spark, contacts_path)
    contacts, countries, listings = read_contacts(spark, source), read_countries(spark, source), read_listings(spark, source)

    base_path = f"{dest}/base"
    write_table(prepare.search_base(searches, countries), base_path)
    base = read_written(spark, base_path)
    profile_path = f"{dest}/base_profile"
    write_table(prepare.search_profile(base), profile_path)
    profile = read_written(spark, profile_path)
    conversion_path = f"{dest}/conversion_profile"
    write_table(conversion.conversion_profile(base, contacts), conversion_path)
    conversions = read_written(spark, conversion_path)

    def write_report(name: str) -> tuple[str, str]:
        path = f"{dest}/reports/{name}"
        report = REPORTS[name](searches, contacts, contacts_enriched, base, profile, conversions, countries, listings)
        write_table(report, path)
        return name, path

    written = [
        ("searches_enriched", searches_path),
        ("contacts_enriched", contacts_path),
        ("searches_base", base_path),
        ("base_profile", profile_path),
        ("conversion_profile", conversion_path),
    ]
    with ThreadPoolExecutor(max_workers=concurrent_reports) as pool:
        written += list(pool.map(write_report, REPORTS))
        counts = list(pool.map(lambda item: read_written(spark, item[1]).count(), written))

    index = [(name, rows, path) for (name, path), rows in zip(written, counts)]
    return spark.createDataFrame(index, "report string, rows long, path string")
