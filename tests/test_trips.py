"""Trips, availability and wishes worked out by hand, and the chances of an inquiry."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans.chances import DAYS, guest_activity, inquiry_chances
from staylens.sources import CONTACTS_SCHEMA, SEARCHES_SCHEMA, read_contacts, read_searches


def on(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def search(spark, *rows):
    """Searches from (user, day, check-in, checkout) and any other columns."""
    names = SEARCHES_SCHEMA.fieldNames()
    made = [{"id_user": user, "ds": on(day), "ds_checkin": on(start), "ds_checkout": on(end), **more} for user, day, start, end, more in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in made], SEARCHES_SCHEMA)


def inquire(spark, *rows):
    """Inquiries from (guest, listing, day, check-in, checkout, booked, guests)."""
    made = [
        (guest, "h", listing, dt.datetime(2024, 3, day, 9), None, None, dt.datetime(2024, 3, day, 10) if booked else None, on(start), on(end), guests, 1)
        for guest, listing, day, start, end, booked, guests in rows
    ]
    return spark.createDataFrame(made, CONTACTS_SCHEMA)


LISTINGS = "id_listing string, id_host string, neighborhood string, nightly_price double"


def test_activity_matches_single_rows(spark, data_root):
    folder = f"{data_root}/odd"
    searches, contacts = read_searches(spark, folder), read_contacts(spark, folder)
    day = searches.agg({"ds": "max"}).first()[0] - dt.timedelta(DAYS)
    searched, sent = defaultdict(list), defaultdict(list)
    for row in searches.select("id_user", "ds").collect():
        searched[row.id_user].append((day - row.ds).days)
    for row in contacts.select("id_guest", "ts_contact_at").collect():
        sent[row.id_guest].append((day - row.ts_contact_at.date()).days)
    expected = {}
    for user, some in searched.items():
        if recent := sum(DAYS - ago for ago in some if 0 <= ago < DAYS):
            counts = (recent, sum(ago >= 0 for ago in some), sum(ago >= 0 for ago in sent[user]))
            expected[user] = (any(-DAYS <= ago < 0 for ago in sent[user]), *(pytest.approx(math.log1p(n)) for n in counts))
    found = {row.id_user: (row.inquired, row.recent, row.searches, row.inquiries) for row in guest_activity(searches, contacts, [day]).collect()}
    assert found == expected


def test_chances_tell_guests_apart_and_know_nothing_of_later_days(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.inquiry_chances(spark, folder).collect()
    last, earlier = max(row.as_of for row in found), min(row.as_of for row in found)
    assert (last - earlier).days == DAYS and all((row.inquired is None) == (row.as_of == last) for row in found)
    known = {row.id_user: row for row in found if row.as_of == earlier}
    share = sum(row.inquired for row in known.values()) / len(known)
    assert sum((row.chance - row.inquired) ** 2 for row in known.values()) / len(known) < 0.95 * share * (1 - share)

    searches = read_searches(spark, folder).where(F.col("ds") <= earlier)
    contacts = read_contacts(spark, folder).where(F.to_date("ts_contact_at") <= earlier)
    activity = guest_activity(searches, contacts, [earlier, earlier - dt.timedelta(DAYS)])
    then = {row.id_user: row.chance for row in inquiry_chances(activity, earlier).where(F.col("as_of") == earlier).collect()}
    assert then == {user: pytest.approx(row.chance, abs=1e-6) for user, row in known.items()}


def test_chances_without_inquiries_or_guests(spark):
    day, searches, contacts = on(31), search(spark, ("a", 30, 31, 31, {}), ("b", 10, 11, 12, {})), inquire(spark, ("c", "x", 1, 2, 3, False, 1))
    found = inquiry_chances(guest_activity(searches, contacts, [day, on(17), on(3)]), day)
    assert Counter(tuple(row) for row in found.collect()) == {(on(17), "b", False, 0.5): 1, (day, "a", None, 0.0): 1}
