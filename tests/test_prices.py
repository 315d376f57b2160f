"""Fitted prices, waiting times and medians against plain versions of them."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from staylens import jobs
from staylens.sources import read_contacts, read_searches


def test_waiting_times_match_single_searches(spark, data_root):
    folder = f"{data_root}/odd"
    days = defaultdict(set)
    for row in read_contacts(spark, folder).select("id_guest", "ts_contact_at").collect():
        days[row.id_guest].add(row.ts_contact_at.date())
    base = jobs.searches_base(spark, folder).select("country", "id_user", "ds").collect()
    last = max(max(max(some) for some in days.values()), *(row.ds for row in read_searches(spark, folder).select("ds").distinct().collect()))
    waits = defaultdict(list)
    for row in base:
        after = [day for day in days[row.id_user] if day >= row.ds]
        waits[row.country].append(((min(after, default=last) - row.ds).days, bool(after)))
    expected = {}
    for country, some in waits.items():
        left = 1.0
        for day in sorted({wait for wait, inquired in some if inquired}):
            at_risk, n = sum(wait >= day for wait, _ in some), sum(wait == day and inquired for wait, inquired in some)
            left *= 1 - n / at_risk
            expected[country, day] = (at_risk, n, pytest.approx(1 - left))
    found = {(row.country, row.days): (row.at_risk, row.num_inquiries, row.inquired_share) for row in jobs.time_to_inquiry(spark, folder).collect()}
    assert found == expected
