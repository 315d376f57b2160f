"""Every report on the hand-made dataset of conftest, against answers worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from staylens.plans import  prepare

US, IE, GB, FR, DE, IN = "United States", "Ireland", "United Kingdom", "France", "Germany", "India"
E, P, S = "Entire home/apt", "Private room", "Shared room"


@pytest.fixture(scope="module")
def tables(golden):
    searches, contacts, countries = golden
    enriched = prepare.enrich_searches(searches)
    base = prepare.search_base(enriched, countries)
    return searches, contacts, enriched, base


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_enrichment(tables):
    searches, contacts, enriched, base = tables
    assert [r.months_to_rent for r in enriched.collect()] == [1, 1, 13, 2, 1, 3, 1, 1, 0, 12, 1, 13, 1, 0, 1, 1]
    lead = [r.estimated_time for r in enriched.collect()]
    assert lead == [10, 10, 0, 3, 5, 7, 1, 2, 20, 30, 4, 6, -1, None, 5, 5]
