"""Row orders the reports promise, and laws tying the reports together."""

from __future__ import annotations

import pytest
from staylens.plans import  prepare
from staylens.sources import read_contacts, read_countries, read_searches


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def tables(spark, folder):
    searches = read_searches(spark, folder)
    enriched = prepare.enrich_searches(searches)
    base = prepare.search_base(enriched, read_countries(spark, folder))
    return searches, enriched, base, read_contacts(spark, folder)


def rows(df):
    return [r.asDict() for r in df.collect()]


def is_sorted(values, descending=False):
    pairs = list(zip(values, values[1:]))
    if descending:
        return all(a >= b for a, b in pairs)
    return all(a <= b for a, b in pairs)


def test_enrichment_is_idempotent(tables):
    searches, enriched, *_ = tables
    again = prepare.enrich_searches(enriched)
    assert again.exceptAll(enriched).count() == 0 and enriched.exceptAll(again).count() == 0
