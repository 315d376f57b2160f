"""The whole-analysis run writes the same reports the single jobs return."""

from __future__ import annotations

from collections import Counter

from staylens import jobs
from staylens.plans import report_sql_names
from staylens.plans.suite import REPORTS
from staylens.sources import read_written


def bag(df):
    return Counter(tuple(repr(v) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_suite_reports_equal_single_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    index = {r.report: (r.rows, r.path) for r in jobs.search_report_suite(spark, folder).collect()}
    assert set(REPORTS) <= set(index)
    assert {"searches_enriched", "contacts_enriched", "searches_base", "base_profile"} <= set(index)
    for name in REPORTS:
        rows, path = index[name]
        written = read_written(spark, path)
        expected = getattr(jobs, name)(spark, folder)
        assert written.columns == expected.columns, name
        assert rows == written.count()
        assert bag(written) == bag(expected), name
    assert index["searches_base"][0] == jobs.searches_base(spark, folder).count()
    assert index["searches_enriched"][0] == jobs.searches_count(spark, folder).first()[0]


def test_suite_has_every_report_with_plain_sql():
    tables = {"searches_enrich", "contacts_enrich", "searches_base"}
    assert {name for name in report_sql_names() if not name.endswith(("_stream", "_stream_enrich"))} - tables <= set(REPORTS)
