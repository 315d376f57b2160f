"""Every job against the plain SQL kept beside its report, run in DuckDB on the same tables.

The SQL states each report directly (real joins, the full bucket ladder), so it checks the
rewrites the jobs use: pairs counted without forming them, left-join sizes from per-user
counts, exact integer rounding.
"""

from __future__ import annotations

from collections import Counter

import pytest

from staylens import jobs
from staylens.plans import report_sql, report_sql_names

from conftest import duck_rows

NAMES = report_sql_names()


def as_bag(rows):
    return Counter(tuple(repr(v) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    columns, expected, types = duck_rows(folder, report_sql(name))
    assert df.columns == columns
    assert [f.dataType.simpleString() for f in df.schema.fields] == types
    assert as_bag(df.collect()) == as_bag(expected)


def test_every_sql_has_a_job():
    assert all(hasattr(jobs, name) for name in NAMES)
